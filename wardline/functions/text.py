"""CSV fields, digit rules and other text expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, over the line with a comma put before it: a comma,
# then either a quoted field (doubled quotes inside, closing quote or end of
# line) or a run of non-comma characters. Group 1 is the raw field. Quantifiers
# inside quotes are possessive, so a long field needs no deep recursion.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|$)[^,]*|[^,]*)'


def _unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field and turn doubled quotes into one."""
    inner = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"?', "$1")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its fields, as text, without trimming.

    A field that starts with a double quote runs to its closing quote, so
    commas inside it do not split, and two double quotes stand for one.
    Empty fields are empty strings; an empty line is one empty field.
    A line without quotes takes a plain split on commas, which gives the same fields.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.transform(fields, _unquote))


def csv_quote(field: Column) -> Column:
    """Quote a field for CSV output when it holds a comma, quote or line break."""
    needs_quotes = field.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(field)


def join_csv_line(cells: Column) -> Column:
    """Write an array of text cells as one CSV line (NULL cells become empty)."""
    # One look at all of a line's text tells whether any field needs quotes.
    plain = ~F.array_join(cells, "", "").rlike('[,"\\r\\n]')
    quoted = F.array_join(F.transform(cells, lambda c: csv_quote(F.coalesce(c, F.lit("")))), ",")
    return F.when(plain, F.array_join(cells, ",", "")).otherwise(quoted)


def is_ascii_digits(text: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(text.rlike("^[0-9]+$"), F.lit(False))


def digits_to_int(text: Column) -> Column:
    """All-digit text as an integer; NULL when it is not digits or too large."""
    return F.when(is_ascii_digits(text), text.try_cast("int"))


def strip_space(text: Column) -> Column:
    """Remove white space (Unicode rules) at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def whole_number(text: Column) -> Column:
    """Trimmed text read as a whole number (``' 7'`` and ``'07'`` are 7), else NULL."""
    trimmed = strip_space(text)
    return (F.when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))
            .when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("int")))


def plain_decimal(text: Column) -> Column:
    """Trimmed text read as a plain decimal number, else NULL (``1,204`` and ``N/A`` fail)."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), trimmed.try_cast("double"))


def clean_vote_count(text: Column) -> Column:
    """The archive's digit rule for vote counts.

    The first run of ASCII digits, as a number: ``1,234`` gives 1, ``-5``
    gives 5 and ``12.7`` gives 12. No digit, empty or NULL gives 0. A run too
    large for a 32-bit integer gives NULL.
    """
    # Most cells are plain whole numbers and need no pattern.
    whole = text.try_cast("int")
    run = F.regexp_extract(F.coalesce(text, F.lit("")), r"([0-9]+)", 1)
    return (F.when((whole >= 0) & ~text.contains("."), whole)
            .when(run == "", F.lit(0)).otherwise(run.try_cast("int")))


def clean_percent(text: Column) -> Column:
    """The archive's rule for percentages on a 0 to 100 scale.

    The first match of digits, an optional dot and optional digits:
    ``94.92%`` gives 94.92, ``.5`` gives 5.0 and ``7.`` gives 7.0. No match,
    empty or NULL gives 0.0. The value is read, never recomputed.
    """
    return F.coalesce(F.regexp_extract(text, r"([0-9]+\.?[0-9]*)", 1).try_cast("double"), F.lit(0.0))


def precinct_key(ward: Column, precinct: Column) -> Column:
    """The uniform precinct key: ward padded to 2 digits, precinct to 3.

    Both cells are read as whole numbers after trimming; if either is empty
    or not a whole number the key is NULL. Wider values are not cut, so
    (1, 2) gives ``01002`` and (123, 4) gives ``123004``.
    """
    w = whole_number(ward)
    p = whole_number(precinct)
    return F.when(w.isNotNull() & p.isNotNull(), F.format_string("%02d%03d", w, p))


def empty_to_null(text: Column) -> Column:
    """Empty text becomes NULL; other text is kept as written."""
    return F.when(text != "", text)
