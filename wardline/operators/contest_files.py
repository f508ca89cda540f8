"""Contest files held as data: paths, headers, classes and key columns.

Every file has its own header, so headers are parsed into arrays and kept
as data instead of becoming Spark column names. All per-file work happens
on a table with one row per file; data lines meet it in one join on
``delivery_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import digits_to_int, is_ascii_digits, precinct_key, split_csv_line
from wardline.sources.deliveries import latest_deliveries, unique_lines

# Header names that are never vote options. A name ending in "Percent" is
# never an option either. All comparisons are case-sensitive.
NON_OPTION_COLUMNS = ["precinct_id", "ward", "precinct", "total", "registered", "ballots", "turnout"]

RESULTS = "results"
TURNOUT = "turnout"
REJECTED = "rejected"


def path_parts(path: Column | None = None) -> dict[str, Column]:
    """Folder, file name, and the election and contest IDs a contest-file path names.

    A path is a contest file when its folder is all ASCII digits, its file
    name ends in ``.csv`` and the file name up to its first dot is all
    digits. The IDs are those digits as integers.
    """
    path = F.col("path") if path is None else path
    folder = F.substring_index(path, "/", 1)
    file_name = F.when(F.instr(path, "/") > 0, F.regexp_extract(path, "^[^/]*/(.*)$", 1))
    stem = F.substring_index(file_name, ".", 1)
    found = is_ascii_digits(folder) & F.coalesce(file_name.endswith(".csv"), F.lit(False)) & is_ascii_digits(stem)
    return {
        "folder": folder,
        "file_name": file_name,
        "is_csv": F.coalesce(path.endswith(".csv"), F.lit(False)),
        "found": found,
        "election_id": F.when(found, digits_to_int(folder)),
        "contest_id": F.when(found, digits_to_int(stem)),
    }


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per current path with its parsed header and path parts.

    Columns: ``path, delivery_id, received_at, folder, file_name, is_csv,
    found, election_id, contest_id, header`` (NULL header if the current
    delivery has no line 0).
    """
    # Copies of a header are equal. As an aggregate's value it is parsed once per file, never per line of the log.
    header_lines = lines.where(F.col("line_no") == 0).groupBy("delivery_id").agg(F.max("line").alias("header_line"))
    parts = path_parts()
    return (latest_deliveries(lines)
            .join(header_lines, "delivery_id", "left")
            .select("path", "delivery_id", "received_at",
                    *[c.alias(n) for n, c in parts.items()],
                    split_csv_line(F.col("header_line")).alias("header")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per delivery: ``line_count`` (header included) and ``data_lines``."""
    return (unique_lines(lines, ["delivery_id", "line_no"])
            .groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("line_no") != 0).alias("data_lines")))


def file_catalog(lines: DataFrame) -> DataFrame:
    """``file_headers`` plus the current line counts of each path."""
    return (file_headers(lines)
            .join(line_counts(lines), "delivery_id", "left")
            .withColumns({"line_count": F.coalesce("line_count", F.lit(0)).cast("bigint"),
                          "data_lines": F.coalesce("data_lines", F.lit(0)).cast("bigint")}))


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The current data lines of the given files, parsed into ``cells``.

    ``files`` holds one row per current delivery (``delivery_id`` plus any
    file-level columns); the join both keeps current deliveries only and
    attaches the file-level columns to each line.

    The join is a shuffled hash join that builds on the file table. The file
    table grows with the number of files, so it is never broadcast on an
    estimate; the planner's estimate of a table built by joins is far off
    anyway and would broadcast the lines instead. Both sides are hashed on
    ``delivery_id`` and adaptive execution splits the lines of a very large
    delivery over several tasks.
    """
    body = unique_lines(lines.where(F.col("line_no") != 0), ["delivery_id", "line_no", "line"])
    return (body.join(files.hint("shuffle_hash"), "delivery_id")
            .withColumn("cells", split_csv_line(F.col("line"))))


def option_fields(header: Column) -> Column:
    """Header fields that are vote options, as ``struct(name, idx)`` in header order."""
    indexed = F.transform(header, lambda h, i: F.struct(h.alias("name"), i.alias("idx")))
    excluded = F.array(*[F.lit(c) for c in NON_OPTION_COLUMNS])
    return F.filter(indexed, lambda o: ~F.array_contains(excluded, o["name"]) & ~o["name"].endswith("Percent"))


def classify(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason`` and ``option_count`` to a file catalog.

    The first rule that holds: no data line, rejected 'no rows'; no field
    exactly ``precinct_id``, rejected 'no precinct_id'; a repeated header
    name, rejected 'repeated column'; ``registered`` and ``turnout`` in the
    header, turnout; no option column, rejected 'no options'; else results.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    option_count = F.size(option_fields(header))
    reason = (F.when(F.col("data_lines") == 0, F.lit("no rows"))
              .when(~F.array_contains(header, "precinct_id"), F.lit("no precinct_id"))
              .when(F.size(F.array_distinct(header)) < F.size(header), F.lit("repeated column"))
              .when(F.array_contains(header, "registered") & F.array_contains(header, "turnout"), F.lit(None))
              .when(option_count == 0, F.lit("no options")))
    is_turnout = (F.array_contains(header, "registered") & F.array_contains(header, "turnout"))
    kind = F.when(reason.isNotNull(), F.lit(REJECTED)).when(is_turnout, F.lit(TURNOUT)).otherwise(F.lit(RESULTS))
    return files.withColumns({"option_count": option_count.cast("int"), "reason": reason.cast("string"),
                              "kind": kind})


def classify_header_only(files: DataFrame) -> DataFrame:
    """Kind of each file from its header alone, for files known to hold data lines.

    A file with no data lines gives no rows wherever this is used, so the
    'no rows' rule needs no line count here.
    """
    return classify(files.withColumn("data_lines", F.lit(1)))


def most_common_width(lines: DataFrame) -> DataFrame:
    """Per current delivery: the most common field count of its data lines (ties: larger)."""
    widths = (unique_lines(lines.where(F.col("line_no") != 0), ["delivery_id", "line_no", "line"])
              .select("delivery_id", F.size(split_csv_line(F.col("line"))).alias("n_fields"))
              .groupBy("delivery_id", "n_fields").count())
    return (widths.groupBy("delivery_id")
            .agg(F.max_by("n_fields", F.struct("count", "n_fields")).alias("line_width")))


def repair_headers(files: DataFrame, widths: DataFrame) -> DataFrame:
    """Name the unlabelled first column ``id`` when the header is one field short.

    ``files`` needs ``delivery_id`` and ``header``; ``widths`` is
    ``most_common_width``. Adds ``width``, ``line_width``, ``repaired`` and
    ``new_header``. Files without data lines are dropped.
    """
    width = F.size(F.coalesce(F.col("header"), F.array().cast("array<string>")))
    repaired = F.col("line_width") == width + 1
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return files.join(widths, "delivery_id").withColumns({
        "width": width.cast("int"),
        "line_width": F.col("line_width").cast("int"),
        "repaired": repaired,
        "new_header": F.when(repaired, F.array_prepend(header, "id")).otherwise(header)})


def _first_match(header: Column, predicate) -> Column:
    return F.get(F.filter(header, predicate), 0)


def key_column_names(header: Column) -> tuple[Column, Column]:
    """The ward and precinct columns of a header, as written.

    Ward: the field equal to 'ward' ignoring case, else the first field
    containing 'ward'. Precinct: the field equal to 'precinct' ignoring case,
    else the first field other than ``precinct_id`` containing 'precinct'.
    """
    ward = F.coalesce(_first_match(header, lambda h: F.lower(h) == "ward"),
                      _first_match(header, lambda h: F.lower(h).contains("ward")))
    precinct = F.coalesce(_first_match(header, lambda h: F.lower(h) == "precinct"),
                          _first_match(header, lambda h: (h != "precinct_id") & F.lower(h).contains("precinct")))
    return ward, precinct


def find_key_columns(files: DataFrame, header_col: str = "new_header") -> DataFrame:
    """Add ``ward_column``, ``precinct_column`` and ``status`` ('ok' or 'missing key columns')."""
    ward, precinct = key_column_names(F.col(header_col))
    status = F.when(ward.isNotNull() & precinct.isNotNull(), F.lit("ok")).otherwise(F.lit("missing key columns"))
    return files.withColumns({"ward_column": ward, "precinct_column": precinct, "status": status})


def cell_of(header: Column, cells: Column, name: Column) -> Column:
    """The line's cell under the header field ``name``; NULL if absent or the line is short."""
    return F.get(cells, (F.array_position(header, name) - 1).cast("int"))


def line_keys(lines_with_header: DataFrame, header_col: str = "new_header") -> DataFrame:
    """Per data line: its ward and precinct cells and the uniform ``precinct_id``."""
    header = F.col(header_col)
    ward = F.when(F.col("ward_column").isNotNull(), cell_of(header, F.col("cells"), F.col("ward_column")))
    precinct = F.when(F.col("precinct_column").isNotNull(),
                      cell_of(header, F.col("cells"), F.col("precinct_column")))
    return lines_with_header.withColumns({"ward": ward, "precinct": precinct,
                                          "precinct_id": precinct_key(ward, precinct)})


# A legacy ID column: "id" in any case as a whole word or as a part between
# underscores or other separators, such as id, ID, row_id or old_id.
LEGACY_ID_PATTERN = r"(?i)(?<![\p{L}\p{N}])id(?![\p{L}\p{N}])"
# The looser rule: any name containing "id" in any case (which also drops a
# candidate called David).
LEGACY_ID_SUBSTRING_PATTERN = r"(?i)id"


def legacy_id_positions(header: Column, match: str = "word") -> Column:
    """Positions and names of old ID columns that re-keying removes.

    ``match='word'`` removes names with "id" as a whole word or an
    underscore-separated part; ``match='substring'`` removes every name
    containing "id". ``precinct_id`` always stays.
    """
    pattern = {"word": LEGACY_ID_PATTERN, "substring": LEGACY_ID_SUBSTRING_PATTERN}[match]
    indexed = F.transform(header, lambda h, i: F.struct(i.alias("position"), h.alias("column_name")))
    return F.filter(indexed, lambda o: (o["column_name"] != "precinct_id") & o["column_name"].rlike(pattern))
