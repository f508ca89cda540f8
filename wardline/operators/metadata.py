"""The results metadata: elections, races, listing labels and result pages.

The metadata is a keyed document, one entry per election id, with year,
date, label and a ``races`` object from contest id to name. It arrives as
rows of entry JSON with a source: a manual entry replaces the scraped entry
with the same key, races included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import digits_to_int, is_ascii_digits, strip_space

MANUAL = "manual"
SCRAPED = "scraped"


def json_int_field(doc: Column, name: str) -> Column:
    """A member of a JSON object if it is a JSON integer, else NULL."""
    return F.from_json(doc, f"struct<`{name}`:int>")[name]


def json_text_field(doc: Column, name: str) -> Column:
    """A member of a JSON object as text: strings as written, numbers as their JSON text."""
    return F.from_json(doc, f"struct<`{name}`:string>")[name]


def json_races(doc: Column) -> Column:
    """The ``races`` object of an entry as a map from race key to name."""
    return F.from_json(doc, "struct<races:map<string,string>>")["races"]


def merge_manual_entries(meta: DataFrame) -> DataFrame:
    """One row per entry key; a manual entry replaces the scraped one whole."""
    return (meta.dropDuplicates(["entry_key", "source"])
            .groupBy("entry_key")
            .agg(F.max_by(F.struct("source", "entry_json"), F.col("source") == MANUAL).alias("e"))
            .select("entry_key", "e.source", "e.entry_json"))


def election_entries(merged: DataFrame) -> DataFrame:
    """Entries whose key is all ASCII digits, with ``election_id``."""
    return (merged.where(is_ascii_digits(F.col("entry_key")))
            .withColumn("election_id", digits_to_int(F.col("entry_key"))))


def metadata_elections(merged: DataFrame) -> DataFrame:
    """One row per election: ``election_id, year, election_date, label``."""
    doc = F.col("entry_json")
    return election_entries(merged).select(
        "election_id",
        json_int_field(doc, "year").alias("year"),
        json_text_field(doc, "date").alias("election_date"),
        json_text_field(doc, "label").alias("label"))


def metadata_races(merged: DataFrame) -> DataFrame:
    """One row per election and race: ``election_id, contest_id, contest_name``."""
    races = (election_entries(merged)
             .select("election_id", F.explode(json_races(F.col("entry_json"))).alias("race_key", "contest_name")))
    return (races.where(is_ascii_digits(F.col("race_key")))
            .select("election_id", digits_to_int(F.col("race_key")).alias("contest_id"), "contest_name"))


def metadata_profile(merged: DataFrame) -> DataFrame:
    """Number of election keys and the ascending distinct years they span.

    A year counts when it is a JSON integer or text that is a whole number.
    """
    year_text = F.trim(json_text_field(F.col("entry_json"), "year"))
    entries = election_entries(merged).select(digits_to_int(year_text).alias("year"))
    return entries.agg(F.count(F.lit(1)).alias("election_keys"),
                       F.sort_array(F.collect_set("year")).alias("years"))


# --- listing labels and result pages -------------------------------------

def parse_label(label_text: Column) -> dict[str, Column]:
    """Year, date and label of a listing text ``<year> <kind> - <date>``.

    Words split on single spaces: the year is the first word as a whole
    number, the date the last word, and the label the text with every
    `` - <date>`` removed.
    """
    words = F.split(label_text, " ")
    date = F.element_at(words, -1)
    return {
        "year": digits_to_int(F.get(words, 0)),
        "election_date": date,
        "label": F.replace(label_text, F.concat(F.lit(" - "), date), F.lit("")),
    }


def parsed_election_labels(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, election_key, year, election_date, label``."""
    parts = parse_label(F.col("label_text"))
    return pages.select("page_id", "election_key", *[c.alias(n) for n, c in parts.items()])


# The element with id "race" (any tag) and the options inside it.
RACE_ELEMENT_PATTERN = r"(?is)<([a-z][a-z0-9]*)\b[^>]*\bid\s*=\s*[\"']race[\"'][^>]*>(.*?)</\1\s*>"
OPTION_PATTERN = r"(?is)<option\b[^>]*?\bvalue\s*=\s*\"([^\"]*)\"[^>]*>(.*?)</option\s*>"

# The five character references decoded in race names, "&amp;" last so that
# a decoded ampersand never starts a new reference.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]

# Party suffixes removed from the end of a race name; the space before stays.
PARTY_SUFFIX_PATTERN = r"- (REP|DEM|LIB)$"


def decode_entities(text: Column) -> Column:
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def strip_party_suffix(name: Column) -> Column:
    """Remove a final ``- REP``, ``- DEM`` or ``- LIB``; ``- GRN`` and others stay."""
    return F.regexp_replace(name, PARTY_SUFFIX_PATTERN, "")


def race_name(option_text: Column) -> Column:
    """Option text decoded, cut at the first line break, trimmed, party suffix removed."""
    first_line = F.regexp_extract(decode_entities(option_text), r"^([^\r\n]*)", 1)
    return strip_party_suffix(strip_space(first_line))


def race_options(pages: DataFrame) -> DataFrame:
    """Each page's race list: ``page_id, election_key, race_key, race_name``.

    Options come from the element with id ``race``, in page order; a blank
    value becomes '0' and a repeated value keeps its last option.
    """
    section = F.regexp_extract(F.col("html"), RACE_ELEMENT_PATTERN, 2)
    values = F.regexp_extract_all(section, F.lit(OPTION_PATTERN), 1)
    texts = F.regexp_extract_all(section, F.lit(OPTION_PATTERN), 2)
    options = (pages.select("page_id", "election_key",
                            F.posexplode(F.arrays_zip(values.alias("value"), texts.alias("text"))).alias("pos", "o"))
               .select("page_id", "election_key", "pos",
                       F.coalesce(F.nullif(strip_space(F.col("o.value")), F.lit("")), F.lit("0")).alias("race_key"),
                       race_name(F.col("o.text")).alias("race_name")))
    return (options.groupBy("page_id", "election_key", "race_key")
            .agg(F.max_by("race_name", "pos").alias("race_name")))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per election key, the page with the latest ``fetched_at`` (ties: larger ``page_id``)."""
    return (pages.groupBy("election_key")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


def built_entries(pages: DataFrame) -> DataFrame:
    """Entries built from the latest page of each election.

    Columns: ``entry_key, year, election_date, label, races`` (a map).
    """
    chosen = latest_pages(pages)
    page_rows = pages.join(chosen, ["election_key", "page_id"], "left_semi")
    labels = parsed_election_labels(page_rows)
    races = (race_options(page_rows)
             .groupBy("page_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("race_key", "race_name"))).alias("races")))
    return (labels.join(races, "page_id", "left")
            .select(F.col("election_key").alias("entry_key"), "year", "election_date", "label",
                    F.coalesce("races", F.create_map().cast("map<string,string>")).alias("races")))


def manual_entries(meta: DataFrame) -> DataFrame:
    """Manual entries of the metadata rows, parsed like built entries."""
    doc = F.col("entry_json")
    return (meta.where(F.col("source") == MANUAL).dropDuplicates(["entry_key"])
            .select("entry_key",
                    json_int_field(doc, "year").alias("year"),
                    json_text_field(doc, "date").alias("election_date"),
                    json_text_field(doc, "label").alias("label"),
                    json_races(doc).alias("races")))


def build_metadata(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """Built entries with manual entries replacing them whole; manual-only keys added."""
    manual = manual_entries(meta)
    built = built_entries(pages).join(manual.select("entry_key"), "entry_key", "left_anti")
    return built.unionByName(manual)


def metadata_document(entries: DataFrame) -> DataFrame:
    """One row with the whole nested metadata document, from entry key to entry.

    The document is one value by nature; it grows with the number of races.
    """
    body = F.struct(F.col("year"), F.col("election_date").alias("date"), F.col("label"), F.col("races"))
    member = F.to_json(F.create_map(F.col("entry_key"), body))
    members = F.array_sort(F.collect_list(F.substring(member, F.lit(2), F.length(member) - 2)))
    return entries.agg(F.concat(F.lit("{"), F.array_join(members, ",\n"), F.lit("}")).alias("value"))


# --- hand corrections ----------------------------------------------------

DROP = "drop"
SET = "set"
MOVE_TITLE = "move_title"


def patch_races(races: DataFrame, elections: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply hand corrections to ``metadata_races``.

    ``drop`` removes a race, ``set`` names it (adding it when absent); for
    one race the patch with the largest ``patch_id`` decides. Patches for
    unknown entries do nothing. Then each ``move_title`` patch moves a
    leading office title to the end of its entry's race names; when several
    titles match a name the largest ``patch_id`` applies, to the name as it
    stood before title moves.
    """
    known = elections.select("election_id")
    edits = (patches.where(F.col("action").isin(DROP, SET) & is_ascii_digits(F.col("entry_key"))
                           & is_ascii_digits(F.col("race_key")))
             .select(digits_to_int(F.col("entry_key")).alias("election_id"),
                     digits_to_int(F.col("race_key")).alias("contest_id"),
                     "patch_id", "action", "value")
             .join(known, "election_id", "left_semi")
             .groupBy("election_id", "contest_id")
             .agg(F.max_by(F.struct("action", "value"), "patch_id").alias("p"))
             .select("election_id", "contest_id", "p.action", "p.value"))
    edited = (races.join(edits, ["election_id", "contest_id"], "full_outer")
              .where(F.coalesce(F.col("action"), F.lit("")) != DROP)
              .select("election_id", "contest_id",
                      F.when(F.col("action") == SET, F.col("value")).otherwise(F.col("contest_name"))
                      .alias("contest_name")))
    titles = (patches.where((F.col("action") == MOVE_TITLE) & is_ascii_digits(F.col("entry_key"))
                            & F.col("value").isNotNull())
              .select(digits_to_int(F.col("entry_key")).alias("election_id"), "patch_id",
                      F.col("value").alias("title")))
    matched = (edited.join(titles, "election_id")
               .where(F.col("contest_name").startswith(F.col("title")))
               .groupBy("election_id", "contest_id")
               .agg(F.max_by("title", "patch_id").alias("title")))
    moved = F.concat(F.expr("substring(contest_name, length(title) + 2)"), F.lit(" "), F.col("title"))
    return (edited.join(matched, ["election_id", "contest_id"], "left")
            .select("election_id", "contest_id",
                    F.when(F.col("title").isNotNull(), moved).otherwise(F.col("contest_name")).alias("contest_name")))


def race_differences(stored: DataFrame, stored_elections: DataFrame,
                     built: DataFrame, built_elections: DataFrame) -> DataFrame:
    """Races added, removed or renamed between stored and built metadata.

    Only elections present on both sides are compared.
    """
    both = stored_elections.select("election_id").join(built_elections.select("election_id"), "election_id")
    s = stored.select("election_id", "contest_id", F.col("contest_name").alias("stored_name"),
                      F.lit(True).alias("in_stored"))
    b = built.select("election_id", "contest_id", F.col("contest_name").alias("built_name"),
                     F.lit(True).alias("in_built"))
    change = (F.when(F.col("in_stored").isNull(), F.lit("added"))
              .when(F.col("in_built").isNull(), F.lit("removed"))
              .when(~F.col("stored_name").eqNullSafe(F.col("built_name")), F.lit("renamed")))
    return (s.join(b, ["election_id", "contest_id"], "full_outer")
            .join(both, "election_id", "left_semi")
            .withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select("election_id", "contest_id", "change", "stored_name", "built_name"))
