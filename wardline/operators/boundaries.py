"""Precinct boundaries: resolve, pad, repair and deduplicate feature IDs.

The input has one row per feature of a boundary GeoJSON file. Property
names differ by file, so the ID field is chosen per file. IDs are then
padded, empty and zero IDs get generated names in feature order, and the
first feature of each ID is kept. Windows here are partitioned by file: a
boundary file is one map of one city, a few thousand features at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.geometry import geojson_coordinates_text, geojson_to_wkt, geojson_type, \
    json_object_as_text_map
from wardline.functions.text import is_ascii_digits, precinct_key

# Candidate ID properties in order of preference; WARD_PRECINCT stands for
# an ID built from the ward and precinct properties.
WARD_PRECINCT = "ward+precinct"
ID_FIELDS = ["precinct_id", "PRECINCT_ID", WARD_PRECINCT, "precinct", "PRECINCT", "ID"]
OK = "ok"
REJECTED = "rejected"


def geojson_features(features: DataFrame) -> DataFrame:
    """One row per feature with properties as a text map, geometry type and raw coordinates."""
    return features.select(
        "file_path", "feature_pos",
        json_object_as_text_map(F.col("properties")).alias("properties"),
        geojson_type(F.col("geometry")).alias("geometry_type"),
        geojson_coordinates_text(F.col("geometry")).alias("coordinates"))


def boundary_id_fields(features: DataFrame) -> DataFrame:
    """Per file, the property that holds the precinct ID, or rejected when none is known.

    A property is present when any feature of the file has it (exact case).
    """
    props = F.col("properties")
    names = ["precinct_id", "PRECINCT_ID", "ward", "precinct", "PRECINCT", "ID"]
    flag = {name: f"has_{i}" for i, name in enumerate(names)}
    per_file = features.groupBy("file_path").agg(
        *[F.bool_or(F.map_contains_key(props, F.lit(name))).alias(flag[name]) for name in names])
    choice = F.lit(None).cast("string")
    for name in reversed(ID_FIELDS):
        has = (F.col(flag["ward"]) & F.col(flag["precinct"])) if name == WARD_PRECINCT else F.col(flag[name])
        choice = F.when(has, F.lit(name)).otherwise(choice)
    return per_file.select("file_path", choice.alias("id_field"),
                           F.when(choice.isNull(), F.lit(REJECTED)).otherwise(F.lit(OK)).alias("status"))


def named_id(props: Column, id_field: Column) -> Column:
    """The text of the property that a file's ID is in; NULL where no property is known."""
    return (F.when(id_field == WARD_PRECINCT, precinct_key(props.getItem("ward"), props.getItem("precinct")))
            .otherwise(F.element_at(props, id_field)))


def raw_ids(features: DataFrame, fields: DataFrame) -> DataFrame:
    """Features of accepted files with ``raw_id``: the chosen property's text."""
    raw = named_id(F.col("properties"), F.col("id_field"))
    return (features.join(fields.where(F.col("status") == OK).select("file_path", "id_field"), "file_path")
            .withColumn("raw_id", raw))


def pad_decisions(ids: DataFrame, mode: str = "modal") -> DataFrame:
    """Per file: whether every ID is ASCII digits, the modal ID length and whether to pad.

    ``mode='modal'`` pads only when all IDs are digits and the most common
    length is 4 (ties to the shorter); ``mode='always'`` pads every file
    whose IDs are all digits.
    """
    if mode not in ("modal", "always"):
        raise ValueError(f"unknown padding mode {mode!r}")
    per_length = (ids.groupBy("file_path", F.length("raw_id").alias("len"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.bool_and(is_ascii_digits(F.col("raw_id"))).alias("digits")))
    decisions = per_length.groupBy("file_path").agg(
        F.bool_and(F.col("digits")).alias("all_digits"),
        F.max_by("len", F.when(F.col("len").isNotNull(), F.struct(F.col("n"), -F.col("len")))).alias("modal_length"))
    padded = F.col("all_digits") & (F.col("modal_length") == 4) if mode == "modal" else F.col("all_digits")
    return decisions.select("file_path", "all_digits", F.col("modal_length").cast("int"), padded.alias("padded"))


def repair_ids(ids: DataFrame, decisions: DataFrame) -> DataFrame:
    """Pad, rename empty and zero IDs, and mark the first feature of each final ID.

    Empty or NULL IDs become GEN001, GEN002, ... and IDs equal to 0 or 00000
    (after padding) become ZERO001, ... in feature order per file. ``kept``
    is true for the first feature of each final ``precinct_id`` in the file.
    """
    padded_id = F.when(F.col("padded") & (F.length("raw_id") < 5), F.lpad("raw_id", 5, "0")).otherwise(
        F.col("raw_id"))
    is_empty = F.coalesce(F.col("raw_id"), F.lit("")) == ""
    is_zero = ~is_empty & F.col("padded_id").isin("0", "00000")
    in_file = Window.partitionBy("file_path").orderBy("feature_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = (ids.join(decisions.select("file_path", "padded"), "file_path")
              .withColumn("padded_id", padded_id)
              .withColumn("empty_no", F.count_if(is_empty).over(in_file))
              .withColumn("zero_no", F.count_if(is_zero).over(in_file)))
    final_id = (F.when(is_empty, F.format_string("GEN%03d", F.col("empty_no")))
                .when(is_zero, F.format_string("ZERO%03d", F.col("zero_no")))
                .otherwise(F.col("padded_id")))
    first = Window.partitionBy("file_path", "precinct_id").orderBy("feature_pos")
    return (staged.withColumn("precinct_id", final_id)
            .withColumn("kept", F.row_number().over(first) == 1)
            .withColumn("is_empty", is_empty)
            .withColumn("is_zero", is_zero)
            .drop("empty_no", "zero_no"))


def id_length_histogram(ids: DataFrame) -> DataFrame:
    return (ids.groupBy("file_path", F.length("raw_id").cast("int").alias("id_length"))
            .agg(F.count(F.lit(1)).alias("id_count")))


def duplicate_id_counts(ids: DataFrame) -> DataFrame:
    return (ids.where(F.coalesce(F.col("raw_id"), F.lit("")) != "")
            .groupBy("file_path", "raw_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .withColumn("extra_copies", F.col("copies") - 1))


def top_duplicate_ids(ids: DataFrame, features: DataFrame, k: int = 5) -> DataFrame:
    """Every feature record, without geometry, of the ``k`` most repeated IDs per file."""
    rank = Window.partitionBy("file_path").orderBy(F.col("copies").desc(), F.col("raw_id").asc())
    top = (duplicate_id_counts(ids).withColumn("id_rank", F.row_number().over(rank))
           .where(F.col("id_rank") <= k).select("file_path", "raw_id", "id_rank"))
    return (ids.select("file_path", "feature_pos", "raw_id").join(top, ["file_path", "raw_id"])
            .join(features.select("file_path", "feature_pos", "properties"), ["file_path", "feature_pos"])
            .select("file_path", F.col("id_rank").cast("int"), "raw_id", "feature_pos", "properties"))


def id_samples(repaired: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` features per file of each problem kind: empty, zero, extra duplicate."""
    kind = (F.when(F.col("is_empty"), F.lit("empty")).when(F.col("is_zero"), F.lit("zero"))
            .when(~F.col("kept"), F.lit("extra_duplicate")))
    first = Window.partitionBy("file_path", "kind").orderBy("feature_pos")
    return (repaired.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
            .select("file_path", "kind", "feature_pos", "raw_id"))


def invalid_id_counts(ids: DataFrame) -> DataFrame:
    raw = F.col("raw_id")
    return ids.groupBy("file_path").agg(
        F.count_if(F.coalesce(raw, F.lit("")) == "").alias("empty_ids"),
        F.count_if(raw == "00000").alias("audit_zero_ids"),
        F.count_if(raw.isin("0", "00000")).alias("loader_zero_ids"))


def geojson_profile(features: DataFrame) -> DataFrame:
    """Per file: top-level type, feature count, first feature's properties and property names."""
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("props")))))
    return (features.withColumn("props", json_object_as_text_map(F.col("properties")))
            .groupBy("file_path")
            .agg(F.max("collection_type").alias("collection_type"),
                 F.count(F.lit(1)).alias("feature_count"),
                 F.max(F.when(F.col("feature_pos") == 0, F.col("properties"))).alias("first_properties"),
                 names.alias("property_names")))


def audit_files(features: DataFrame, fields: DataFrame) -> DataFrame:
    """Per file: feature count, duplicated IDs and empty or zero IDs, before any repair."""
    ids = raw_ids(features, fields)
    dups = duplicate_id_counts(ids).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("duplicate_ids"), F.sum("copies").alias("duplicate_rows"))
    raw = F.col("raw_id")
    counts = ids.groupBy("file_path").agg(
        F.count_if(F.coalesce(F.trim(raw), F.lit("")) == "").alias("empty_ids"),
        F.count_if(raw.isin("0", "00000")).alias("zero_ids"))
    totals = features.groupBy("file_path").agg(F.count(F.lit(1)).alias("feature_count"))
    ok = fields.select("file_path", (F.col("status") == OK).alias("ok"))

    def when_ok(count: Column) -> Column:
        return F.when(F.col("ok"), F.coalesce(count, F.lit(0)).cast("bigint"))

    return (totals.join(ok, "file_path", "left").join(dups, "file_path", "left").join(counts, "file_path", "left")
            .select("file_path", "feature_count",
                    when_ok(F.col("duplicate_ids")).alias("duplicate_ids"),
                    when_ok(F.col("duplicate_rows")).alias("duplicate_rows"),
                    when_ok(F.col("duplicate_rows") - F.col("duplicate_ids")).alias("extra_copies"),
                    when_ok(F.col("empty_ids")).alias("empty_ids"),
                    when_ok(F.col("zero_ids")).alias("zero_ids")))


def boundary_rows(repaired: DataFrame, features: DataFrame, vintages: DataFrame) -> DataFrame:
    """Kept features of vintage files with validity years and WKT geometry (no IDs yet)."""
    shapes = features.select("file_path", "feature_pos", geojson_to_wkt(F.col("geometry")).alias("geometry"))
    return (repaired.where("kept").select("file_path", "feature_pos", "precinct_id")
            .join(vintages.select("file_path", "valid_from_year", "valid_to_year"), "file_path")
            .join(shapes, ["file_path", "feature_pos"]))


def covers(year: Column, valid_from: Column, valid_to: Column) -> Column:
    """True when a vintage valid from ``valid_from`` to ``valid_to`` (NULL: still valid) covers ``year``."""
    return (valid_from <= year) & (valid_to.isNull() | (year <= valid_to))


def year_vintages(years: DataFrame, vintages: DataFrame) -> DataFrame:
    """The vintage valid in each distinct year: ``year, valid_from_year, file_path``.

    Both inputs are tiny (distinct years, one row per boundary file), so the
    range condition is evaluated on them alone; larger tables then join the
    result on ``year`` by equality.
    """
    distinct_years = years.select("year").where(F.col("year").isNotNull()).distinct()
    v = vintages.select("valid_from_year", "valid_to_year", "file_path")
    return (distinct_years.join(v, covers(F.col("year"), F.col("valid_from_year"),
                                                       F.col("valid_to_year")))
            .select("year", "valid_from_year", "file_path"))
