"""Jobs over the precinct boundary files and their join to the results.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import boundaries as b
from wardline.operators import contest_files as cf
from wardline.operators.numbering import assign_consecutive_ids
from wardline.plans.archive import RESULT_COLUMNS, Archive
from wardline.plans.results import numbered_results
from wardline.session import scratch_path
from wardline.sources import tables as t
from wardline.sources.versions import VersionedTable

GEOMETRY_COLUMNS = ["precinct_geometry_id", "precinct_id", "valid_from_year", "valid_to_year", "geometry"]
GEOMETRY_SCHEMA = ("precinct_geometry_id bigint, precinct_id string, valid_from_year int, valid_to_year int, "
                   "geometry string")


class Boundaries:
    """The boundary tables of one archive folder and the plans derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, pad_mode: str = "modal"):
        """``pad_mode`` is ``'modal'`` (pad when the commonest length is 4) or ``'always'``."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.pad_mode = pad_mode

    def features(self) -> DataFrame:
        """Boundary features with properties parsed; copies of a feature count once."""
        return self.raw_features().withColumn("properties", b.json_object_as_text_map(F.col("properties")))

    def raw_features(self) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, t.BOUNDARY_FEATURES).dropDuplicates(
            ["file_path", "feature_pos"])

    def vintages(self) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, t.BOUNDARY_VINTAGES)

    def id_fields(self) -> DataFrame:
        return b.boundary_id_fields(self.features())

    def ids(self) -> DataFrame:
        return b.raw_ids(self.features(), self.id_fields())

    def decisions(self) -> DataFrame:
        return b.pad_decisions(self.ids(), self.pad_mode)

    def repaired(self) -> DataFrame:
        ids = self.ids()
        return b.repair_ids(ids, b.pad_decisions(ids, self.pad_mode))

    def stored_rows(self, vintage_from: int | None = None) -> DataFrame:
        """Rows to store for the vintage files, without IDs (optionally one vintage only)."""
        vintages = self.vintages()
        if vintage_from is not None:
            vintages = vintages.where(F.col("valid_from_year") == vintage_from)
        return b.boundary_rows(self.repaired(), self.raw_features(), vintages)


def geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per boundary feature with a text map of properties and the geometry type."""
    return b.geojson_features(Boundaries(spark, tables_dir).raw_features())


def boundary_id_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The property holding the precinct ID in each boundary file, or rejected."""
    return Boundaries(spark, tables_dir).id_fields()


def repaired_boundary_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved, padded, repaired and deduplicated precinct ID of each feature."""
    return Boundaries(spark, tables_dir).repaired().select("file_path", "feature_pos", "raw_id", "precinct_id",
                                                           "kept")


def id_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw IDs of each length per boundary file."""
    return b.id_length_histogram(Boundaries(spark, tables_dir).ids())


def duplicate_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw IDs occurring more than once per file, with all and extra copies."""
    return b.duplicate_id_counts(Boundaries(spark, tables_dir).ids())


def top_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the five most repeated IDs per file, without geometry."""
    bd = Boundaries(spark, tables_dir)
    return b.top_duplicate_ids(bd.ids(), bd.raw_features())


def id_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five features per file of each problem kind."""
    return b.id_samples(Boundaries(spark, tables_dir).repaired())


def geojson_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, feature count, first properties and property names of each boundary file."""
    return b.geojson_profile(Boundaries(spark, tables_dir).raw_features())


def invalid_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and zero IDs per file, as the audit and the loader count them."""
    return b.invalid_id_counts(Boundaries(spark, tables_dir).ids())


def boundary_pad_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file's IDs get padded to five digits, and why."""
    return Boundaries(spark, tables_dir).decisions()


def boundary_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's geometry as WKT."""
    return Boundaries(spark, tables_dir).raw_features().select(
        "file_path", "feature_pos", b.geojson_to_wkt(F.col("geometry")).alias("wkt"))


def audit_boundary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature count, duplicated IDs and empty or zero IDs per file, before loading."""
    bd = Boundaries(spark, tables_dir)
    return b.audit_files(bd.features(), bd.id_fields())


# --- the stored boundary table --------------------------------------------

@dataclass
class BoundaryLoad:
    """What a boundary load stored and reported."""

    stored: DataFrame
    counts_by_vintage: DataFrame
    zero_ids: DataFrame
    rejected_files: DataFrame
    path: str


def numbered_boundaries(bd: Boundaries) -> DataFrame:
    """Stored rows of every vintage, numbered 1, 2, ... by vintage start and feature order."""
    return assign_consecutive_ids(bd.stored_rows(), ["valid_from_year", "feature_pos", "file_path"],
                                  "precinct_geometry_id").select(*GEOMETRY_COLUMNS)


def counts_by_vintage(stored: DataFrame) -> DataFrame:
    """Stored precincts per vintage; an open end shows as 'present'."""
    return (stored.groupBy("valid_from_year", "valid_to_year").agg(F.count(F.lit(1)).alias("precinct_count"))
            .select("valid_from_year",
                    F.coalesce(F.col("valid_to_year").cast("string"), F.lit("present")).alias("valid_to"),
                    "precinct_count")
            .orderBy("valid_from_year"))


def stored_zero_id_rows(stored: DataFrame) -> DataFrame:
    """Stored rows whose precinct ID is still 00000."""
    return stored.where(F.col("precinct_id") == "00000").select("precinct_id", "valid_from_year")


def rejected_boundary_files(bd: Boundaries) -> DataFrame:
    """Vintage files with no known ID property, with the reason."""
    return (bd.vintages().join(bd.id_fields().where(F.col("status") == b.REJECTED), "file_path")
            .select("file_path", "valid_from_year", F.lit("no precinct ID property").alias("reason")))


def boundary_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored boundaries at ``path``, partitioned by the year that a vintage starts in."""
    return VersionedTable(spark, path, GEOMETRY_SCHEMA, "valid_from_year")


def run_boundary_load(spark: SparkSession, tables_dir: str, output_path: str) -> BoundaryLoad:
    """Load all vintages into the table at ``output_path``, replacing its rows."""
    bd = Boundaries(spark, tables_dir)
    table = boundary_table(spark, output_path)
    table.publish(numbered_boundaries(bd))
    stored = table.read()
    return BoundaryLoad(stored, counts_by_vintage(stored), stored_zero_id_rows(stored),
                        rejected_boundary_files(bd), output_path)


def load_precinct_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full boundary load into a fresh table under the shared checkpoint folder."""
    return run_boundary_load(spark, tables_dir, scratch_path(spark, "precinct_geometries")).stored


def geometry_counts_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored precincts per vintage after a full load."""
    return counts_by_vintage(numbered_boundaries(Boundaries(spark, tables_dir)))


def stored_zero_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows still carrying the ID 00000 after a full load."""
    return stored_zero_id_rows(numbered_boundaries(Boundaries(spark, tables_dir)))


def reload_vintage(spark: SparkSession, tables_dir: str, table_path: str, valid_from_year: int) -> DataFrame:
    """Replace one stored vintage with a fresh load of its file; other vintages stay.

    The new rows are numbered after the largest ID stored before the reload.
    If the vintage's file is rejected, or gives no rows, the stored rows stay.
    """
    table = boundary_table(spark, table_path)
    largest = table.read().agg(F.max("precinct_geometry_id")).first()[0] or 0
    fresh = assign_consecutive_ids(Boundaries(spark, tables_dir).stored_rows(valid_from_year), ["feature_pos", "file_path"],
                                   "precinct_geometry_id", start=largest + 1).select(*GEOMETRY_COLUMNS)
    if not fresh.isEmpty():
        table.publish(fresh, {valid_from_year})
    return table.read()


def reload_boundary_vintage(spark: SparkSession, tables_dir: str, valid_from_year: int = 2022) -> DataFrame:
    """Full load, then a reload of the vintage starting in ``valid_from_year``."""
    path = run_boundary_load(spark, tables_dir, scratch_path(spark, "precinct_geometries")).path
    return reload_vintage(spark, tables_dir, path, valid_from_year)


# --- results joined to boundaries ----------------------------------------

def attach_boundaries(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join of result rows to the boundary valid in their year, by exact ``precinct_id``.

    Vintages do not overlap and IDs are unique per vintage, so a row matches
    at most one boundary and the row count is kept. The join is an equi-join
    on ``precinct_id`` with the year range as a further condition.
    """
    g = stored.select(F.col("precinct_id").alias("g_precinct_id"), "precinct_geometry_id",
                      "valid_from_year", F.col("valid_to_year").alias("g_valid_to"), "geometry")
    cond = (F.col("precinct_id") == F.col("g_precinct_id")) & b.covers(
        F.col("year"), F.col("valid_from_year"), F.col("g_valid_to"))
    return rows.join(g, cond, "left").drop("g_precinct_id", "g_valid_to")


def results_with_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result row with the boundary valid in its election's year, or NULLs."""
    stored = numbered_boundaries(Boundaries(spark, tables_dir))
    return attach_boundaries(numbered_results(Archive(spark, tables_dir)), stored).select(
        *RESULT_COLUMNS, "precinct_geometry_id", "valid_from_year", "geometry")


def precinct_votes(rows: DataFrame) -> DataFrame:
    """Votes and precinct totals per election, contest, precinct and option; rows without a precinct are left out."""
    return (rows.where(F.col("precinct_id").isNotNull()).groupBy("election_id", "contest_id", "precinct_id", "option_name")
            .agg(F.max("contest_name").alias("contest_name"), F.max("year").alias("year"),
                 F.sum("option_votes").cast("bigint").alias("option_votes"),
                 F.sum("total_votes").cast("bigint").alias("total_votes")))


def contest_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per election, contest, precinct and option with the boundary of the election's year.

    Votes are summed first and the geometry joins the much smaller result.
    """
    sums = precinct_votes(Archive(spark, tables_dir).result_rows())
    stored = numbered_boundaries(Boundaries(spark, tables_dir))
    return attach_boundaries(sums, stored).select(
        "election_id", "contest_id", "contest_name", "year", "precinct_id", "option_name", "option_votes",
        "total_votes", "valid_from_year", "geometry")


def precinct_turnout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered voters, ballots and turnout per election and precinct, with its boundary."""
    rows = (Archive(spark, tables_dir).result_rows()
            .where((F.col("kind") == cf.TURNOUT) & F.col("precinct_id").isNotNull()))
    sums = (rows.groupBy("election_id", "precinct_id")
            .agg(F.max("year").alias("year"),
                 F.coalesce(F.sum(F.when(F.col("option_name") == "registered", F.col("option_votes"))),
                            F.lit(0)).cast("bigint").alias("registered"),
                 F.coalesce(F.sum(F.when(F.col("option_name") == "ballots", F.col("option_votes"))),
                            F.lit(0)).cast("bigint").alias("ballots")))
    turnout = F.when(F.col("registered") != 0, 100.0 * F.col("ballots") / F.col("registered"))
    stored = numbered_boundaries(Boundaries(spark, tables_dir))
    return attach_boundaries(sums, stored).select(
        "election_id", "year", "precinct_id", "registered", "ballots", turnout.alias("turnout"), "geometry")


def unmatched_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result precincts per election with no boundary in the vintage valid for the year."""
    bd = Boundaries(spark, tables_dir)
    rows = Archive(spark, tables_dir).result_rows().where(F.col("precinct_id").isNotNull())
    per_precinct = rows.groupBy("election_id", "precinct_id").agg(
        F.max("year").alias("year"), F.count(F.lit(1)).alias("result_rows"))
    matched = attach_boundaries(per_precinct, numbered_boundaries(bd))
    covered = b.year_vintages(per_precinct.select("year"), bd.vintages()).select(
        "year", F.lit(True).alias("has_vintage")).distinct()
    return (matched.where(F.col("precinct_geometry_id").isNull())
            .join(covered, "year", "left")
            .select("election_id", "year", "precinct_id",
                    F.coalesce("has_vintage", F.lit(False)).alias("has_vintage"), "result_rows"))


def election_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metadata election with the boundary vintage valid in its year."""
    elections = Archive(spark, tables_dir).elections().select("election_id", "year")
    by_year = b.year_vintages(elections, Boundaries(spark, tables_dir).vintages())
    return elections.join(by_year, "year", "left").select("election_id", "year", "valid_from_year",
                                                           "file_path")


def boundary_load_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vintage boundary files the load rejects, with the reason."""
    return rejected_boundary_files(Boundaries(spark, tables_dir))
