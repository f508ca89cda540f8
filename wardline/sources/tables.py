"""Readers for the input tables of an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTEST_LINES = "contest_lines"
ELECTION_META = "election_meta"
RESULT_PAGES = "result_pages"
META_PATCHES = "meta_patches"
BOUNDARY_FEATURES = "boundary_features"
BOUNDARY_VINTAGES = "boundary_vintages"
TURNOUT_SHAPES = "turnout_shapes"


# Schemas of the input tables, given to the reader so that no job is spent
# inferring them from file footers.
SCHEMAS = {
    CONTEST_LINES: "path string, delivery_id bigint, received_at timestamp_ntz, line_no int, line string",
    ELECTION_META: "entry_key string, source string, entry_json string",
    RESULT_PAGES: "page_id bigint, election_key string, label_text string, fetched_at timestamp_ntz, html string",
    META_PATCHES: "patch_id bigint, entry_key string, race_key string, action string, value string",
    BOUNDARY_FEATURES: "file_path string, feature_pos int, collection_type string, properties string, "
                       "geometry string",
    BOUNDARY_VINTAGES: "file_path string, valid_from_year int, valid_to_year int",
    TURNOUT_SHAPES: "ward_precinct string, shape_leng string, shape_area string, ward_preci string, ward string, "
                    "precinct string, geometry string, registered_voters string, ballots_cast string, "
                    "turnout string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside an archive folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))
