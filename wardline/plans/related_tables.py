"""The results as related tables that store each fact once.

In the tall results table a precinct line's total stands on every option row,
so summing it counts votes several times. Here totals belong to lines, names to
contests and options, and shapes to boundaries, and keys relate them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.numbering import assign_consecutive_ids
from wardline.plans.archive import Archive
from wardline.plans.boundaries import Boundaries, attach_boundaries, numbered_boundaries
from wardline.session import scratch_path
from wardline.sources.versions import table_exists

#: The tables with their keys.
KEYS = {
    "elections": ["election_id"],
    "contests": ["election_id", "contest_id"],
    "options": ["option_key"],
    "boundaries": ["precinct_geometry_id"],
    "precinct_lines": ["line_key"],
    "votes": ["line_key", "option_key"],
}
#: Table, the table that it refers to; both share the latter's key columns.
REFERENCES = [("contests", "elections"), ("options", "contests"), ("precinct_lines", "contests"),
              ("precinct_lines", "boundaries"), ("votes", "precinct_lines"), ("votes", "options")]
VERSIONS = "version int, folder string"


def keyed_files(a: Archive) -> tuple[DataFrame, DataFrame]:
    """The result files that have data lines, with ``file_key`` and ``option_keys``, and the table of options.

    Options are numbered once per contest and exact name. Each file carries
    the keys of its own options in header order, so no vote has to look up its key.
    """
    filled = a.lines().where("line_no <> 0").select("delivery_id").distinct()
    files = assign_consecutive_ids(a.result_files().join(filled, "delivery_id", "left_semi"), ["election_id", "contest_id", "path"], "file_key")
    names = files.select("file_key", "election_id", "contest_id", F.inline("specs"))
    contest_option = ["election_id", "contest_id", "option_name"]
    options = assign_consecutive_ids(names.select(*contest_option).distinct(), contest_option, "option_key")
    in_order = F.array_sort(F.collect_list(F.struct("option_position", "option_key")))["option_key"]
    keys = names.join(options, contest_option).groupBy("file_key").agg(in_order.alias("option_keys"))
    return files.join(keys, "file_key"), options.select("option_key", *contest_option)


def related_tables(a: Archive, boundaries: DataFrame) -> dict[str, DataFrame]:
    """The six tables by name, not yet written.

    A line's key is its file's number and its place in the file, so lines get
    theirs without being sorted.
    """
    files, options = keyed_files(a)
    rows = a.result_rows(files, ("file_key", "option_keys")).withColumn(
        "line_key", F.shiftleft("file_key", 32) + F.col("line_no"))
    lines = attach_boundaries(rows.where("option_position = 0"), boundaries)
    return {
        "elections": files.select("election_id", "year", "election_date").distinct(),
        "contests": files.select("election_id", "contest_id", "contest_name").distinct(),
        "options": options,
        "boundaries": boundaries,
        "precinct_lines": lines.select("line_key", "election_id", "contest_id", "precinct_id", "ward", "precinct",
                                       "total_votes", "precinct_geometry_id"),
        "votes": rows.select("line_key", F.get("option_keys", F.col("option_position")).alias("option_key"),
                             "option_votes", "option_percent"),
    }


def key_faults(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of repeated or NULL keys per table, and of references without a row, as ``rule, faults``.

    A line without a boundary refers to none.
    """
    checks = []
    for name, key in KEYS.items():
        missing = reduce(lambda a, b: a | b, (F.col(column).isNull() for column in key))
        checks.append(tables[name].groupBy(*key).count().where((F.col("count") > 1) | missing)
                      .agg(F.count("*").alias("faults")).select(F.lit(f"{name} has unique keys").alias("rule"), "faults"))
    for name, target in REFERENCES:
        key = KEYS[target]
        used = tables[name].select(*key).dropna().distinct()
        checks.append(used.join(tables[target].select(*key), key, "left_anti").agg(F.count("*").alias("faults"))
                      .select(F.lit(f"{name} refer to {target}").alias("rule"), "faults"))
    return reduce(DataFrame.unionByName, checks)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the tables published last under ``root``; 0 and None before the first."""
    if not table_exists(spark, f"{root}/versions", VERSIONS):
        return 0, None
    latest = spark.read.schema(VERSIONS).parquet(f"{root}/versions").orderBy(F.desc("version")).first()
    return (latest.version, latest.folder) if latest else (0, None)


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables published last under ``root``."""
    folder = latest_version(spark, root)[1]
    return {name: spark.read.parquet(f"{root}/{folder}/{name}") for name in KEYS}


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the six tables, check their keys, and let them replace those published before.

    They go to a new folder, and naming it as the latest is the last step. So
    a stop or a broken key leaves the earlier tables in place.
    """
    version = latest_version(spark, root)[0]
    folder = f"tables-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{folder}/{name}")
    written = {name: spark.read.schema(rows.schema).parquet(f"{root}/{folder}/{name}") for name, rows in tables.items()}
    broken = key_faults(written).where("faults > 0").collect()
    if broken:
        raise ValueError("; ".join(f"not true that {row.rule}: {row.faults} faults" for row in broken))
    (spark.createDataFrame([(folder,)], "folder string").coalesce(1)
     .write.parquet(f"{root}/versions/version={version + 1}"))
    return written


def joined_results(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per result again, from the related tables."""
    lines = tables["precinct_lines"].drop("election_id", "contest_id")
    labels = (tables["options"].join(tables["contests"], KEYS["contests"]).join(tables["elections"], KEYS["elections"]))
    return tables["votes"].join(lines, "line_key").join(labels, "option_key").select(
        "option_key", "line_key", "year", "election_date", "election_id", "contest_id", "contest_name", "precinct_id",
        "ward", "precinct", "total_votes", "option_name", "option_votes", "option_percent", "precinct_geometry_id")


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the related tables under the shared checkpoint folder and join them back to one row per result."""
    tables = related_tables(Archive(spark, tables_dir), numbered_boundaries(Boundaries(spark, tables_dir)))
    return joined_results(publish_tables(spark, tables, scratch_path(spark, "related_tables")))
