"""Merge newly delivered contest files into a stored results table.

A file is affected when new lines belong to its current delivery: a new
delivery replaces all rows of the older one, and more lines of the current
delivery change its rows. Affected files are loaded again from all of their
current lines; every other file keeps its rows and IDs. New rows get unique
IDs above the largest stored ``result_id``.

Only the ``year`` partitions that change are written anew, once, and then
published together (see ``wardline.sources.versions``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.archive import RESULT_COLUMNS, Archive
from wardline.plans.results import STORED_COLUMNS, numbered_rows, results_table, rows_to_merge
from wardline.session import scratch_path
from wardline.sources import tables as t
from wardline.sources.deliveries import latest_deliveries
from wardline.sources.versions import VersionedTable


@dataclass
class MergeReport:
    """Files whose rows were replaced and files added by one merge.

    ``file_changes`` has one row per file with rows before or after the
    merge: ``path``, ``change`` (replaced or added), ``rows_removed`` and
    ``rows_added``.
    """

    replaced_files: DataFrame
    added_files: DataFrame
    rewritten_years: list
    file_changes: DataFrame


def affected_files(all_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Paths whose current delivery (over ``all_lines``) has lines among ``new_lines``."""
    touched = new_lines.select("path", "delivery_id").distinct()
    return latest_deliveries(all_lines).join(touched, ["path", "delivery_id"], "left_semi").select(
        "path", "delivery_id")


def replace_file_rows(table: VersionedTable, affected: DataFrame,
                      new_rows_of: Callable[[int], tuple[DataFrame, DataFrame]]) -> MergeReport:
    """Replace the stored rows of the ``affected`` paths with freshly loaded rows.

    ``new_rows_of(start)`` returns the affected files' rows numbered from
    ``start``, and a table with the ``year`` of each file that has rows. Only the years of removed or added rows are written anew.
    """
    stored = table.read().select(*STORED_COLUMNS)
    paths = affected.select("path").distinct()
    old_rows = stored.join(paths, "path", "left_semi")
    new_rows, new_files = new_rows_of((stored.agg(F.max("result_id")).first()[0] or 0) + 1)
    # Both sides stay readable after the merge, as no stored file is ever replaced.
    before = old_rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_removed"))
    after = new_rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_added"))
    report = before.join(after, "path", "full_outer").select(
        "path", F.when(F.col("rows_removed").isNotNull(), F.lit("replaced")).otherwise(F.lit("added")).alias("change"),
        F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), F.coalesce("rows_added", F.lit(0)).alias("rows_added"))
    years = {r[0] for r in old_rows.select("year").union(new_files.select("year")).distinct().collect()}
    in_years = F.coalesce(F.col("year").isin([y for y in years if y is not None]), F.lit(None in years))
    table.publish(stored.where(in_years).join(paths, "path", "left_anti").unionByName(new_rows), years)
    return MergeReport(replaced_files=report.where(F.col("change") == "replaced").select("path"),
                       added_files=report.where(F.col("change") == "added").select("path"),
                       rewritten_years=sorted(years, key=lambda y: (y is None, y)),
                       file_changes=report)


def merge_lines(tables_dir: str, table: VersionedTable, all_lines: DataFrame, new_lines: DataFrame) -> MergeReport:
    """Merge ``new_lines`` (already part of ``all_lines``) into the results table."""
    # Every scan of the log below asks for the affected files, so they are found once.
    staged = scratch_path(table.spark, "affected-files")
    affected_files(all_lines, new_lines).write.parquet(staged)
    affected = table.spark.read.schema("path string, delivery_id bigint").parquet(staged)
    current = all_lines.join(affected, ["path", "delivery_id"], "left_semi")

    def new_rows_of(start: int) -> tuple[DataFrame, DataFrame]:
        return rows_to_merge(Archive(table.spark, tables_dir, lines=current), start)

    return replace_file_rows(table, affected, new_rows_of)


def upsert_since(spark: SparkSession, tables_dir: str, cutoff: dt.datetime, table_path: str) -> MergeReport:
    """Load the lines received before ``cutoff``, then merge those received since."""
    lines = t.read_table(spark, tables_dir, t.CONTEST_LINES)
    # The cutoff is a wall-clock time, like received_at.
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    earlier = lines.where(F.col("received_at") < at)
    table = results_table(spark, table_path)
    table.publish(numbered_rows(Archive(spark, tables_dir, lines=earlier)))
    return merge_lines(tables_dir, table, lines, lines.where(F.col("received_at") >= at))


def upsert_redelivered_results(spark: SparkSession, tables_dir: str,
                               cutoff: dt.datetime = dt.datetime(2015, 1, 1)) -> DataFrame:
    """Results table after loading lines before ``cutoff`` and merging the rest."""
    path = scratch_path(spark, "election_results")
    upsert_since(spark, tables_dir, cutoff, path)
    return results_table(spark, path).read().select(*RESULT_COLUMNS)
