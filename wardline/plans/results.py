"""Jobs over the delivered contest files: parsing, cleaning and the full load.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; ``tables_dir`` is a folder holding the input tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.text import clean_percent, clean_vote_count
from wardline.operators import contest_files as cf
from wardline.operators.numbering import assign_consecutive_ids
from wardline.operators.unpivot import count_fields, explode_cells, percent_fields
from wardline.plans.archive import LINEAGE_COLUMNS, RESULT_COLUMNS, RESULT_ORDER, Archive
from wardline.session import scratch_path
from wardline.sources.deliveries import current_lines, unique_lines
from wardline.sources.versions import VersionedTable

STORED_SCHEMA = ("result_id bigint, election_date string, election_id int, contest_id int, "
                 "contest_name string, precinct_id string, ward string, precinct string, total_votes int, "
                 "option_name string, option_votes int, option_percent double, path string, "
                 "delivery_id bigint, year int")
STORED_COLUMNS = RESULT_COLUMNS + LINEAGE_COLUMNS


def current_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current content of each path: its latest delivery, copies counted once."""
    return current_lines(Archive(spark, tables_dir).lines())


def discover_contest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current paths, whether each is a contest file, and the IDs its path names."""
    return Archive(spark, tables_dir).catalog().select(
        "path", "found", "election_id", "contest_id", "line_count")


def contest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every contest file, parsed under its own header."""
    a = Archive(spark, tables_dir)
    files = a.headers().where("found").select("delivery_id", "path", "election_id", "contest_id", "header")
    return a.data_lines(files).select("path", "election_id", "contest_id", "line_no", "header", "cells")


def contest_file_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contest file classed results, turnout or rejected, with the reason."""
    return Archive(spark, tables_dir).classes().select(
        "path", "election_id", "contest_id", "kind", "reason", "option_count", "data_lines")


def repaired_files(a: Archive) -> DataFrame:
    """Every current .csv file with data lines, with its header repaired when one field short."""
    files = a.headers().where("is_csv").select("delivery_id", "path", "folder", "file_name", "header")
    return cf.repair_headers(files, cf.most_common_width(a.lines()))


def repaired_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers one field short of their data lines get an ``id`` first column."""
    return repaired_files(Archive(spark, tables_dir)).select("path", "width", "line_width", "repaired", "new_header")


def key_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ward and precinct columns of each .csv file's repaired header."""
    return cf.find_key_columns(repaired_files(Archive(spark, tables_dir))).select(
        "path", "ward_column", "precinct_column", "status")


def _keyed_lines(a: Archive) -> DataFrame:
    files = (cf.find_key_columns(repaired_files(a)).where(F.col("status") == "ok")
             .select("delivery_id", "path", "new_header", "ward_column", "precinct_column"))
    return cf.line_keys(a.data_lines(files))


def precinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uniform five-character precinct key of every data line."""
    return _keyed_lines(Archive(spark, tables_dir)).select("path", "line_no", "ward", "precinct", "precinct_id")


def legacy_id_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old ID columns that re-keying removes, by file and position."""
    return (repaired_files(Archive(spark, tables_dir))
            .select("path", F.inline(cf.legacy_id_positions(F.col("new_header"))))
            .select("path", F.col("position").cast("int"), "column_name"))


def _results_lines(a: Archive) -> DataFrame:
    files = a.kinds().where(F.col("kind") == cf.RESULTS).select("delivery_id", "path", "header")
    return a.data_lines(files)


def clean_vote_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote-count cell of the results files, cleaned by the digit rule."""
    lines = _results_lines(Archive(spark, tables_dir))
    return explode_cells(lines, count_fields(F.col("header")), ["path"], clean_vote_count)


def clean_percent_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every option percentage cell of the results files, cleaned to 0-100."""
    lines = _results_lines(Archive(spark, tables_dir))
    return explode_cells(lines, percent_fields(F.col("header")), ["path"], clean_percent)


def option_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results files unpivoted to one row per precinct line and option."""
    return Archive(spark, tables_dir).tall_rows((cf.RESULTS,)).select(
        "election_id", "contest_id", "line_no", "option_position", "option_name", "precinct_id", "ward",
        "precinct", "total_votes", "option_votes", "option_percent")


def turnout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout files unpivoted to registered and ballots rows per precinct line."""
    return Archive(spark, tables_dir).tall_rows((cf.TURNOUT,)).select(
        "election_id", "contest_id", "line_no", "option_name", "precinct_id", "ward", "precinct",
        "total_votes", "option_votes", "option_percent")


# --- the full load --------------------------------------------------------

def file_offsets(files: DataFrame) -> DataFrame:
    """Add ``offset``, the result rows of all files before each one, by election and contest.

    Only one row per election meets in one task.
    """
    rows = F.col("line_count") * F.size("specs")
    elections = files.groupBy("election_id").agg(F.sum(rows).alias("own")).select(
        "election_id", (F.sum("own").over(Window.orderBy("election_id")) - F.col("own")).alias("before"))
    in_election = Window.partitionBy("election_id").orderBy("contest_id", "path")
    return (files.join(elections, "election_id")
            .withColumn("offset", F.col("before") + F.sum(rows).over(in_election) - rows).drop("before"))


def numbered_rows(a: Archive, start: int = 1) -> DataFrame:
    """Result rows with consecutive ``result_id`` values from ``start``, plus their lineage.

    The order is election, contest, option, line. Where each contest has one
    file and its lines count up from 1, a row's place follows from its file's
    offset, its option and its line, so no row is sorted or moved. Otherwise the
    rows are sorted.
    """
    counts = (unique_lines(a.lines().where("line_no <> 0"), ["delivery_id", "line_no"]).groupBy("delivery_id")
              .agg(F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("first"), F.max("line_no").alias("last")))
    staged = scratch_path(a.spark, "result-files")
    a.result_files().join(counts, "delivery_id").write.parquet(staged)
    files = a.spark.read.parquet(staged)
    shared = files.groupBy("election_id", "contest_id").count().where("count > 1")
    if files.where("first <> 1 or last <> line_count").isEmpty() and shared.isEmpty():
        place = F.col("offset") + F.col("option_position") * F.col("line_count") + F.col("line_no") - 1
        rows = (a.result_rows(file_offsets(files), ("offset", "line_count"))
                .withColumn("result_id", (F.lit(start) + place).cast("bigint")))
    else:
        rows = assign_consecutive_ids(a.result_rows(files), RESULT_ORDER, "result_id", start=start)
    return rows.withColumn("delivery_id", F.col("source_delivery_id")).select(*STORED_COLUMNS)


def rows_to_merge(a: Archive, start: int) -> tuple[DataFrame, DataFrame]:
    """Result rows with unique ``result_id`` values from ``start``, and the table of the files that give them.

    IDs may leave gaps. Each file gets room for all line numbers between its
    first and last, so no line is counted or compared with others beforehand.
    """
    first, last = F.min("line_no").cast("bigint"), F.max("line_no").cast("bigint")
    spans = a.lines().where("line_no <> 0").groupBy("delivery_id").agg(
        first.alias("first_line"), (last - first + 1).alias("line_count"))
    staged = scratch_path(a.spark, "result-files")
    a.result_files().join(spans, "delivery_id").write.parquet(staged)
    files = a.spark.read.parquet(staged)
    place = F.col("offset") + F.col("option_position") * F.col("line_count") + F.col("line_no") - F.col("first_line")
    rows = (a.result_rows(file_offsets(files), ("offset", "line_count", "first_line"))
            .withColumns({"result_id": F.lit(start) + place, "delivery_id": F.col("source_delivery_id")}))
    return rows.select(*STORED_COLUMNS), files


def numbered_results(a: Archive) -> DataFrame:
    """The results table with consecutive ``result_id`` values, not yet written."""
    return numbered_rows(a).select(*RESULT_COLUMNS)


def results_table(spark: SparkSession, path: str) -> VersionedTable:
    """The results table at ``path``, partitioned by year."""
    return VersionedTable(spark, path, STORED_SCHEMA, "year")


@dataclass
class ResultsLoad:
    """What a results load wrote and what it left out."""

    results: DataFrame
    rejected_files: DataFrame
    unlisted_elections: DataFrame
    path: str


def rejected_files(a: Archive) -> DataFrame:
    """Contest files the load does not use, with the reason."""
    return a.classes().where(F.col("kind") == cf.REJECTED).select("path", "election_id", "contest_id", "reason")


def unlisted_election_report(a: Archive) -> DataFrame:
    """Elections with loadable files but no metadata entry, with files and rows they would give."""
    files = a.classes().where(F.col("kind").isin(cf.RESULTS, cf.TURNOUT))
    per_file_rows = F.col("data_lines") * F.when(F.col("kind") == cf.TURNOUT, F.lit(2)).otherwise(
        F.col("option_count"))
    return (files.join(a.elections().select("election_id"), "election_id", "left_anti")
            .groupBy("election_id")
            .agg(F.count(F.lit(1)).alias("files"), F.sum(per_file_rows).cast("bigint").alias("rows")))


def run_results_load(spark: SparkSession, tables_dir: str, output_path: str) -> ResultsLoad:
    """Load every current results and turnout file into one results table.

    The table is partitioned by ``year`` and replaces all earlier rows once it
    is complete, so a stop leaves the earlier ones. Any failing stage raises.
    """
    return load_results_from(Archive(spark, tables_dir), output_path)


def load_results_from(a: Archive, output_path: str) -> ResultsLoad:
    """Load the results of an archive (possibly over part of its log) into ``output_path``."""
    table = results_table(a.spark, output_path)
    table.publish(numbered_rows(a))
    return ResultsLoad(table.read().select(*RESULT_COLUMNS), rejected_files(a), unlisted_election_report(a), output_path)


def load_election_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load into a fresh table under the shared checkpoint folder; returns the table."""
    return run_results_load(spark, tables_dir, scratch_path(spark, "election_results")).results


def rejected_contest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contest files a results load leaves out, with the reason."""
    return rejected_files(Archive(spark, tables_dir))
