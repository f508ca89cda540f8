"""Lazily built DataFrames shared by the jobs over one archive folder.

Nothing here runs a Spark job: each method returns a plan. Building a job
from the same pieces lets Catalyst share one scan per table and reuse
exchanges within the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import contest_files as cf
from wardline.operators import metadata as md
from wardline.operators.unpivot import unpivot_lines, with_option_specs
from wardline.sources import tables as t

# Columns of the tall results table, in order.
RESULT_COLUMNS = ["result_id", "year", "election_date", "election_id", "contest_id", "contest_name",
                  "precinct_id", "ward", "precinct", "total_votes", "option_name", "option_votes",
                  "option_percent"]

# Lineage kept in the stored table so that a re-delivered file's rows can be replaced.
LINEAGE_COLUMNS = ["path", "delivery_id"]

# The order that numbers result rows; path makes it unique per row.
RESULT_ORDER = ["election_id", "contest_id", "option_position", "line_no", "path"]


class Archive:
    """The input tables of one archive folder and the plans derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, lines: DataFrame | None = None):
        """``lines`` replaces the folder's delivery log, for loads over part of it."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._lines = lines

    def table(self, name: str) -> DataFrame:
        return t.read_table(self.spark, self.tables_dir, name)

    # --- delivery log and files -------------------------------------------
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else self.table(t.CONTEST_LINES)

    def headers(self) -> DataFrame:
        """One row per current path with header and path parts (no line counts)."""
        return cf.file_headers(self.lines())

    def catalog(self) -> DataFrame:
        """``headers`` plus ``line_count`` and ``data_lines``."""
        return cf.file_catalog(self.lines())

    def classes(self) -> DataFrame:
        """Classified contest files (found paths only), with line counts."""
        return cf.classify(self.catalog().where("found"))

    def kinds(self) -> DataFrame:
        """Contest files classified from the header alone, for work over data lines."""
        return cf.classify_header_only(self.headers().where("found"))

    def loadable_files(self, kinds: tuple[str, ...] = (cf.RESULTS, cf.TURNOUT)) -> DataFrame:
        return with_option_specs(self.kinds().where(F.col("kind").isin(*kinds)))

    def data_lines(self, files: DataFrame) -> DataFrame:
        return cf.data_lines(self.lines(), files)

    # --- metadata ----------------------------------------------------------
    def merged_meta(self) -> DataFrame:
        return md.merge_manual_entries(self.table(t.ELECTION_META))

    def elections(self) -> DataFrame:
        return md.metadata_elections(self.merged_meta())

    def races(self) -> DataFrame:
        return md.metadata_races(self.merged_meta())

    # --- tall rows ---------------------------------------------------------
    def tall_rows(self, kinds: tuple[str, ...] = (cf.RESULTS, cf.TURNOUT)) -> DataFrame:
        """Unpivoted rows of the loadable files, without metadata.

        Columns: ``path, election_id, contest_id, kind, line_no,
        option_position, option_name, precinct_id, ward, precinct,
        total_votes, option_votes, option_percent``.
        """
        files = self.loadable_files(kinds).select(
            "delivery_id", "path", "election_id", "contest_id", "kind", "specs", "total_idx",
            "precinct_id_idx", "ward_idx", "precinct_idx")
        return unpivot_lines(self.data_lines(files), keep=["path", "election_id", "contest_id", "kind"])

    def result_files(self) -> DataFrame:
        """One row per file of the results table, with its metadata and the places of its cells.

        Only files of elections in the metadata are kept, labelled with year,
        date and contest name.
        """
        return (self.loadable_files()
                 .join(self.elections().select("election_id", "year", "election_date"), "election_id")
                 .join(self.races(), ["election_id", "contest_id"], "left")
                 .select("delivery_id", F.col("delivery_id").alias("source_delivery_id"), "path",
                         "election_id", "contest_id", "kind", "specs", "total_idx", "precinct_id_idx", "ward_idx", "precinct_idx", "year", "election_date",
                         "contest_name"))

    def result_rows(self, files: DataFrame | None = None, keep: tuple[str, ...] = (),
                    ranges: Sequence[Column] = ()) -> DataFrame:
        """The rows of the results table without ``result_id``.

        Metadata is joined per file, not per row. Extra columns ``path,
        source_delivery_id, kind, line_no, option_position`` are kept for the
        views, reports and merges built on these rows. ``files`` stands in for
        ``result_files``, with ``keep`` naming columns that it adds. ``ranges``
        is passed on to ``unpivot_lines``.
        """
        files = self.result_files() if files is None else files
        keep = [*keep, "path", "source_delivery_id", "kind", "year", "election_date", "election_id", "contest_id",
                "contest_name"]
        return unpivot_lines(self.data_lines(files), keep=keep, ranges=ranges)
