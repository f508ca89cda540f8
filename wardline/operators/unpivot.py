"""Wide contest lines to tall option rows.

The header of each file is turned once, per file, into an array of option
specs (position, name, index of the vote cell, index of the percent cell).
Each data line then unpivots with ``inline`` over its file's specs and reads
its cells by index, so no per-file DataFrame and no Python is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import clean_percent, clean_vote_count, empty_to_null
from wardline.operators.contest_files import RESULTS, TURNOUT, option_fields

SPEC_TYPE = "array<struct<option_position:int,option_name:string,vote_idx:int,percent_idx:int>>"
# Partitions of lines in an order, per partition of other shuffles.
PARTS_OF_RANGES = 4


def _index_of(header: Column, name: str) -> Column:
    """0-based index of a header field, -1 when absent."""
    return (F.array_position(header, F.lit(name)) - 1).cast("int")


def results_specs(header: Column) -> Column:
    """One spec per option column, in header order."""
    return F.transform(option_fields(header), lambda o, j: F.struct(
        j.alias("option_position"),
        o["name"].alias("option_name"),
        o["idx"].cast("int").alias("vote_idx"),
        (F.array_position(header, F.concat(o["name"], F.lit(" Percent"))) - 1).cast("int").alias("percent_idx")))


def turnout_specs(header: Column) -> Column:
    """Two specs: registered voters (no percentage), then ballots with turnout as percentage."""
    return F.array(
        F.struct(F.lit(0).alias("option_position"), F.lit("registered").alias("option_name"),
                 _index_of(header, "registered").alias("vote_idx"), F.lit(-1).alias("percent_idx")),
        F.struct(F.lit(1).alias("option_position"), F.lit("ballots").alias("option_name"),
                 _index_of(header, "ballots").alias("vote_idx"), _index_of(header, "turnout").alias("percent_idx")))


def with_option_specs(files: DataFrame) -> DataFrame:
    """Add the file-level columns the unpivot needs to classified files.

    ``files`` needs ``kind`` and ``header``. Adds ``specs`` and the indexes of
    the total, precinct_id, ward and precinct cells.
    """
    header = F.col("header")
    specs = (F.when(F.col("kind") == RESULTS, results_specs(header))
             .when(F.col("kind") == TURNOUT, turnout_specs(header))
             .otherwise(F.array()).cast(SPEC_TYPE))
    total_idx = F.when(F.col("kind") == RESULTS, _index_of(header, "total")).otherwise(F.lit(-1))
    return files.withColumns({"specs": specs, "total_idx": total_idx,
                              "precinct_id_idx": _index_of(header, "precinct_id"),
                              "ward_idx": _index_of(header, "ward"),
                              "precinct_idx": _index_of(header, "precinct")})


def unpivot_lines(lines: DataFrame, keep: list[str] | None = None, ranges: Sequence[Column] = ()) -> DataFrame:
    """One row per data line and option spec, with cleaned counts.

    ``lines`` are data lines joined to ``with_option_specs`` files. The output
    has ``keep`` columns plus ``line_no, option_position, option_name,
    precinct_id, ward, precinct, total_votes, option_votes, option_percent,
    has_percent`` (whether the file has a percent column for the option).
    NULL cells keep their row; the counts follow the digit rules. With
    ``ranges``, an order by columns that a line's rows share, the rows come in
    partitions of that order, moved as lines.
    """
    keep = keep or []
    cells = F.col("cells")
    # What a line's rows share is read before the line becomes several rows.
    shared = lines.select(
        *keep, "line_no", "cells", "specs",
        empty_to_null(F.get(cells, F.col("precinct_id_idx"))).alias("precinct_id"),
        empty_to_null(F.get(cells, F.col("ward_idx"))).alias("ward"),
        empty_to_null(F.get(cells, F.col("precinct_idx"))).alias("precinct"),
        clean_vote_count(F.get(cells, F.col("total_idx"))).alias("total_votes"))
    if ranges:
        # Partitions grow as lines become rows, so they start small and aren't merged by the size of their lines.
        parts = PARTS_OF_RANGES * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shared = shared.repartitionByRange(parts, *ranges)
    exploded = shared.select(*keep, "line_no", "cells", "precinct_id", "ward", "precinct", "total_votes", F.inline("specs"))
    return exploded.select(
        *keep,
        "line_no",
        "option_position",
        "option_name",
        "precinct_id",
        "ward",
        "precinct",
        "total_votes",
        clean_vote_count(F.get(cells, F.col("vote_idx"))).alias("option_votes"),
        clean_percent(F.get(cells, F.col("percent_idx"))).alias("option_percent"),
        (F.col("percent_idx") >= 0).alias("has_percent"),
    )


def count_fields(header: Column) -> Column:
    """Vote-count fields of a results header: ``total`` if present, then each option."""
    options = F.transform(option_fields(header), lambda o: F.struct(o["name"].alias("column_name"),
                                                                    o["idx"].cast("int").alias("idx")))
    total = F.array(F.struct(F.lit("total").alias("column_name"), _index_of(header, "total").alias("idx")))
    return F.concat(F.when(F.array_contains(header, "total"), total).otherwise(F.array().cast(
        "array<struct<column_name:string,idx:int>>")), options)


def percent_fields(header: Column) -> Column:
    """Header fields ending in ' Percent', with their indexes."""
    indexed = F.transform(header, lambda h, i: F.struct(h.alias("column_name"), i.cast("int").alias("idx")))
    return F.filter(indexed, lambda o: o["column_name"].endswith(" Percent"))


def explode_cells(lines: DataFrame, fields: Column, keep: list[str], clean) -> DataFrame:
    """One row per line and field of ``fields``, with the raw cell and its cleaned value."""
    exploded = lines.select(*keep, "line_no", "cells", F.inline(fields))
    raw = F.get(F.col("cells"), F.col("idx"))
    return exploded.select(*keep, "line_no", "column_name", raw.alias("raw"), clean(raw).alias("clean"))
