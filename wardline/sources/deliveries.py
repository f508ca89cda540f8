"""The delivery log of raw contest-file lines and its current content.

Each row of the log is one line of one delivery of one file. A path may be
delivered again with corrected lines; the latest delivery is the file's
content. A delivery may also repeat some of its rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows equal in ``delivery_id`` and ``line_no`` are copies of one line.

    Copies are whole-row equal, so a ``distinct`` over the needed columns
    (which must include both keys) drops them. It is a hash aggregate with
    no buffers, keyed on every column, so one large delivery still spreads
    over many tasks and copies are dropped map-side before the shuffle.
    """
    if columns is not None:
        lines = lines.select(*columns)
    return lines.distinct()


def delivery_log(lines: DataFrame) -> DataFrame:
    """One row per delivery: ``path, delivery_id, received_at, line_rows``."""
    return (lines.groupBy("path", "delivery_id")
            .agg(F.max("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("line_rows")))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The current delivery of each path: latest ``received_at``, ties to the larger id.

    The path is returned as a value of the aggregate, not as its key. Otherwise
    the planner would test every line's path instead of every file's.
    """
    ranked = F.struct(F.col("received_at"), F.col("delivery_id"))
    return (delivery_log(lines)
            .groupBy("path")
            .agg(F.max_by(F.struct("path", "delivery_id", "received_at"), ranked).alias("d"))
            .select("d.path", "d.delivery_id", "d.received_at"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Every line of every path's current delivery, copies counted once.

    Columns: ``path, line_no, delivery_id, received_at, line``.
    """
    current = latest_deliveries(lines).select("delivery_id")
    columns = ["path", "line_no", "delivery_id", "received_at", "line"]
    return unique_lines(lines, columns).join(current, "delivery_id", "left_semi").select(*columns)
