"""Consecutive row numbers in a total order, at any scale.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the order key and sorted
within each partition. Each row's place inside its partition is known after
the sort, and the offset of each partition is a running sum over a table
with one row per partition, which is the only thing broadcast.

The range bounds come from sampling, and every separately planned exchange
samples again, so the partitioned rows are written once as a Parquet table
in the shared checkpoint folder, and both the partition counts and the
positions are read from that one copy. It cuts the lineage, survives lost
executors, and the count reads a single column. The order key must be
unique per row, so the numbering is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import scratch_path

_PART = "__part"
_POS = "__pos"
_COUNT = "__count"
_OFFSET = "__offset"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_consecutive_ids(df: DataFrame, order: list[str | Column], id_col: str,
                           start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order``.

    ``start`` may be a literal or a column of a one-row result joined in
    beforehand (for a sequence that continues from a stored maximum).
    """
    n = _partition_count(df, partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              # monotonically_increasing_id is the partition id in the upper
              # bits and the row's place in the partition in the lower 33;
              # right after the sort that place follows the order key.
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), 33)))
    staged = scratch_path(df.sparkSession, "numbering")
    ranged.write.parquet(staged)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(staged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = counts.select(
        _PART, (F.sum(_COUNT).over(Window.orderBy(_PART)) - F.col(_COUNT)).alias(_OFFSET))
    first = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(id_col, (first + F.col(_OFFSET) + F.col(_POS)).cast("bigint"))
            .drop(_PART, _POS, _OFFSET))
