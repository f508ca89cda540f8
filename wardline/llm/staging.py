"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a table and read it back.

    Later steps start from the files, so a lost executor costs no earlier work,
    and the plan of a loop stays as short in its last step as in its first.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
