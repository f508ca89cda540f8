"""Small tables written as files, since some operators name rows by their place in a file."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, digest string, size int"


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    path = f"{tempfile.mkdtemp(prefix='wardline-llm-')}/rows"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (doc_id, text) or (doc_id, text, source), with extra columns whose names operators use too."""
    return table(spark, [(row[0], row[1], "en", row[2] if len(row) > 2 else "a", "kept", 1) for row in rows], DOCUMENTS)
