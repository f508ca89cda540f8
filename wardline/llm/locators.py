"""Where a row of a file-based DataFrame lies: its file and its place in it.

Rows may repeat, and ``doc_id`` may be null or repeated, so operators that
decide about single rows name them by locator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_locator(rows: DataFrame) -> Column:
    """File path and row index of each row; ``rows`` must be read from files."""
    metadata = rows.metadataColumn("_metadata")
    return F.struct(metadata["file_path"].alias("file"), metadata["row_index"].alias("row"))


def wrapped(rows: DataFrame) -> DataFrame:
    """Each row as one struct ``doc`` beside its ``locator``, so that no added column can clash."""
    return rows.select(F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("doc"),
                       row_locator(rows).alias("locator"))
