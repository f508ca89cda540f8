"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = 4
HELD_OUT_PART = 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for testing; a null id may be learned from."""
    part = F.crc32(doc_id.cast("string").cast("binary")) % PARTS
    return F.coalesce(part == HELD_OUT_PART, F.lit(False))
