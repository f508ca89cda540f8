"""Exact deduplication as a stream with keyed state.

Every text's digest is streamed into a state store on disk (RocksDB). Per
digest the state keeps, without expiry, the largest stable identifier seen, the
locator of that row's content and the number of rows. Calling the operator
again with the same folder continues from the stored state, so later arrivals
are compared with everything before them. A row that was added before is known
by its digest and locator, so a repeated call adds nothing, and a call after a
stop completes the one that was cut off.

A digest that several rows share counts as a hit only if all its texts hold the
same bytes. Texts are compared by their minimum and maximum per digest: each
map task passes on at most two texts of a group, however large the group is.
Where a digest was seen in an earlier call, the text of one earlier row is read
again through its locator and takes part. So the files of earlier rows must
stay where they are; they are Parquet files with a column ``text``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.locators import row_locator, wrapped
from wardline.llm.staging import stored
from wardline.session import scratch_path
from wardline.sources.tables import table_path

ARRIVALS = "digest binary, doc_id bigint, file string, row bigint"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every store reserves megabytes for files that stay small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def content(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(content(text), 256))


def digested_texts(docs: DataFrame) -> DataFrame:
    return docs.select(digest(F.col("text")).alias("digest"), content(F.col("text")).alias("text"))


def earlier_texts(docs: DataFrame, earlier: DataFrame) -> DataFrame:
    """Digest and text of one row of ``earlier`` for each digest that occurs in ``docs`` again.

    Only the names of the files that hold those rows pass through the driver.
    """
    spark = docs.sparkSession
    again = docs.select(digest(F.col("text")).alias("digest")).distinct()
    hits = stored(earlier.join(again, "digest", "left_semi").groupBy("digest")
                  .agg(F.max(F.struct("file", "row")).alias("locator")))
    path = F.url_decode(F.replace("locator.file", F.lit("+"), F.lit("%2B")))
    files = [row[0] for row in hits.select(path).distinct().collect()]
    if not files:
        return hits.select("digest", F.lit("").alias("text"))
    texts = spark.read.schema("text string").parquet(*files)
    return (texts.select(content(F.col("text")).alias("text"), row_locator(texts).alias("locator"))
            .join(hits, "locator").select("digest", "text"))


def compare_bytes(texts: DataFrame) -> None:
    """Fail if two texts with one digest differ, so that no text is dropped for another's sake."""
    differing = (texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                 .filter("low <> high").select(F.hex("digest")).head())
    if differing:
        raise ValueError(f"different texts share the SHA-256 digest {differing[0]}")


def add_arrivals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stream the rows of ``docs`` into the state in ``folder`` and return that state.

    Columns: digest, keeper (doc_id, file, row), copies. Of equal texts the
    largest doc_id is the keeper; among rows that share it, the last locator.
    A null doc_id is smaller than any other, and a null text equals an empty one.
    """
    rows = (docs.select(digest(F.col("text")).alias("digest"), "doc_id", row_locator(docs).alias("at"))
            .select("digest", "doc_id", "at.file", "at.row"))
    texts = digested_texts(docs)
    # An empty part makes the folder, so that the first call can read it too.
    rows.limit(0).write.mode("append").parquet(f"{folder}/arrivals")
    earlier = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals")
    if not earlier.isEmpty():
        texts = texts.unionByName(earlier_texts(docs, earlier))
        rows = rows.join(earlier, ["digest", "file", "row"], "left_anti").select("digest", "doc_id", "file", "row")
    compare_bytes(texts)
    rows.write.mode("append").parquet(f"{folder}/arrivals")
    with _settings(spark, STATE_SETTINGS):
        arrivals = spark.readStream.schema(ARRIVALS).parquet(f"{folder}/arrivals")
        seen = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                                              F.count("*").alias("copies"))
        query = (seen.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/state").start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{folder}/state")
        keeper, copies = state.schema["value"].dataType.names
        return state.select("key.digest", F.col(f"value.{keeper}").alias("keeper"),
                            F.col(f"value.{copies}").alias("copies"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay: one for each text, all columns unchanged."""
    state = add_arrivals(spark, docs, folder or scratch_path(spark, "exact-dedup"))
    keepers = state.select(F.struct("keeper.file", "keeper.row").alias("locator"))
    return wrapped(docs).join(keepers, "locator", "left_semi").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many documents hold the same text."""
    folder = scratch_path(spark, "exact-dedup")
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    state = add_arrivals(spark, docs, folder)
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals")
    return arrivals.join(state, "digest").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        ((F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
