"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget larger than the source first takes
complete passes over it; the rest is a sample after Efraimidis and Spirakis:
every document draws an exponential key divided by its quality weight, and
documents are taken in key order until their words fill the budget.

The order is found without sorting a source in one place. Keys fall into about
as many ranges as the square root of the source's document count; words are
summed per range, then within each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardline.llm.locators import row_locator, wrapped
from wardline.session import checkpoint_root
from wardline.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of characters that aren't ASCII digits or signs, at least 0.1."""
    signs = F.regexp_count(text, F.lit(r"[!-@\[-`{-~]"))
    return F.greatest(F.lit(0.1), F.coalesce(1 - signs / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: source, source_size, n_docs, lowest. The sources
    in code point order, null last, weigh ``weights``, repeating. A target
    stops at ``most`` times its source's size, and the excess goes to the
    others by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    everything = W.partitionBy()
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int"))).withColumns({
        "cap": most * F.col("source_size"),
        "total": F.sum("source_size").over(everything),
        "weights": F.sum("weight").over(everything)})
    before = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1)
    rate = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0)))
            / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    rated = ranked.withColumn("rate", rate).withColumn("full", F.col("cap") <= F.col("weight") * F.col("rate"))
    shared = F.max(F.when(~F.col("full"), F.col("rate"))).over(everything)
    return rated.select("source", "source_size", "n_docs", "lowest",
                        F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * shared)
                        .cast("double").alias("target"))


def mixed(docs: DataFrame, size: Column, quality: Column, weights: Sequence[int] = SOURCE_WEIGHTS,
          most: int = MOST_PASSES, seed: int = 7) -> DataFrame:
    """For every document how often the mix takes it.

    Columns: doc_id, locator, size, source_size, target, passes. The draw
    depends on ``doc_id``, size and ``seed`` only, so reruns agree. A source's
    words miss its target by at most half of one document. Null or empty texts
    have size 0 and add no words; a null source is a source of its own.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select("doc_id", "source", row_locator(docs).alias("locator"), size.alias("size"),
                       quality.alias("quality")).checkpoint()
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                        F.count("*").alias("n_docs"),
                                                        F.min("quality").alias("lowest")), weights, most)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    ranges = F.ceil(F.sqrt("n_docs"))
    keyed = (slim.join(sources.withColumnRenamed("source", "mixed_source"),
                       F.col("source").eqNullSafe(F.col("mixed_source"))).drop("mixed_source")
             .withColumn("key", -F.log(draw) / F.col("quality"))
             # By the lowest quality of the source, keys fill all ranges: none gets more than its
             # even share times the ratio of the highest quality to the lowest.
             .withColumn("range", F.floor((1 - F.exp(-F.col("key") * F.col("lowest"))) * ranges)))
    by_range = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("range_source"), F.col("range").alias("range_no"),
                      F.coalesce(F.sum("words").over(by_range), F.lit(0)).alias("range_start")))
    inside = W.partitionBy("source", "range").orderBy("key", "doc_id", "size", "locator").rowsBetween(
        W.unboundedPreceding, -1)
    passes = F.least(F.lit(most), F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    taken = start + F.col("size") / 2 <= F.col("target") - passes * F.col("source_size")
    return (keyed.join(starts, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no")))
            .withColumn("passes", (passes + taken.cast("int")).cast("int"))
            .select("doc_id", "locator", "size", "source_size", "target", "passes"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns unchanged."""
    text = F.col("text")
    passes = mixed(docs, word_count(text), letter_share(text), **options).select("locator", "passes")
    return (wrapped(docs).join(passes.filter("passes > 0"), "locator")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), "passes"))).select("doc.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, repeats counted."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    taken = mixed(docs, word_count(F.col("text")), letter_share(F.col("text")))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("passes") * F.col("size")).alias("taken"), "passes")
