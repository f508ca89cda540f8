"""Quality classifier: logistic regression on hashed word n-grams.

A text's features are its words and pairs of words, runs of signs included,
hashed to 2**18 places; a word that repeats one shortly before also counts as a
repetition, whatever the word. Weights are learned by follow-the-regularised-leader
updates, one text at a time, on a bounded sample of labelled texts. Several
learners each see one part of the sample, and their weights are averaged. A
score is the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.learning import held_out
from wardline.llm.word_hashes import chunks, hashed_ngrams, hashed_words, text_buffers
from wardline.sources.tables import table_path

BITS = 18
#: How many words back a repetition may lie.
GAPS = (1, 2, 3)
#: Labelled texts to learn from, at most; the lowest by a hash of doc_id.
TRAINING_TEXTS = 16_000
LEARNERS = 4
EPOCHS = 5
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.0, 0.01
GOOD = 0.7


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of each text and their values, counts scaled to length 1."""
    data, offsets = text_buffers(texts)
    for start, end in chunks(offsets):
        hashes, first = hashed_words(data, offsets[start : end + 1], lower=False, signs=True)
        for i in range(end - start):
            words = hashes[first[i] : first[i + 1]]
            repeats = [np.full(np.count_nonzero(words[gap:] == words[:-gap]), gap << 64 - BITS, np.uint64) for gap in GAPS]
            grams = np.concatenate((words, hashed_ngrams(words, 2), *repeats)) >> np.uint64(64 - BITS)
            features, counts = np.unique(grams.astype(np.int32), return_counts=True)
            yield features, counts / max(np.sqrt(float(counts @ counts)), 1.0)


def learned(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights, the last one constant, after follow-the-regularised-leader updates."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for (features, values), label in zip(texts, labels):
            at = np.append(features, 1 << BITS)
            value = np.append(values, 1.0)
            weight = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * weight
            n[at] = squares
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Learn from at most ``most`` labelled texts of ``docs``.

    ``labels`` has doc_id and quality (0 or 1); null values are left out, and
    an id with both labels counts as 0. Without labels all weights are 0, so
    every score is one half.
    """
    sample = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("label")).withColumn("place", F.xxhash64("doc_id"))
              .orderBy("place").limit(most))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(features.tobytes(), values.astype(np.float32).tobytes())
                     for features, values in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["label"], *(pa.array([row[i] for row in found], pa.binary()) for i in (0, 1))],
                ["place", "label", "features", "counts"])

    def learner(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "features"])
        texts = [(np.frombuffer(f, np.int32), np.frombuffer(c, np.float32)) for f, c in zip(part.features, part.counts)]
        found = learned(texts, part.label.to_numpy())
        used = np.flatnonzero(found)
        return pd.DataFrame({"feature": used, "weight": found[used]})

    # The sample's bound is a parameter, so it may be sent to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("place", "label", "text")
            .mapInArrow(features, "place bigint, label int, features binary, counts binary"))
    parts = (rows.groupBy(F.pmod("place", F.lit(LEARNERS)).alias("learner"))
             .applyInPandas(learner, "feature int, weight double"))
    learned_weights = parts.groupBy("feature").agg((F.sum("weight") / LEARNERS).alias("weight")).toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learned_weights.feature] = learned_weights.weight
    return weights


def scorer(spark: SparkSession, weights: np.ndarray):
    """A function from a text column to scores from 0 to 1; a null text is empty."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = shared.value
        sums = [found[features] @ values for features, values in text_features(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums) + found[-1], -35, 35))), pa.float64())

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    score = scorer(spark, train(docs, labels.filter(~held_out(F.col("doc_id")))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
