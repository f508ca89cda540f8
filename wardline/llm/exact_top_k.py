"""Exact top-k search by inner product, one query term at a time.

Vectors are sparse rows of integer weights. Candidates lie in blocks, each held
as one posting array per dimension. A query scatters its non-zero weights, one
dimension after another, into a dense array of scores for the block; the best k
of the block are selected by partition, and the blocks' selections are merged.
Every query meets every block; neither side is ever gathered whole. The few
vectors whose products could pass 64 bits are scored with integers of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardline.sources.tables import table_path

CANDIDATES_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 512
EXACT_DOUBLE = 2.0 ** 53
EXACT_LONG = 2.0 ** 62
#: Bytes that hold any inner product of vectors of doubles.
WIDE_BYTES = 264
SCORED = "query_id bigint, vec_id bigint, side int, beyond binary, score bigint"


def quantized(vector: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x), held exactly as doubles.

    Null for a vector that can't take part: one that is null, or holds a null or
    a value that isn't finite.
    """
    def finite(x: Column) -> Column:
        return F.abs(x.cast("double") * scale) < float("inf")

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < EXACT_DOUBLE, F.floor(scaled).cast("double")).otherwise(scaled)

    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), F.transform(vector, whole))


def blocks(vectors: DataFrame, name: str, size: int) -> DataFrame:
    """Rows (id, weights) in groups of about ``size``, one row per group."""
    count = max(1, -(-vectors.count() // size))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name))
            .agg(F.sort_array(F.collect_list(F.struct("id", "weights"))).alias(f"{name}_rows")))


def _matrix(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and weights as one row per vector; shorter vectors end in zeros."""
    ids, weights = rows.values.flatten()
    lengths = weights.value_lengths().to_numpy()
    values = weights.flatten().to_numpy()
    matrix = np.zeros((len(ids), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return ids.to_numpy(), matrix


def best_of_block(query_id: int, query: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int,
                  scores: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block and scores of a query's k best candidates; ties go to the smaller id."""
    scores.fill(0)
    for dimension in np.flatnonzero(query[: len(postings)]):
        np.multiply(postings[dimension], query[dimension], out=term)
        np.add(scores, term, out=scores)
    own = np.searchsorted(ids, query_id)
    others = np.arange(len(ids))
    if own < len(ids) and ids[own] == query_id:
        others = np.delete(others, own)
    if len(others) > k:
        found = scores[others]
        last = np.partition(found, len(found) - k)[len(found) - k]
        above, level = others[found > last], others[found == last]
        others = np.concatenate((above, level[: k - len(above)]))
    return others, scores[others]


def wide_scores(query_id: int, query: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> Iterator[tuple]:
    """A query's k best candidates by integers of any size, as rows of ``SCORED``.

    A score beyond 64 bits is null. Its sign and its bytes give its order.
    """
    used = np.flatnonzero(query[: candidates.shape[1]])
    weights = [int(weight) for weight in query[used]]
    scores = (sum(int(x) * weight for x, weight in zip(row, weights)) for row in candidates[:, used].tolist())
    for negative, vec_id in nsmallest(k, ((-s, i) for s, i in zip(scores, ids.tolist()) if i != query_id)):
        score = -negative
        if -(1 << 63) <= score < 1 << 63:
            yield query_id, vec_id, 0, None, score
        else:
            yield (query_id, vec_id, 1 if score > 0 else -1,
                   (score + (1 << 8 * WIDE_BYTES - 1)).to_bytes(WIDE_BYTES, "big"), None)


def scored_blocks(k: int):
    """Score each pair of a query block and a candidate block."""
    names = ["query_id", "vec_id", "side", "beyond", "score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_rows, candidate_rows in zip(batch["query_rows"], batch["candidate_rows"]):
                query_ids, queries = _matrix(query_rows)
                ids, candidates = _matrix(candidate_rows)
                most = (EXACT_LONG / max(1, queries.shape[1])) ** 0.5
                wide_queries, wide = (np.abs(side).max(axis=1, initial=0) >= most for side in (queries, candidates))
                if wide_queries.any() or wide.any():
                    rows = [row for q, weights, all_wide in zip(query_ids.tolist(), queries, wide_queries)
                            for row in wide_scores(q, weights, *((ids, candidates) if all_wide
                                                                 else (ids[wide], candidates[wide])), k)]
                    yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind)
                                                      for i, kind in enumerate(types)], names)
                    query_ids, queries = query_ids[~wide_queries], queries[~wide_queries]
                    ids, candidates = ids[~wide], candidates[~wide]
                    if not len(query_ids):
                        continue
                bound = float(np.abs(queries).max(initial=0)) * np.abs(candidates).max(initial=0) * queries.shape[1]
                kind = np.float64 if bound < EXACT_DOUBLE else np.int64
                postings = np.ascontiguousarray(candidates.T.astype(kind))
                scores, term = np.empty(len(ids), kind), np.empty(len(ids), kind)
                found = [best_of_block(q, row, ids, postings, k, scores, term)
                         for q, row in zip(query_ids.tolist(), queries.astype(kind))]
                places = np.concatenate([f[0] for f in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(f[0]) for f in found])), pa.array(ids[places]),
                    pa.array(np.zeros(len(places), np.int32)), pa.nulls(len(places), pa.binary()),
                    pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], names)

    return score


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query its k highest-scoring candidates: query_id, rank, vec_id, score.

    Both sides have an id and whole-number weights; rows where either is null
    take no part. A repeated id is one vector, the smallest of its weights in
    array order. A candidate with the query's own id is left out. A score that
    doesn't fit 64 bits is null; its rank is exact.
    """
    usable = [side.filter("id is not null and weights is not null").groupBy("id").agg(F.min("weights").alias("weights"))
              for side in (queries, candidates)]
    query_blocks = blocks(usable[0], "query", QUERIES_IN_BLOCK)
    candidate_blocks = blocks(usable[1], "candidate", CANDIDATES_IN_BLOCK)
    count = max(1, -(-usable[1].count() // CANDIDATES_IN_BLOCK))
    pairs = (query_blocks.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
             .repartition(max(count, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
                          "query", "candidate")
             .join(candidate_blocks, "candidate").select("query_rows", "candidate_rows"))
    scored = pairs.mapInArrow(scored_blocks(k), SCORED)
    order = W.partitionBy("query_id").orderBy(F.desc("side"), F.desc("beyond"), F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 20, query_every: int = 20,
                    scale: int = 64) -> DataFrame:
    """The k nearest of all vectors for every vector whose id is a multiple of ``query_every``."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), quantized(F.col("embedding"), scale).alias("weights"))
    return top_k(vectors.filter(F.col("id") % query_every == 0), vectors, k)
