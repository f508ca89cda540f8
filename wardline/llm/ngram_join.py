"""Join of near-duplicate texts on the Jaccard similarity of their word n-grams.

Two texts link if their sets of five-word shingles have a similarity of at
least 0.8. Texts with one set are one node of the graph. The join has four steps:

1. Screening. A set with a partner misses at most a fifth of its shingles there,
   so among any fixed part of all shingles most of its own occur elsewhere too.
   Occurrences are counted for two fifths of the hash range, and only sets that
   pass go on. No pair is lost.
2. Prefixes. The remaining sets are ordered rare shingles first. Two similar
   sets share a shingle among the first fifth of each.
3. Pairs that share a prefix shingle pass a length, a positional and a suffix
   filter and are then verified, once each. In a long list of sets with one
   shingle the most typical ones are compared with the rest first, then eight
   times as many, and so on until all are; pairs that are connected by then
   need no check. So a large group of near copies doesn't cost all its pairs.
4. After each round the links' connected components are found; the last are the result.

The result is the exact components, not the list of all links: pairs within one
component are often never checked, so links and their number are not known.

Shingles are 64-bit hashes, and so are the names of the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.locators import row_locator, wrapped
from wardline.llm.staging import stored
from wardline.llm.word_hashes import chunks, hashed_ngrams, hashed_words, mixed, text_buffers
from wardline.session import scratch_path
from wardline.sources.tables import table_path

SHINGLE_WORDS = 5
#: Similarity in percent.
SIMILAR = 80
#: Smaller sets can't reach the similarity with another set.
LEAST_SHINGLES = SIMILAR // (100 - SIMILAR)
#: Shingles with a hash below this are counted in the screening.
SCREENED = int(0.4 * 2 ** 64)
ENTRIES_PER_BUCKET = 1_000_000
MORE_PIVOTS = 8
INT64 = np.int64


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer than five words is one shingle."""
    data, offsets = text_buffers(texts)
    for start, end in chunks(offsets):
        hashes, first = hashed_words(data, offsets[start : end + 1])
        for i in range(end - start):
            words = hashes[first[i] : first[i + 1]]
            yield np.unique(hashed_ngrams(words, min(SHINGLE_WORDS, max(len(words), 1))))


def node_name(shingles: np.ndarray) -> int:
    """One number for a set of shingles; never 0 for a set that isn't empty."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles)) if len(shingles) else np.uint64(0)
    return int(mixed(np.array([total], np.uint64)).astype(INT64)[0]) or len(shingles)


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(node_name(s), len(s), int(np.searchsorted(s, np.uint64(SCREENED)))) for s in shingle_sets(batch["text"])]
        node, size, screened = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["file"], batch["row"], pa.array(node, pa.int64()), pa.array(size, pa.int64()),
             pa.array(screened, pa.int64())], ["doc_id", "file", "row", "node", "n_shingles", "screened"])


def needed(size: Column) -> Column:
    """Shingles of a set of this size that any partner must hold too."""
    return F.ceil(size * SIMILAR / 100)


def least_shared(a: Column, b: Column) -> Column:
    """Shingles that two sets of these sizes share at least if they are similar."""
    return F.ceil(SIMILAR * (a + b) / (100 + SIMILAR))


def posting_packs(buckets: int):
    """Occurrences of screened shingles, packed by hash bucket.

    A shingle that several sets of a batch hold is sent once, with node 0, and
    those sets are told at once that it is shared. So a very frequent shingle
    costs one entry per batch.
    """
    bits = buckets.bit_length() - 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {node_name(s): s[: np.searchsorted(s, np.uint64(SCREENED))] for s in shingle_sets(batch["text"])}
            if not sets:
                continue
            nodes = np.fromiter(sets, INT64, len(sets))
            sizes = np.fromiter(map(len, sets.values()), INT64, len(sets))
            owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(list(sets.values()))
            order = np.argsort(shingles, kind="stable")
            ranked = shingles[order]
            first = np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(ranked)]
            alone = first & np.concatenate((first[1:], [True]))[: len(ranked)]
            known = np.bincount(owner[order[~alone]], minlength=len(sets))
            kept = order[first]
            name = np.where(alone[first], nodes[owner[kept]], 0)
            place = np.lexsort((owner[kept], shingles[kept] & np.uint64(buckets - 1)))
            bucket = (shingles[kept[place]] & np.uint64(buckets - 1)).astype(np.int32)
            keys = (shingles[kept[place]] >> np.uint64(bits)).astype(np.uint32)
            name = name[place]
            cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)])) if len(bucket) else [0]
            rows = [(int(bucket[a]), keys[a:b].tobytes(), name[a:b].tobytes(), None) for a, b in zip(cuts, cuts[1:])]
            rows.append((int(nodes[0]) & buckets - 1, None, nodes[known > 0].tobytes(), known[known > 0].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "keys", "nodes", "known"])

    return pack


def shared_counts(bucket: pa.Table) -> pa.Table:
    """Per set the number of a bucket's shingles that it shares with another set."""
    keys, nodes, known_nodes, known = ([np.zeros(0, t)] for t in (np.uint32, INT64, INT64, INT64))
    for row in bucket.select(["keys", "nodes", "known"]).to_pylist():
        if row["known"] is None:
            keys.append(np.frombuffer(row["keys"], np.uint32))
            nodes.append(np.frombuffer(row["nodes"], INT64))
        else:
            known_nodes.append(np.frombuffer(row["nodes"], INT64))
            known.append(np.frombuffer(row["known"], INT64))
    key, node = np.concatenate(keys), np.concatenate(nodes)
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))[: len(key)])
    ends = np.concatenate((starts[1:], [len(key)]))[: len(starts)]
    shared = np.repeat((node[starts] != node[ends - 1]) | (node[starts] == 0), ends - starts) & (node != 0)
    shared[1:] &= (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    found, counts = np.unique(node[shared], return_counts=True)
    return pa.table({"node": np.concatenate((found, *known_nodes)), "shared": np.concatenate((counts, *known))})


def screened_nodes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that may have a partner, with a locator of a text each."""
    entries = nodes.agg(F.sum("screened")).head()[0] or 0
    buckets = 1 << max(6, (int(entries) // ENTRIES_PER_BUCKET).bit_length())
    packs = docs.select("text").mapInArrow(posting_packs(buckets), "bucket int, keys binary, nodes binary, known binary")
    shared = (packs.groupBy("bucket").applyInArrow(shared_counts, "node long, shared long")
              .groupBy("node").agg(F.sum("shared").alias("shared")))
    missing = F.col("n_shingles") - needed(F.col("n_shingles"))
    return (nodes.join(shared, "node", "left").filter(F.col("n_shingles") >= LEAST_SHINGLES)
            .filter(F.coalesce("shared", F.lit(0)) >= F.col("screened") - missing))


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([node_name(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([s.astype(INT64) for s in sets], pa.list_(pa.int64()))], ["node", "packed", "shingles"])


def prefixes(sets: DataFrame) -> DataFrame:
    """Shared shingles in each set's prefix: shingle, node, size, place, typical.

    A set's shingles are ordered rare ones first. ``typical`` is the mean
    frequency of its shingles.
    """
    uses = sets.select("node", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    frequency = uses.groupBy("shingle").agg(F.count("*").alias("frequency"))
    whole = W.partitionBy("node")
    return (uses.join(frequency, "shingle")
            .withColumns({"place": F.row_number().over(whole.orderBy("frequency", "shingle")),
                          "typical": F.avg("frequency").over(whole)})
            .filter(F.col("place") <= F.col("size") - needed(F.col("size")) + 1).filter("frequency > 1")
            .select("shingle", "node", "size", "place", "typical"))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity; halves that differ too much in size settle it early."""
    least = -(-SIMILAR * (len(a) + len(b)) // (100 + SIMILAR))
    middle = len(a) // 2
    at = int(np.searchsorted(b, a[middle]))
    if min(middle, at) + min(len(a) - middle, len(b) - at) < least:
        return False
    found = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int(np.count_nonzero(b[found] == a)) >= least


def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [similar(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64))
                for x, y in zip(batch["a_packed"], batch["b_packed"])]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(keep, pa.bool_())], ["a", "b", "linked"])


def with_kinds(listed: DataFrame) -> DataFrame:
    """Add ``kind``: 2 in the component that most of the shingle's list belongs to, plus 1 in the short prefix.

    Two sets of one component need no check, so of each pair at most one set
    belongs to the list's main component. Of two similar sets, the smaller one
    holds their first shared shingle in its short prefix, a ninth of the set.
    """
    main = (listed.groupBy("shingle", "label").agg(F.count("*").alias("uses")).groupBy("shingle")
            .agg(F.max_by("label", F.struct("uses", "label")).alias("main")))
    short = F.col("size") - least_shared(F.col("size"), F.col("size")) + 1
    return (listed.join(main, "shingle")
            .withColumn("kind", F.when(F.col("label") == F.col("main"), 2).otherwise(0)
                        + F.when(F.col("place") <= short, 1).otherwise(0)).drop("main"))


def candidate_pairs(front: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs of a set in ``front`` and one further down the same list that pass the length and positional filters.

    Only kinds that can make a pair are joined, so sets of one large component
    are not compared with each other again.
    """
    kinds = F.filter(F.array(*map(F.lit, range(4))), lambda kind: ((F.col("kind") < 2) | (kind < 2))
                     & ((F.col("kind") % 2 == 1) | (kind % 2 == 1)))
    x, y = front.withColumn("partner", F.explode(kinds)).alias("x"), listed.alias("y")
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.partner") == F.col("y.kind"))
                   & (F.col("x.rank") < F.col("y.rank")) & (F.col("x.label") != F.col("y.label"))
                   & (F.least("x.size", "y.size") >= needed(F.greatest("x.size", "y.size")))
                   & (rest >= least_shared(F.col("x.size"), F.col("y.size"))))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def linked_sets(sets: DataFrame) -> DataFrame:
    """Node and component of the sets that share a prefix shingle with another."""
    lists = stored(prefixes(sets).withColumn(
        "rank", F.row_number().over(W.partitionBy("shingle").orderBy(F.desc("typical"), "node"))))
    longest = lists.agg(F.max("rank")).head()[0] or 0
    packed = sets.select("node", "packed")
    labels = stored(lists.select("node").distinct().select("node", F.col("node").alias("label")))
    tried = None
    done, pivots = 0, 1
    while done < longest - 1 or tried is None:
        listed = with_kinds(lists.join(labels, "node"))
        front = listed.filter((F.col("rank") > done) & (F.col("rank") <= pivots))
        pairs = candidate_pairs(front, listed)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        checked = stored(pairs.join(packed.toDF("a", "a_packed"), "a").join(packed.toDF("b", "b_packed"), "b")
                         .mapInArrow(verified, "a long, b long, linked boolean"))
        tried = checked if tried is None else tried.union(checked)
        components = connected_components(tried.filter("linked"))
        labels = stored(labels.select("node").join(components, "node", "left")
                        .select("node", F.coalesce("component", "node").alias("label")))
        done, pivots = pivots, pivots * MORE_PIVOTS
    return labels.withColumnRenamed("label", "component")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its set size and its component.

    Columns: doc_id, locator, n_shingles, component (null for a text without
    words, which links with nothing). Rows with one component are connected by
    links; equal sets always are.
    """
    folder = scratch_path(spark, "ngram-join")
    place = row_locator(docs)
    source = docs.select("doc_id", "text", place["file"].alias("file"), place["row"].alias("row"))
    (source.mapInArrow(summaries, "doc_id long, file string, row long, node long, n_shingles long, screened long")
     .write.parquet(f"{folder}/summaries"))
    rows = spark.read.parquet(f"{folder}/summaries")
    nodes = rows.filter("n_shingles > 0").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("screened").alias("screened"),
        F.min(F.struct("file", "row")).alias("at"))
    chosen = screened_nodes(source, nodes).select("at.file", "at.row")
    (source.join(chosen, ["file", "row"], "left_semi").select("text")
     .mapInArrow(full_sets, "node long, packed binary, shingles array<long>")
     .write.parquet(f"{folder}/sets"))
    components = linked_sets(spark.read.parquet(f"{folder}/sets"))
    return rows.join(components, "node", "left").select(
        "doc_id", F.struct("file", "row").alias("locator"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: the smallest doc_id of each component, all columns unchanged."""
    found = stored(near_duplicates(spark, docs))
    first = (found.filter("component is not null").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "locator")).alias("first")).select("first.locator"))
    staying = first.union(found.filter("component is null").select("locator"))
    return wrapped(docs).join(staying, "locator", "left_semi").select("doc.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its set size and the smallest doc_id that links lead to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = stored(near_duplicates(spark, docs))
    first = found.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return found.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
