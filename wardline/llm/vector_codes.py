"""Compress vectors to short codes: the nearest codebook entry for each part.

A vector of whole numbers is cut into equal parts, and every part position has
a codebook that rounds of assigning and averaging improve. The nearest entry is
found in the Walsh-Hadamard domain. The transform multiplies all squared
distances by its size, so sums of squared differences stay whole numbers, and
most of a distance lies in the slow coefficients, which come first. Entries
whose partial sum passes the distance to a good entry drop out early.

Everything is exact: numbers that could pass 64 bits are handled as Python
integers. Spark deals out the vectors; only codebooks and their sums, whose
size the parameters fix, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.exact_top_k import quantized
from wardline.llm.staging import stored
from wardline.sources.tables import table_path

ROWS_AT_ONCE = 2048
#: Coefficients that are summed for all entries before any entry drops out, and between later checks.
FIRST_STEP, STEP = 6, 4
DIGIT_BITS = 32
LARGEST_SUM = 1 << 40


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros, in order of sequency."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    out = np.zeros((len(parts), size), parts.dtype)
    out[:, : parts.shape[1]] = parts
    half = 1
    while half < size:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(out), size)
        half *= 2
    bits = size.bit_length() - 1
    order = [int(f"{i ^ i >> 1:0{bits}b}"[::-1], 2) if bits else 0 for i in range(size)]
    return out[:, order]


def eliminated(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each transformed point's nearest entry and the scaled distance; ties go to the lower index."""
    sums = np.zeros((len(points), len(entries)), points.dtype)
    for k in range(min(FIRST_STEP, points.shape[1])):
        gap = points[:, k, None] - entries[None, :, k]
        sums += gap * gap
    likely = entries[np.argmin(sums, axis=1)]
    bound = ((points - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for start in range(FIRST_STEP, points.shape[1], STEP):
        gap = points[row, start : start + STEP] - entries[entry, start : start + STEP]
        total = total + (gap * gap).sum(axis=1)
        kept = total <= bound[row]
        row, entry, total = row[kept], entry[kept], total[kept]
    first = np.searchsorted(row, np.arange(len(points)))
    least = np.minimum.reduceat(total, first)
    hits = np.flatnonzero(total == least[row])
    return entry[hits[np.searchsorted(row[hits], np.arange(len(points)))]], least


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry and the squared distance, for whole numbers held as doubles or objects.

    Points and entries up to ``near`` and ``far`` fit 64-bit sums. An entry
    beyond ``far`` is further from such a point than any entry up to ``near``,
    so one huge vector doesn't slow down the others.
    """
    width = points.shape[1]
    size = 1 << max(0, width - 1).bit_length()
    far = isqrt((1 << 62) // (4 * size ** 3))
    near = far // (2 + 2 * isqrt(width))
    index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), object)
    largest = np.abs(entries).max(axis=1, initial=0)
    small = np.abs(points).max(axis=1, initial=0) <= near
    if not (largest <= near).any():
        small[:] = False
    fitting = np.flatnonzero(largest <= far)
    for rows, candidates, kind in ((np.flatnonzero(small), fitting, np.int64),
                                   (np.flatnonzero(~small), np.arange(len(entries)), object)):
        if len(rows):
            chosen = points[rows] if kind is np.int64 else whole_numbers(points[rows])
            found, scaled = eliminated(transformed(chosen.astype(kind)), transformed(entries[candidates].astype(kind)))
            index[rows], distance[rows] = candidates[found], scaled // size
    return index, distance


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Python integers equal to an array of whole doubles."""
    return np.array([int(x) for x in values.ravel().tolist()], object).reshape(values.shape)


def split_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as an array (row, part, place); places beyond a vector's end are zero."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), parts * width))
    out[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out.reshape(len(vectors), parts, width)


def part_sums(codebooks: np.ndarray):
    """Per part and entry, how many vectors are nearest to it and the sum of their parts.

    Sums are rows of base-2**32 digits, so that Spark can add them in longs; all but
    huge ones fit the first digit.
    """
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros((parts, entries), np.int64)
        totals = np.zeros((parts, entries, width), object)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                points = split_parts(batch["vector"].slice(start, ROWS_AT_ONCE), parts, width)
                for part in range(parts):
                    index, _ = nearest(points[:, part], codebooks[part])
                    own = points[:, part]
                    own = own.astype(np.int64) if np.abs(own).max(initial=0) < LARGEST_SUM else whole_numbers(own)
                    order = np.argsort(index, kind="stable")
                    used, first = np.unique(index[order], return_index=True)
                    totals[part, used] += np.add.reduceat(own[order], first).astype(object)
                    members[part] += np.bincount(index, minlength=entries)
        part, entry = np.nonzero(members)
        rest, digit = totals[part, entry], 0
        while len(part):
            large = np.abs(rest).max() >= LARGEST_SUM
            low = rest & ((1 << DIGIT_BITS) - 1) if large else rest
            yield pa.RecordBatch.from_arrays([
                pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(np.full(len(part), digit), pa.int32()),
                pa.array(members[part, entry] * (digit == 0)), pa.array(low.tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "digit", "members", "sums"])
            if not large:
                break
            rest, digit = rest >> DIGIT_BITS, digit + 1

    return summed


def learned_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks as whole numbers (part, entry, place); None without vectors.

    They start as the parts of the vectors with the smallest ids. Each round
    replaces an entry by the floor of the mean of the parts nearest to it; an
    entry without parts stays.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    start = [row.vector for row in vectors.orderBy("id", "vector").limit(entries).select("vector").collect()]
    first = split_parts(pa.array(start, pa.list_(pa.float64())), parts, width)
    codebooks = whole_numbers(first.transpose(1, 0, 2))
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(part_sums(codebooks), "part int, entry int, digit int, members long, sums array<long>")
                .groupBy("part", "entry", "digit")
                .agg(F.sum("members").alias("members"), *(F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(width))))
        totals, members = np.zeros(codebooks.shape, object), np.zeros(codebooks.shape[:2], object)
        for part, entry, digit, count, *digits in sums.collect():
            totals[part, entry] += np.array(digits, object) << DIGIT_BITS * digit
            members[part, entry] += count
        used = members > 0
        codebooks[used] = totals[used] // members[used][:, None]
    return codebooks


def coder(codebooks: np.ndarray):
    """A function from a column of vectors to their code and error.

    The code has two hex digits per part up to 256 entries. The error is the
    squared distance to the coded vector, null beyond 64 bits.
    """
    parts, entries, width = codebooks.shape
    digits = max(2, (entries - 1).bit_length() + 3 >> 2)

    @F.arrow_udf("struct<code string, error long>")
    def code(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for start in range(0, len(vectors), ROWS_AT_ONCE):
            points = split_parts(vectors.slice(start, ROWS_AT_ONCE), parts, width)
            found = [nearest(points[:, part], codebooks[part]) for part in range(parts)]
            codes += ["".join(f"{i:0{digits}x}" for i in row) for row in zip(*(index.tolist() for index, _ in found))]
            errors += sum(distance for _, distance in found).tolist()
        return pa.StructArray.from_arrays([
            pa.array(codes, pa.string()), pa.array([e if e < 1 << 63 else None for e in errors], pa.int64())], ["code", "error"])

    return code


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray | None]:
    """Add ``code`` and ``error`` to rows with an id and a vector of whole numbers; also return the codebooks.

    Rows with a null vector are dropped. Repeated ids are rows of their own.
    Vectors shorter than the longest end in zeros.
    """
    usable = vectors.filter("vector is not null")
    codebooks = learned_codebooks(usable, parts, entries, rounds)
    if codebooks is None:
        return usable.withColumns({"code": F.lit("").cast("string"), "error": F.lit(0).cast("long")}), None
    return usable.withColumn("coded", coder(codebooks)("vector")).select(*usable.columns, "coded.code", "coded.error"), codebooks


def vector_codes(spark: SparkSession, tables_dir: str, scale: int = 1024) -> DataFrame:
    """Codes of all embeddings in steps of 1/scale, with the error summed over each label."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), "label", quantized(F.col("embedding"), scale).alias("vector"))
    coded, codebooks = compressed(rows)
    coded = stored(coded.drop("vector"))
    by_label = stored(coded.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error")))
    values = ",".join(map(str, codebooks.ravel().tolist())) if codebooks is not None else ""
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.sha2(F.lit(values), 256).alias("codebooks_sha256"))
