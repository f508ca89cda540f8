"""Find words that repeat over and over in a text, and collapse each repetition to its first pass.

A run is a stretch of words with a smallest period that can't be extended. The
suffixes of many texts are sorted at once by doubling; the ranks of each
doubling step are kept, and any common prefix or suffix is then a few lookups.
For each interval of suffixes that share exactly ``depth`` words, those in the
smaller part check whether the suffix ``depth`` words before or after lies in
the other part. If so, the shared words stand there twice and then stop
repeating. Moving that square to the left as far as it goes gives the whole
run. Intervals are bounds in arrays; no tree is built.

Texts of a group never mix, since ranks order suffixes by text first. Words are
told apart by 64-bit hashes. A text lies in one task, whose memory grows with
its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wardline.llm.word_hashes import chunks, hashed_ngrams, hashed_words, text_buffers

#: A run has at least this many words and passes through its period.
LEAST_WORDS, LEAST_PASSES = 6, 4
#: The start of every run recurs one period later with at least this many words.
RECURRING = 5
PAIRS_AT_ONCE = 1 << 20
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


def texts_with_recurring_words(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which some ``RECURRING`` words in a row occur again; no others have runs."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[: max(0, len(hashes) - RECURRING + 1)]
    grams = hashed_ngrams(hashes, RECURRING)
    whole = np.arange(len(grams)) + RECURRING <= firsts[text + 1]
    text, grams = text[whole], grams[whole]
    order = np.lexsort((grams, text))
    again = (text[order][1:] == text[order][:-1]) & (grams[order][1:] == grams[order][:-1])
    return np.unique(text[order][1:][again])


class SortedSuffixes:
    """Suffixes of word sequences that lie end to end; ``text`` numbers the sequence of each word."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.size = len(words)
        ends = np.searchsorted(text, text, "right")
        _, code = np.unique(words, return_inverse=True)
        _, rank = np.unique(text.astype(np.int64) << 32 | code, return_inverse=True)
        self.ranks = [np.append(rank, -1)]
        place = np.arange(self.size)
        while rank.max(initial=-1) + 1 < self.size:
            later = place + (1 << len(self.ranks) - 1)
            following = np.where(later < ends, self.ranks[-1][np.minimum(later, self.size)] + 1, 0)
            _, rank = np.unique(rank.astype(np.int64) << 32 | following, return_inverse=True)
            self.ranks.append(np.append(rank, -1))
        self.order = np.argsort(rank)
        self.rank = rank

    def shared(self, one: np.ndarray, other: np.ndarray, backward: bool = False) -> np.ndarray:
        """Number of equal words from two places on, or before them."""
        length = np.zeros(len(one), np.int64)
        for step in range(len(self.ranks) - 1, -1, -1):
            move = -length - (1 << step) if backward else length
            a, b = one + move, other + move
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < self.size)
            same = inside & (self.ranks[step][np.where(inside, a, -1)] == self.ranks[step][np.where(inside, b, -1)])
            length += same.astype(np.int64) << step
        return length


def reach(depths: np.ndarray, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """Last place from ``at`` on, going by ``step``, up to which all following depths are ``least`` or more."""
    tables = [depths]
    while 2 << len(tables) - 1 < len(depths):
        half = 1 << len(tables) - 1
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    at = at.copy()
    for level in range(len(tables) - 1, -1, -1):
        span = 1 << level
        low = at - span if step < 0 else at + 1
        inside = (low >= 0) & (low + span <= len(depths))
        at += step * span * (inside & (tables[level][np.where(inside, low, 0)] >= least))
    return at


def branching_squares(suffixes: SortedSuffixes, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of words that stand twice in a row and don't go on repeating.

    ``lengths`` holds the length of each word's text.
    """
    order = suffixes.order
    depth = np.zeros(len(order), np.int64)
    depth[1:] = suffixes.shared(order[:-1], order[1:])
    border = np.flatnonzero((depth > 0) & (LEAST_PASSES * depth <= lengths[order]))
    period = depth[border]
    low, high = reach(depth, border, period, -1) - 1, reach(depth, border, period + 1, 1)
    left_smaller = border - low < high - border + 1
    first, count = np.where(left_smaller, low, border), np.where(left_smaller, border - low, high - border + 1)
    other_low, other_high = np.where(left_smaller, border, low), np.where(left_smaller, high, border - 1)
    ends = np.cumsum(count)
    start = 0
    while start < len(border):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - count[start] + PAIRS_AT_ONCE, "right")))
        part = np.repeat(np.arange(start, stop), count[start:stop])
        suffix = order[first[part] + np.arange(len(part)) - (ends[part] - count[part] - (ends[start] - count[start]))]
        for place in (suffix, suffix - period[part]):
            partner = place + period[part] if place is suffix else place
            inside = (partner >= 0) & (partner < suffixes.size)
            found = suffixes.rank[np.where(inside, partner, 0)]
            hit = inside & (found >= other_low[part]) & (found <= other_high[part])
            yield place[hit], period[part][hit]
        start = stop


def runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows (start, end, period), in order of start and period."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    suffixes = SortedSuffixes(words, text)
    lengths = np.bincount(text)[text]
    found = []
    for place, period in branching_squares(suffixes, lengths):
        start = place - suffixes.shared(place, place + period, backward=True)
        end = place + 2 * period
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PASSES * period)
        found.append(np.stack((start, end, period), 1)[long])
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.ones(len(found), bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def text_runs(data: np.ndarray, offsets: np.ndarray) -> dict[int, np.ndarray]:
    """Runs of each text that has any, by its number, with places counted from the text's first word."""
    hashes, firsts = hashed_words(data, offsets, lower=False)
    numbers = texts_with_recurring_words(hashes, firsts)
    sizes = np.diff(firsts)[numbers]
    text = np.repeat(np.arange(len(numbers)), sizes)
    begins = np.cumsum(sizes) - sizes
    found = runs(hashes[np.arange(len(text)) + (firsts[numbers] - begins)[text]], text)
    owner = text[found[:, 0]]
    found[:, :2] -= begins[owner][:, None]
    cuts = np.flatnonzero(np.diff(owner)) + 1
    return {int(numbers[part[0]]): rows for part, rows in zip(np.split(owner, cuts), np.split(found, cuts)) if len(rows)}


def collapsed(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """The words outside the later passes of all runs."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


@F.arrow_udf(FOUND)
def repetitions(texts: pa.Array) -> pa.Array:
    """Runs of a text, in order of start and period, and its words without their later passes.

    Words are joined by single spaces. A null or empty text has no runs and no words.
    """
    data, offsets = text_buffers(texts)
    counts, rows, kept = [], [np.zeros((0, 3), np.int64)], []
    for first, last in chunks(offsets):
        found = text_runs(data, offsets[first : last + 1])
        for number in range(last - first):
            words = data[offsets[first + number] : offsets[first + number + 1]].tobytes().split()
            own = found.get(number)
            counts.append(0 if own is None else len(own))
            if own is not None:
                rows.append(own)
                words = collapsed(words, own)
            kept.append(b" ".join(words))
    start, end, period = np.concatenate(rows).T
    items = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    borders = pa.array(np.concatenate(([0], np.cumsum(np.array(counts, np.int64)))), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(borders, items), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["runs", "collapsed"])


def strongest(found: Column) -> Column:
    """The run with most passes through its period; ties go to the smallest start, then period. Null without runs."""
    def order(a: Column, b: Column) -> Column:
        gain = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.when(x != 0, F.signum(x).cast("int"))
                            for x in (gain, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0))

    return F.get(F.array_sort(found, order), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", repetitions("text").alias("found")).select("doc_id", "found.*")
    top = found.withColumn("top", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
