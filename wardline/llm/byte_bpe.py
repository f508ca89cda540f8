"""Byte-level BPE: encode texts to token ids by a vocabulary of ranks, and decode them.

Pending merges wait in buckets, one per merge rank, each holding places in a
linked list of tokens. A two-level bitmap marks the filled buckets, so finding
the lowest rank is two find-first-set steps however long the text is. Entries
are never removed from buckets; one whose pair has changed is skipped.

All distinct long words of a batch share one linked list and one queue: a step
pops a rank and merges every place that holds it. If a merge makes a pair of
lower rank while the same word has more places of the popped rank, their order
matters, and that word is encoded again alone, one merge at a time.

Short words need no queue. Those that hold equally many tokens are the rows of
one matrix, and a step merges the best pair of every row.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.word_hashes import chunks
from wardline.sources.tables import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(1 << 30)
PLACE = np.int32
TEXT_BYTES = 10 << 20
KNOWN_WORDS = 300_000
#: Words that stay known after a batch of rows; a worker keeps their memory while other jobs run in it.
KEPT_WORDS = 50_000
WORDS_AT_ONCE = 50_000
SHORT_BYTES = 32


class RankQueue:
    """Buckets by rank with a two-level bitmap of the filled ones."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, rank: int, entry: object) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [entry]
            self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)
        else:
            bucket.append(entry)

    def pop(self) -> tuple[int, list]:
        """The lowest filled rank with its bucket, which leaves the queue."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class Vocabulary:
    """Ranks of byte strings; a rank is also the id of its token."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(self.pairs), np.int64)
        self.pair_ranks = np.array([self.pairs[k] for k in self.pair_keys.tolist()], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        self.forget()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joint token, ``NO_RANK`` where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def encode_long(self, piece: bytes) -> list[int]:
        """Ids of one word, one merge at a time, leftmost of the lowest rank first."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = [self.pairs.get(a << 32 | b, -1) for a, b in zip(ids, ids[1:])] + [-1]
        queue = RankQueue()
        for place, rank in enumerate(ranks):
            if rank >= 0:
                queue.push(rank, place)
        while queue.top:
            rank, places = queue.pop()
            while places:
                place = heappop(places)
                if ranks[place] != rank:
                    continue
                gone = after[place]
                ids[place], ids[gone], ranks[gone] = rank, -1, -1
                after[place] = after[gone]
                if after[gone] < len(ids):
                    before[after[gone]] = place
                lower = False
                for left in (before[place], place):
                    right = after[left] if left >= 0 else len(ids)
                    if right < len(ids):
                        ranks[left] = self.pairs.get(ids[left] << 32 | ids[right], -1)
                        if ranks[left] == rank:
                            heappush(places, left)
                        elif ranks[left] >= 0:
                            queue.push(ranks[left], left)
                            if len(queue.buckets[ranks[left]]) > 1:
                                queue.buckets[ranks[left]].sort()
                            lower |= ranks[left] < rank
                    elif left == place:
                        ranks[left] = -1
                if lower and places:
                    for place in places:
                        queue.push(rank, place)
                    break
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and where each piece's ids start."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        results = []
        for numbers, encode in ((np.flatnonzero(sizes <= SHORT_BYTES), self.encode_short),
                                (np.flatnonzero(sizes > SHORT_BYTES), self.encode_queued)):
            if len(numbers):
                results.append((numbers, *encode([pieces[i] for i in numbers.tolist()])))
        if len(results) == 1:
            return results[0][1:]
        (short, ids, at), (long, more, more_at) = results
        starts, counts = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        starts[short], counts[short] = at[:-1], np.diff(at)
        starts[long], counts[long] = more_at[:-1] + len(ids), np.diff(more_at)
        return gathered(np.concatenate((ids, more)), starts, counts), np.concatenate(([0], np.cumsum(counts)))

    def encode_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_pieces`` for short pieces: each step merges the leftmost pair of the lowest rank in every piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        letters = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        counts, ended = np.zeros(len(pieces), np.int64), []
        longest = int(sizes.max())
        numbers, ids, ranks = np.zeros(0, np.int64), np.zeros((0, longest), np.int32), np.zeros((0, longest - 1), np.int32)
        for size in range(longest, 0, -1):
            fresh = np.flatnonzero(sizes == size)
            own = letters[starts[fresh][:, None] + np.arange(size)]
            numbers, ids = np.concatenate((numbers, fresh)), np.concatenate((ids, own))
            ranks = np.concatenate((ranks, self.merged(own[:, :-1], own[:, 1:])))
            best = ranks.argmin(axis=1) if size > 1 else np.zeros(len(ids), np.int64)
            lowest = ranks[np.arange(len(ids)), best] if size > 1 else np.full(len(ids), NO_RANK)
            done = lowest == NO_RANK
            counts[numbers[done]] = size
            ended.append((numbers[done], ids[done]))
            if size == 1:
                break
            numbers, ids, ranks, best, lowest = (values[~done] for values in (numbers, ids, ranks, best, lowest))
            rows, column = np.arange(len(ids)), np.arange(size)
            ids[rows, best] = lowest
            ids = ids[column != best[:, None] + 1].reshape(len(ids), size - 1)
            ranks = ranks[column[:-1] != best[:, None]].reshape(len(ids), size - 2)
            for shift in (-1, 0):
                pair = best + shift
                inside = np.flatnonzero((pair >= 0) & (pair < size - 2))
                pair = pair[inside]
                ranks[inside, pair] = self.merged(ids[inside, pair], ids[inside, pair + 1])
        ends = np.concatenate(([0], np.cumsum(counts)))
        result = np.empty(ends[-1], np.int32)
        for numbers, ids in ended:
            result[ends[numbers][:, None] + np.arange(ids.shape[1])] = ids
        return result, ends

    def encode_queued(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_pieces`` for pieces of any length."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces), dtype=PLACE), sizes)
        size = len(ids)
        after = np.arange(1, size + 1, dtype=PLACE)
        before = np.arange(-1, size - 1, dtype=PLACE)
        after[starts[1:] - 1] = size
        before[starts[:-1]] = -1
        ranks = np.full(size + 1, NO_RANK)
        joined = np.flatnonzero(after < size).astype(PLACE)
        ranks[joined] = self.merged(ids[joined], ids[joined + 1])
        queue = RankQueue()

        def push(places: np.ndarray) -> None:
            found = ranks[places]
            places, found = places[found < NO_RANK], found[found < NO_RANK]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, part in zip(found[np.concatenate(([0], cuts))].tolist() if len(found) else [],
                                  np.split(places, cuts)):
                queue.push(rank, part)

        push(joined)
        alone: set[int] = set()
        while queue.top:
            rank, parts = queue.pop()
            places = distinct(np.concatenate(parts))
            places = places[ranks[places] == rank]
            if not len(places):
                continue
            if len(places) > 1:
                chained = np.concatenate(([False], after[places[:-1]] == places[1:]))
                if chained.any():
                    number = np.arange(len(places))
                    places = places[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            gone = after[places]
            following = after[gone]
            ids[places], ids[gone], ranks[gone] = rank, -1, NO_RANK
            after[places] = following
            inner = following < size
            before[following[inner]] = places[inner]
            ranks[places[~inner]] = NO_RANK
            left = before[places]
            changed = distinct(np.concatenate((places[inner], left[left >= 0])))
            ranks[changed] = self.merged(ids[changed], ids[after[changed]])
            lower = changed[ranks[changed] < rank]
            if len(lower):
                words, counts = np.unique(owner[places], return_counts=True)
                alone.update(np.intersect1d(owner[lower], words[counts > 1]).tolist())
            push(changed)
        kept = ids >= 0
        counts = np.bincount(owner[kept], minlength=len(pieces))
        ids = ids[kept]
        if alone:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for word in alone:
                parts[word] = np.array(self.encode_long(pieces[word]), np.int32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, np.concatenate(([0], np.cumsum(counts)))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and where each word's ids start.

        A word may hold several matches of the split pattern.
        """
        found = [PATTERN.findall(word) for word in words]
        codes = defaultdict(count().__next__)
        uses = np.fromiter((codes[piece] for part in found for piece in part), np.int64)
        pieces = [piece.encode() for piece in codes]
        ids = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int32)
        missing = np.flatnonzero(ids < 0)
        starts, sizes = np.arange(len(pieces)), np.ones(len(pieces), np.int64)
        if len(missing):
            more, at = self.encode_pieces([pieces[i] for i in missing.tolist()])
            starts[missing], sizes[missing] = at[:-1] + len(ids), np.diff(at)
            ids = np.concatenate((ids, more))
        ends = np.concatenate(([0], np.cumsum(sizes[uses])))
        word_ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))))
        return gathered(ids, starts[uses], sizes[uses]), ends[word_ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start.

        The split pattern always ends a match before a space that stands
        alone, so texts are cut there first and each distinct word is encoded
        once. A text with a space beside other white space is encoded whole.
        Words stay known between calls until there are more than
        ``KNOWN_WORDS``; forgetting them costs time, not correctness.
        """
        if len(self.codes) > KNOWN_WORDS:
            self.forget()
        code = self.codes.__getitem__
        uses = []
        for text in texts:
            first, *rest = text.split(" ")
            uses.append(np.fromiter(chain((code((first,)),), map(code, rest)), np.int32, len(rest) + 1))
        fresh = [word[0] if isinstance(word, tuple) else " " + word
                 for word in islice(self.codes, len(self.sizes), None)]
        for start in range(0, len(fresh), WORDS_AT_ONCE):
            words = fresh[start : start + WORDS_AT_ONCE]
            ids, starts = self.encode_words(words)
            self.starts = np.concatenate((self.starts, starts[:-1] + len(self.ids)))
            self.sizes = np.concatenate((self.sizes, np.diff(starts)))
            self.ids = np.concatenate((self.ids, ids))
            self.opens = np.concatenate((self.opens, [word[:1] == " " and not word[1:2].strip() for word in words]))
            self.closes = np.concatenate((self.closes, [word[-1:].isspace() for word in words]))
        parts = []
        for text, use in zip(texts, uses):
            if (self.opens[use[1:]] & (self.closes[use[:-1]] | (self.sizes[use[1:]] == 1))).any():
                parts.append(self.encode_words([text])[0])
            else:
                parts.append(gathered(self.ids, self.starts[use], self.sizes[use]))
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.concatenate(parts) if parts else np.zeros(0, np.int32), np.concatenate(([0], np.cumsum(counts)))

    def forget(self) -> None:
        """Start with no known words."""
        self.codes = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.int32)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.opens = self.closes = np.zeros(0, bool)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id lists end to end, and where each list's bytes start."""
        sizes = np.diff(self.token_ends)[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return gathered(self.token_bytes, self.token_ends[ids], sizes), ends[starts]


PATTERN = regex.compile(SPLIT_PATTERN)


def distinct(places: np.ndarray) -> np.ndarray:
    """The places in order, each once."""
    places.sort()
    return places[np.concatenate(([True], places[1:] != places[:-1]))] if len(places) else places


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]``, one after another."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encoder(spark: SparkSession, rank_path: str):
    """A function from a text column to its column of token ids.

    A null or empty text gives an empty list. ``rank_path`` is a ``.tiktoken``
    file that the driver can read; its ranks are sent to the executors.
    """
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocab = vocabulary(ranks.value)
        texts = texts.fill_null("")
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))))
        parts = []
        for start, end in chunks(sizes, TEXT_BYTES):
            ids, starts = vocab.encode(texts[start:end].to_pylist())
            parts.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())))
        if len(vocab.codes) > KEPT_WORDS:
            vocab.forget()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """A function from a column of token ids to the bytes that they stand for."""
    with open(rank_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        vocab = vocabulary(ranks.value)
        parts = []
        for start in range(0, len(ids), 256):
            part = ids[start : start + 256]
            lengths = part.value_lengths().fill_null(0).to_numpy()
            starts = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
            data, ends = vocab.decode(part.flatten().to_numpy(), starts)
            parts.append(pa.Array.from_buffers(pa.large_binary(), len(part), [
                None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decode


def with_token_ids(spark: SparkSession, docs: DataFrame, rank_path: str, column: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text``; a column of that name is replaced."""
    return docs.withColumn(column, encoder(spark, rank_path)(F.col("text")))


def joined_ids(ids: Column) -> Column:
    return F.concat_ws(",", ids.cast("array<string>"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both show that nothing is lost."""
    rank_path = rank_path or default_ranks()
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    coded = with_token_ids(spark, docs, rank_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, rank_path)(F.col("token_ids")), 256).alias("decoded_sha256"))
