"""Token counts of texts under a sentencepiece model, without making the ids.

A text falls apart into pre-tokens where no piece of the model can reach over
the border. A batch of documents counts the pieces of each distinct pre-token
once, joins the counts to the documents' pre-token frequencies and sums. Texts
never leave their task, so no key can be hot and nothing is shuffled.

Pre-tokens are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.word_hashes import hashed_spans, text_buffers
from wardline.sources.tables import table_path

SPACE = "▁"
#: Bytes of pre-tokens that are hashed at once, and pre-tokens that a task remembers.
SLICE_BYTES = 4 << 20
KNOWN = 1_000_000
#: Class of each byte: 0 space, 1 ASCII letters and digits, 2 other ASCII, 3 beyond ASCII.
CLASSES = np.array([0 if b == 32 else 3 if b > 127 else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)
#: Whether a text may be cut between bytes of two classes, in the order (before, after).
CUTS = np.array([[False] * 4, [True, False, True, False], [True, True, False, False], [True, False, False, False]])


class PieceCounter:
    """Counts the pieces of pre-tokens and remembers them.

    Raises ValueError for a model with a piece that reaches over a border
    between pre-tokens, since its texts can't be counted in parts.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        for piece in map(self.model.id_to_piece, range(self.model.get_piece_size())):
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            if not piece.startswith("<") and (CUTS[CLASSES[data[:-1]], CLASSES[data[1:]]].any() or b"\n" in data.tobytes()):
                raise ValueError(f"the piece {piece!r} crosses a border between words, signs or lines")
        self.known: dict[int, int] = {}

    def pieces(self, tokens: list[str]) -> list[int]:
        """Number of pieces of each pre-token.

        The library puts a space before each text. It stands for the pre-token's
        own first space; before a pre-token without one, a line break keeps it off.
        """
        whole = [token[1:] if token[0] == " " else "\n" + token for token in tokens]
        counts = map(len, self.model.encode(whole, num_threads=1))
        return [1 if token == " " else count - 2 * (token[0] != " ") for token, count in zip(tokens, counts)]

    def counts(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each distinct pre-token, given its hash and one of its places."""
        if len(self.known) > KNOWN:
            self.known.clear()
        keys = hashes.tolist()
        fresh = [i for i, key in enumerate(keys) if key not in self.known]
        tokens = [data[starts[i] : ends[i]].tobytes().decode() for i in fresh]
        self.known.update(zip([keys[i] for i in fresh], self.pieces(tokens)))
        return np.array([self.known[key] for key in keys], np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; 0 for a null or empty one."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        data, offsets = text_buffers(texts)
        totals = np.zeros(len(texts), np.int64)
        for starts, ends in pre_tokens(data, offsets):
            hashes, place, token = np.unique(hashed_spans(data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]),
                                             return_index=True, return_inverse=True)
            pieces = self.counts(hashes, data, starts[place], ends[place])
            document = np.searchsorted(offsets, starts, "right") - 1
            uses, frequency = np.unique(document * len(hashes) + token, return_counts=True)
            np.add.at(totals, uses // len(hashes), frequency * pieces[uses % len(hashes)])
        return totals


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last places of all pre-tokens, in groups of about ``SLICE_BYTES`` bytes."""
    first, last = int(offsets[0]), int(offsets[-1])
    edges = np.unique(offsets)
    while first < last:
        end = min(first + SLICE_BYTES, last)
        while True:
            kind = CLASSES[data[first:end]]
            cut = CUTS[kind[:-1], kind[1:]]
            inner = edges[np.searchsorted(edges, first, "right") : np.searchsorted(edges, end, "left")]
            cut[inner - first - 1] = True
            starts = np.concatenate(([0], np.flatnonzero(cut) + 1)) + first
            if end == last or len(starts) > 1:
                break
            end = min(2 * end - first, last)
        if end == last:
            yield starts, np.append(starts[1:], last)
        else:
            yield starts[:-1], starts[1:]
        first = last if end == last else int(starts[-1])


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def token_counter(spark: SparkSession, model_path: str):
    """A function from a text column to its number of tokens; 0 for a null or empty text.

    ``model_path`` is a sentencepiece model that the driver can read. Begin and
    end tokens are not counted, and special strings in a text are plain text.
    """
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(piece_counter(model.value).count(texts))

    return count


def default_model() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counter(spark, model_path or default_model())(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
