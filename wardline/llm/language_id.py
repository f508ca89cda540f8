"""Language identification by unigrams over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's language is the one under which its words are
likeliest. Probabilities are learned by expectation maximisation: a forward and
a backward pass give the expected use of each piece in each labelled language.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.learning import held_out
from wardline.session import checkpoint_root
from wardline.sources.tables import table_path

VOCABULARY_FILE = "piece_bpe_32k.model"
#: A run of letters; a longer run counts as several words.
WORD = re.compile(r"[^\W\d_]{1,40}")
WORD_START = "▁"
#: Sums grow by this factor with every character, so that long words of rare pieces stay above zero.
GROWTH = 1e4
#: Probability of a single character outside the vocabulary.
RARE = 1e-6
#: Labelled texts to learn each language from, about.
TEXTS_PER_LANGUAGE = 4_000
PASSES = 2
KNOWN_WORDS = 400_000
#: Words that stay known after a batch of rows; a worker keeps their memory while other jobs run in it.
KEPT_WORDS = 50_000
#: Words and texts scored in one step. A worker keeps the memory of its largest step.
WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 500
UNKNOWN = "und"


class Pieces:
    """Finds every vocabulary piece in a batch of words."""

    def __init__(self, pieces: tuple[str, ...]) -> None:
        self.size = len(pieces)
        self.tables = []
        for length in range(1, max(map(len, pieces), default=1) + 1):
            own = [i for i, piece in enumerate(pieces) if len(piece) == length]
            keys = self.keys(np.frombuffer("".join(pieces[i] for i in own).encode("utf-32-le"), np.uint32), length)
            order = np.argsort(keys[::length] if len(own) else keys[:0])
            self.tables.append((keys[::length][order] if len(own) else keys[:0], np.array(own, np.int64)[order]))

    @staticmethod
    def keys(letters: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of the ``length`` characters from each place on."""
        total = np.zeros(max(len(letters) - length + 1, 0), np.uint64)
        for k in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + letters[k : k + len(total)] + np.uint64(1)
        return total

    def found(self, letters: np.ndarray) -> list[np.ndarray]:
        """Per length the piece at each place; ``size`` is none, ``size + 1`` a rare character."""
        result = []
        for length, (keys, numbers) in enumerate(self.tables, 1):
            own = self.keys(letters, length)
            pieces = np.full(len(letters), self.size + (length == 1))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = np.flatnonzero(keys[at] == own)
                pieces[hit] = numbers[at[hit]]
            result.append(pieces)
        return result


def lattice(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' characters, where each word starts, and its length; longest words first."""
    letters = np.frombuffer("".join(WORD_START + word for word in words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    return letters, starts[order], lengths[order]


def forward(pieces: list[np.ndarray], table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Likelihood of each word's first n characters times ``GROWTH ** n``: an array (n, word, language)."""
    sums = np.zeros((lengths.max(initial=0) + 1, len(starts), table.shape[1]))
    sums[0] = 1
    for end in range(1, len(sums)):
        active = np.searchsorted(-lengths, -end, "right")
        for length in range(1, min(len(pieces), end) + 1):
            own = pieces[length - 1][starts[:active] + end - length]
            hit = np.flatnonzero(own != len(table) - 2)
            sums[end, hit] += sums[end - length, hit] * (table[own[hit]] * GROWTH ** length)
    return sums


def expected_uses(words: list[str], weights: np.ndarray, found: Pieces, table: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in the words of one language; ``table`` has one column."""
    letters, starts, lengths = lattice(words)
    weights = weights[np.argsort(-np.fromiter(map(len, words), np.int64, len(words)), kind="stable")]
    pieces = found.found(letters)
    before = forward(pieces, table, starts, lengths)[:, :, 0]
    whole = before[lengths, np.arange(len(words))]
    after = np.zeros_like(before)
    after[lengths, np.arange(len(words))] = weights / whole
    uses = np.zeros(len(table))
    for start in range(len(before) - 2, -1, -1):
        active = np.searchsorted(-lengths, -(start + 1), "right")
        for length in range(1, min(len(pieces), len(before) - 1 - start) + 1):
            fits = np.searchsorted(-lengths, -(start + length), "right")
            own = pieces[length - 1][starts[: min(active, fits)] + start]
            hit = np.flatnonzero(own != len(table) - 2)
            share = table[own[hit], 0] * GROWTH ** length * after[start + length, hit]
            after[start, hit] += share
            uses += np.bincount(own[hit], share * before[start, hit], len(table))
    return uses


@lru_cache(maxsize=2)
def finder(pieces: tuple[str, ...]) -> Pieces:
    return Pieces(pieces)


def with_rest(probabilities: np.ndarray) -> np.ndarray:
    """The table with rows for no piece and for a rare character."""
    rest = np.repeat([[0.0], [RARE]], probabilities.shape[1], axis=1)
    return np.concatenate((probabilities, rest))


def lower_case_pieces(vocabulary_path: str) -> tuple[str, ...]:
    """Pieces of the vocabulary that can occur in lower-case words."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()) if not model.is_control(i) and not model.is_byte(i))
    return tuple(p for p in pieces if p == p.lower() and (p == WORD_START or WORD.fullmatch(p.removeprefix(WORD_START))))


def train(docs: DataFrame, pieces: tuple[str, ...], most: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from about ``most`` texts of each.

    Rows without text or lang are left out. The sample is chosen by a hash of
    doc_id. Only piece counts, bounded by vocabulary and languages, reach the driver.
    """
    checkpoint_root(docs.sparkSession)
    known = docs.filter("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((len(pieces), 0))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, most / counts[lang]))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                words = Counter()
                for text in part.text:
                    words.update(WORD.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(words), "uses": list(words.values())})

    words = (known.filter(draw < shares[F.col("lang")]).select("lang", "text")
             .mapInPandas(counted, "lang string, word string, uses long")
             .groupBy("lang", "word").agg(F.sum("uses").alias("uses")).checkpoint())
    table = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast((pieces, languages, table))

        def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces, languages, table = shared.value
            for batch in batches:
                for lang, part in batch.groupby("lang"):
                    own = with_rest(table[:, [languages.index(lang)]])
                    uses = expected_uses(part.word.tolist(), part.uses.to_numpy(float), finder(pieces), own)
                    used = np.flatnonzero(uses[: len(pieces)])
                    yield pd.DataFrame({"lang": lang, "piece": used, "uses": uses[used]})

        uses = (words.mapInPandas(expected, "lang string, piece int, uses double")
                .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
        table = np.full(table.shape, 0.1)
        table[uses.piece, uses.lang.map(languages.index)] += uses.uses
        table /= table.sum(axis=0)
    return languages, table


class Scorer:
    """Log likelihood of words under each language; each distinct word is worked out once."""

    def __init__(self, pieces: tuple[str, ...], table: np.ndarray) -> None:
        self.pieces, self.table = finder(pieces), with_rest(table)
        self.forget()

    def forget(self) -> None:
        self.codes = defaultdict(count().__next__)
        self.scores = np.zeros((0, self.table.shape[1]))

    def texts(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Per text the sums over its words, and whether it has a letter at all."""
        parts = [self.some_texts(texts[start : start + TEXTS_AT_ONCE]) for start in range(0, len(texts), TEXTS_AT_ONCE)]
        sums, lettered = zip(*parts) if parts else ([np.zeros((0, self.table.shape[1]))], [np.zeros(0, bool)])
        return np.concatenate(sums), np.concatenate(lettered)

    def some_texts(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        if len(self.codes) > KNOWN_WORDS:
            self.forget()
        uses = [np.fromiter(map(self.codes.__getitem__, WORD.findall(text.lower())), np.int64) for text in texts]
        fresh = list(islice(self.codes, len(self.scores), None))
        for start in range(0, len(fresh), WORDS_AT_ONCE):
            letters, starts, lengths = lattice(part := fresh[start : start + WORDS_AT_ONCE])
            order = np.argsort(-np.fromiter(map(len, part), np.int64, len(part)), kind="stable")
            sums = forward(self.pieces.found(letters), self.table, starts, lengths)
            scores = np.empty((len(part), self.table.shape[1]))
            scores[order] = np.log(sums[lengths, np.arange(len(part))]) - lengths[:, None] * np.log(GROWTH)
            self.scores = np.concatenate((self.scores, scores))
        lettered = [len(use) > 0 and any(map(str.isalpha, text)) for use, text in zip(uses, texts)]
        return np.array([self.scores[use].sum(axis=0) for use in uses]), np.array(lettered, bool)


SCORERS: dict[str, Scorer] = {}


def identifier(spark: SparkSession, languages: list[str], pieces: tuple[str, ...], table: np.ndarray):
    """A function from a text column to a struct of lang and score.

    The score is the probability of the language given the text, all learned
    languages being equally likely beforehand. A null text or one without a
    letter is ``und`` with score 0.
    """
    shared, model = spark.sparkContext.broadcast((pieces, table)), uuid.uuid4().hex

    def identify(texts: pd.Series) -> pd.DataFrame:
        if model not in SCORERS:
            SCORERS.clear()
            SCORERS[model] = Scorer(*shared.value)
        sums, lettered = SCORERS[model].texts(texts.fillna(""))
        if len(SCORERS[model].codes) > KEPT_WORDS:
            SCORERS[model].forget()
        if not len(texts) or not languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": np.where(lettered, np.array(languages, object)[best], UNKNOWN),
                             "score": np.where(lettered, score, 0.0)})

    # A filter on a deterministic function would be planned below the column, and every text scored twice in two workers.
    return F.pandas_udf(identify, "lang string, score double").asNondeterministic()


def trained_identifier(spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None):
    """An identifier that has learned from the rows of ``docs`` that aren't held out."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = lower_case_pieces(path)
    languages, table = train(docs.filter(~held_out(F.col("doc_id"))), pieces)
    return identifier(spark, languages, pieces, table)


def document_languages(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "lang", "text")
    identify = trained_identifier(spark, docs, vocabulary_path)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
