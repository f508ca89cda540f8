"""Token counts, vector codes and periodic runs against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from tests.llm.files import documents, table
from wardline.llm import periodic_runs, token_counts, vector_codes


def test_token_counts_agree_with_the_library(spark):
    draw = random.Random(1)
    texts = [None, "", " ", "a ", "  a", "▁", "a▁ b", "<s> </s>", "\n a\n", "日本 語。».", "\x00", "<0x0A>", "é", "x" * 9000, " " * 999]
    texts += ["".join(draw.choices("ab e\n\t'.,1=-é😀▁»”<>", k=draw.randint(1, 40))) for _ in range(2000)]
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    count = token_counts.token_counter(spark, token_counts.default_model())
    docs = documents(spark, list(enumerate(texts)))
    found = {row.doc_id: row.n for row in docs.select("doc_id", count("text").alias("n")).collect()}
    assert found == {i: len(library.encode(text or "")) for i, text in enumerate(texts)}
    assert documents(spark, []).select(count("text")).count() == 0


def test_long_texts_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 50)
    monkeypatch.setattr(token_counts, "KNOWN", 9)
    with open(token_counts.default_model(), "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    texts = ["one, two. " * 40, "", "w" * 300 + " tail", "a b"]
    import pyarrow as pa
    assert counter.count(pa.array(texts)).tolist() == [len(t) for t in counter.model.encode(texts)]


def test_registered_token_counts(spark, tiny):
    library = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    docs = {row.doc_id: row.text or "" for row in spark.read.parquet(os.path.join(tiny, "documents.parquet")).collect()}
    found = token_counts.document_token_counts(spark, tiny, limit=200).collect()
    assert len(found) == len(docs)
    for row in found:
        n = len(library.encode(docs[row.doc_id]))
        assert tuple(row) == (row.doc_id, len(docs[row.doc_id].encode()), n, n > 200)


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(v) for v in own[:entries]] for own in cut]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for own, book in zip(cut, books):
            index = [closest(part, book)[1] for part in own]
            for i in range(len(book)):
                members = [part for part, at in zip(own, index) if at == i]
                if members:
                    book[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [[closest(own[row], book) for own, book in zip(cut, books)] for row in range(len(vectors))]
    return [("".join(f"{i:02x}" for _, i in row), sum(d for d, _ in row)) for row in found], books


@pytest.mark.parametrize("huge", [1, 2 ** 20, 2 ** 70])
def test_vector_codes_equal_comparing_all_entries(spark, huge):
    draw = random.Random(9)
    vectors = [[draw.randint(-9, 9) for _ in range(12)] for _ in range(300)]
    for i in (0, 5, 70):
        vectors[i] = [x * huge for x in vectors[i]]
    vectors[80] = vectors[81]
    frame = table(spark, [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(-5, None)], "id long, vector array<double>")
    coded, books = vector_codes.compressed(frame, entries=30, rounds=3)
    want, plain_books = plain_codes(vectors, 4, 30, 3)
    assert books.tolist() == plain_books
    assert {r.id: (r.code, r.error) for r in coded.collect()} == {
        i: (code, error if error < 1 << 63 else None) for i, (code, error) in enumerate(want)}


def test_vector_codes_of_few_and_odd_vectors(spark):
    empty = table(spark, [(1, None)], "id long, vector array<double>")
    assert vector_codes.compressed(empty)[0].collect() == []
    few = table(spark, [(1, [1.0, 2.0, 3.0]), (1, [1.0]), (None, [])], "id long, vector array<double>")
    assert sorted(r.error for r in vector_codes.compressed(few)[0].collect()) == [0, 0, 0]


def test_registered_vector_codes(spark, tiny):
    found = {r.vec_id: r for r in vector_codes.vector_codes(spark, tiny).collect()}
    rows = spark.read.parquet(os.path.join(tiny, "embeddings.parquet")).orderBy("vec_id").collect()
    vectors = [[int(np.floor(1024 * float(x))) for x in r.embedding] for r in rows]
    codes, books = plain_codes(vectors, 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = {}
    for row, (_, error) in zip(rows, codes):
        errors[row.label] = errors.get(row.label, 0) + error
    assert {i: tuple(r) for i, r in found.items()} == {
        row.vec_id: (row.vec_id, code, error, errors[row.label], digest) for row, (code, error) in zip(rows, codes)}


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period(spark):
    draw = random.Random(4)
    texts = [None, "", " \t ", "a a a a a", "x y " * 7, "one two " * 3000 + "end"]
    for _ in range(1500):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(0, 50))
        at, period = draw.randint(0, len(words)), draw.randint(1, 6)
        texts.append(" ".join(words[:at] + words[at : at + period] * draw.randint(1, 9) + words[at:]))
    docs = documents(spark, list(enumerate(texts)))
    for row in docs.select("doc_id", periodic_runs.repetitions("text").alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = plain_runs(words) if len(words) < 5000 else [(0, 6000, 2)]
        assert [tuple(r) for r in row.found.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_digests(spark):
    text = "a a a a a a b c b c b c b c x"
    rows = {r.doc_id: r for r in periodic_runs.run_digests(documents(spark, [(1, text), (2, None)])).collect()}
    digest = {part: hashlib.sha256(part.encode()).hexdigest() for part in ("0,6,1\n6,8,2\n", "a b c x", "")}
    assert tuple(rows[1]) == (1, 2, 0, 6, 1, 6000, digest["0,6,1\n6,8,2\n"], digest["a b c x"])
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest[""], digest[""])
    assert periodic_runs.run_digests(documents(spark, [])).count() == 0
