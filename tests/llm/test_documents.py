"""Operators on documents, on small rows with known answers. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.files import documents, table
from wardline.llm import byte_bpe, exact_dedup, language_id, ngram_join, quality_classifier, secret_scan, source_mixing
from wardline.session import scratch_path

ODD = [(1, "same text"), (5, "same text"), (5, "same text"), (2, None), (3, ""), (None, "same text"), (None, "alone")]


def test_exact_dedup_keeps_the_largest_id_once(spark):
    rows = exact_dedup.without_copies(spark, documents(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "alone"), (3, ""), (5, "same text")]
    assert {r.digest for r in rows} == {"kept"}
    assert exact_dedup.without_copies(spark, documents(spark, [])).count() == 0


def test_exact_dedup_remembers_earlier_arrivals(spark):
    folder = scratch_path(spark, "dedup-test")
    exact_dedup.add_arrivals(spark, documents(spark, [(1, "x"), (2, "y")]), folder)
    state = exact_dedup.add_arrivals(spark, documents(spark, [(9, "x")]), folder)
    assert sorted((r.keeper.doc_id, r.copies) for r in state.collect()) == [(2, 1), (9, 2)]


def test_exact_dedup_adds_a_row_once(spark):
    folder = scratch_path(spark, "dedup-test")
    docs = documents(spark, ODD)
    for _ in range(2):
        state = exact_dedup.add_arrivals(spark, docs, folder)
        assert sorted(r.copies for r in state.collect()) == [1, 2, 4]


def test_exact_dedup_compares_texts_of_earlier_calls(spark, monkeypatch):
    folder = scratch_path(spark, "dedup-test")
    # Every text gets the same digest, as in a clash.
    monkeypatch.setattr(exact_dedup, "digest", lambda text: F.unhex(F.sha2(F.substring(text, 1, 0), 256)))
    exact_dedup.add_arrivals(spark, documents(spark, [(1, "x"), (2, "x")]), folder)
    exact_dedup.add_arrivals(spark, documents(spark, [(3, "x")]), folder)
    with pytest.raises(ValueError, match="share the SHA-256 digest"):
        exact_dedup.add_arrivals(spark, documents(spark, [(4, "y")]), folder)


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 9), source) for i, source in enumerate(["a"] * 600 + ["b"] * 60 + [None] * 300)]
    docs = documents(spark, rows + rows[:2])
    text = docs.text

    def mix():
        return sorted(map(tuple, source_mixing.mixed(docs, source_mixing.word_count(text),
                                                     source_mixing.letter_share(text)).drop("locator").collect()),
                      key=str)

    found = mix()
    assert found == mix() and len(found) == len(rows) + 2
    targets = {source_size: target for _, _, source_size, target, _ in found}
    assert sum(targets.values()) == pytest.approx(sum(targets))
    for source_size, target in targets.items():
        taken = sum(size * passes for _, size, own, _, passes in found if own == source_size)
        assert abs(taken - target) <= 5 and target <= 3 * source_size + 1e-6
    assert source_mixing.mixed_rows(documents(spark, [])).count() == 0


def components(rows):
    """Smallest id reachable by links, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = [row[0] for row in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((row[0], len(s), found) for row, s, found in zip(rows, sets, label))


def test_ngram_join_finds_every_link(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    base, common = draw.choices(words, k=120), draw.choices(words, k=20)
    texts = [None, "", "One two", "one TWO", " ".join(base)]
    for _ in range(60):
        copy = list(base)
        for _ in range(draw.randint(1, 4)):
            copy[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(copy))
        texts.append(" ".join(common + draw.choices(words, k=draw.randint(0, 60))))
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    found = ngram_join.near_duplicates(spark, docs).toPandas()
    first = found.groupby("component").doc_id.min()
    got = sorted((int(r.doc_id), int(r.n_shingles), int(first.get(r.component, r.doc_id))) for r in found.itertuples())
    assert got == components(rows)
    assert ngram_join.without_near_duplicates(spark, docs).count() == len({c for *_, c in got})


def test_bpe_agrees_with_its_library_and_decodes(spark):
    draw = random.Random(7)
    with open(byte_bpe.default_ranks(), "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ["", "a" * 5000, " \n  x  y\t\n z ", "<|endoftext|>", "日本語 ok's 12²", "=" * 999]
    texts += ["".join(draw.choices("ab e\n\t'st1=-é 😀", k=draw.randint(1, 80))) for _ in range(3000)]
    ids, ends = vocabulary.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t) for t in texts]
    assert all(vocabulary.encode_long(t.encode()) == library._core_bpe.encode_single_piece(t.encode()) for t in texts[1:200])
    data, ends = vocabulary.decode(ids, ends)
    assert [data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:])] == texts
    rows = byte_bpe.with_token_ids(spark, documents(spark, [(1, None), (2, "a b")]), byte_bpe.default_ranks()).collect()
    assert {r.doc_id: len(r.token_ids) for r in rows} == {1: 0, 2: 2}


def test_short_pieces_merge_as_in_the_queue():
    draw = random.Random(11)
    with open(byte_bpe.default_ranks(), "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    pieces = ["".join(draw.choices(" aeinstr'=-1é", k=draw.randint(1, 16))).encode() for _ in range(2000)]
    ids, ends = vocabulary.encode_short(pieces)
    expected, expected_ends = vocabulary.encode_queued(pieces)
    assert ids.tolist() == expected.tolist() and ends.tolist() == expected_ends.tolist()


def test_workers_forget_the_words_of_a_large_batch(spark):
    text = " ".join("".join(chr(97 + number // 26 ** place % 26) for place in range(4)) for number in range(60_000))
    with open(byte_bpe.default_ranks(), "rb") as file:
        vocabulary = byte_bpe.vocabulary(file.read())
    byte_bpe.encoder(spark, byte_bpe.default_ranks()).func(pa.array([text]))
    assert len(vocabulary.codes) <= byte_bpe.KEPT_WORDS
    identify = language_id.identifier(spark, ["one"], ("a", "b"), np.array([[0.5], [0.5]]))
    assert identify.func(pd.Series([text])).lang.tolist() == ["one"]
    assert all(len(scorer.codes) <= language_id.KEPT_WORDS for scorer in language_id.SCORERS.values())


def test_secrets_in_encoded_layers():
    secret = "token=abcdefgh12345"
    coded = base64.b64encode(secret.encode()).decode()
    layers = [quote(quote(secret, safe=""), safe=""), coded, base64.b64encode(coded.encode()).decode(),
              base64.b64encode(zlib.compress(secret.encode() * 3)).decode(), "".join(f"\\u{ord(c):04x}" for c in secret)]
    for layer in layers:
        own, hidden = secret_scan.secrets(f"see {layer} now")
        assert own == [] and hidden[0][0] >= 4 and hidden[0][1] == 4 + len(layer) and hidden[0][2] == "assign"
    assert secret_scan.secrets("%25" * 9) == ([], []) and secret_scan.secrets("") == ([], [])
    assert secret_scan.joined(secret_scan.secrets("API-KEY: x token = short PassWord:'" + "0" * 32)[0]) == \
        "assign:25:67,hex:35:67"


def test_language_and_quality_on_held_out_documents(spark, sf001):
    labelled = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang").toPandas()
    found = language_id.document_languages(spark, sf001).toPandas().merge(labelled, on="doc_id")
    found = found[found.held_out & found.lang.notna()]
    assert (found.lang == found.lang_pred).mean() > 0.97
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).toPandas()
    found = quality_classifier.document_quality(spark, sf001).toPandas().merge(labels, on="doc_id")
    found = found[found.held_out]
    assert (found.predicted == found.quality).mean() > 0.95


def test_word_likelihood_sums_all_segmentations():
    pieces = ("▁", "▁a", "a", "b", "ab", "▁abababababab", "ba", "c")
    table = np.array([[0.1], [0.2], [0.05], [0.04], [0.3], [0.01], [0.15], [1e-9]])

    def listed(text: str) -> float:
        if not text:
            return 1.0
        return sum(p * listed(text[len(piece):]) for piece, (p,) in zip(pieces, table) if text.startswith(piece))

    words = ["a", "ab", "abababababab", "ababababababa", "bab", "c" * 40]
    sums, _ = language_id.Scorer(pieces, table).texts(pd.Series(words))
    assert np.allclose(sums[:5, 0], [np.log(listed("▁" + word)) for word in words[:5]])
    assert np.isclose(sums[5, 0], np.log(0.1) + 40 * np.log(1e-9))


def test_models_without_labels_or_letters(spark):
    docs = table(spark, [(1, None, "12 !?"), (2, None, None)], "doc_id long, lang string, text string")
    identify = language_id.trained_identifier(spark, docs)
    assert {tuple(r.found) for r in docs.select(identify("text").alias("found")).collect()} == {("und", 0.0)}
    labels = table(spark, [], "doc_id long, quality int")
    weights = quality_classifier.train(docs, labels)
    assert not np.any(weights)


def test_unlabelled_documents_stay_in_the_corpus(spark):
    docs = table(spark, [(i, None, text) for i, text in enumerate(["A text", "é", "12 !?", "", None])],
                 "doc_id long, lang string, text string")
    assert {r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()} == {0, 1}


def test_corpus_texts_are_scored_once(spark):
    # Texts and labels are made up for the test.
    docs = spark.createDataFrame([(i, "en", "some words", "web") for i in range(8)], "doc_id long, lang string, text string, source string")
    plan = corpus_pipeline.identified(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_large_batches_are_scored_in_parts(monkeypatch):
    pieces = ("a", "b", "ab")
    table = np.array([[0.5, 0.1], [0.2, 0.6], [0.3, 0.3]])
    texts = pd.Series(["ab ba", "", "b", "aab 1", "bb"] * 3)
    whole = language_id.Scorer(pieces, table).texts(texts)
    monkeypatch.setattr(language_id, "TEXTS_AT_ONCE", 2)
    monkeypatch.setattr(language_id, "WORDS_AT_ONCE", 1)
    parts = language_id.Scorer(pieces, table).texts(texts)
    assert np.allclose(whole[0], parts[0]) and (whole[1] == parts[1]).all()


def test_missing_languages_are_filled(spark):
    texts = {"aa": "the cat and the dog with this house", "bb": "der hund und die katze mit dem haus"}
    rows = [(i, lang, texts[lang]) for i in range(40) for lang in texts]
    rows += [(100, None, "the house and this dog"), (101, None, "das haus und der hund"), (102, "cc", "the cat"), (103, None, "12")]
    docs = table(spark, rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identified(spark, docs, "").collect() if r.doc_id >= 100}
    assert found == {100: "aa", 101: "bb", 102: "cc"}


def test_secrets_in_wrapped_glued_and_large_base64():
    # The secret and the random filler are made up for the test.
    secret = "token=abcdefgh12345"
    filler = random.Random(5).randbytes(300).hex(" ")

    def wrapped(data: bytes, width: int = 76) -> str:
        coded = base64.b64encode(data).decode()
        return "\n".join(coded[i : i + width] for i in range(0, len(coded), width))

    packed = wrapped(zlib.compress(f"{filler} {secret}".encode()))
    assert secret_scan.secrets(f"see:\n{packed}\n")[1] == [(5, 5 + len(packed), "assign")]
    for width in (76, 70):
        across = wrapped(("." * 50 + " " + secret + " " + "." * 60).encode(), width)
        assert secret_scan.secrets(f"{across}\n")[1][0] == (0, 2 * width + 1, "assign")
    coded = base64.b64encode(secret.encode()).decode()
    for path in ("/files/", "/a/", "/ab/", "x-"):
        assert secret_scan.secrets(path + coded)[1] == [(len(path), len(path + coded), "assign")]
    large = base64.b64encode(zlib.compress(b". " * (34 << 20) + secret.encode() + b" .")).decode()
    assert secret_scan.secrets(large)[1] == [(0, len(large), "assign")]


def test_secrets_behind_encoded_runs_too_long_to_hold(monkeypatch):
    # The secrets and the random filler are made up for the test.
    monkeypatch.setattr(secret_scan, "LARGEST_LAYER", 1 << 16)
    monkeypatch.setattr(secret_scan, "BLOCK", 1 << 13)
    filler = random.Random(7).randbytes(150_000).hex(" ", 3)
    for ending in ("", " and more. " * 3000):
        for inner in (zlib.compress(f"{filler} token=abcdefgh12345 .".encode()), f"{filler} token=abcdefgh12345 .".encode()):
            run = base64.b64encode(inner).decode()
            assert len(run) > 3 * secret_scan.LARGEST_LAYER
            layer = base64.b64encode(zlib.compress(f"{'. ' * 9000}/path/{run}{ending}".encode())).decode()
            assert secret_scan.secrets(f"see {layer}")[1] == [(4, 4 + len(layer), "assign")]
