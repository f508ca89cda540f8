"""Search, chat windows and page texts. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from wardline.llm import chat_windows, exact_top_k, html_extraction


def test_top_k_equals_sorting_all_scores(spark):
    draw = random.Random(2)
    vectors = {i: [draw.randint(-2, 2) for _ in range(5)] for i in range(300)}
    frame = spark.createDataFrame([*vectors.items(), (300, None), (None, [1, 1, 1, 1, 1]), (7, vectors[7])],
                                  "id long, weights array<long>")
    found = {}
    for row in exact_top_k.top_k(frame.filter("id % 50 = 0"), frame, 9).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in range(0, 300, 50):
        scores = {i: sum(a * b for a, b in zip(vectors[query], v)) for i, v in vectors.items() if i != query}
        assert found[query] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:9]
    assert exact_top_k.top_k(frame.limit(0), frame, 9).count() == 0


def test_vectors_that_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("inf")])]
    frame = spark.createDataFrame(rows, "id long, v array<float>")
    found = {r.id: r.w for r in frame.select("id", exact_top_k.quantized(frame.v, 64).alias("w")).collect()}
    assert found == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}


def test_large_vectors_take_part(spark):
    draw = random.Random(3)
    sizes = [1.0, 1.0, 1.0, 2.0 ** 23, 2.0 ** 40, 2.0 ** 120]
    rows = [(i, [draw.randint(-99, 99) * sizes[i % 6] for _ in range(5)]) for i in range(60)]
    frame = spark.createDataFrame(rows, "id long, v array<float>").select("id", exact_top_k.quantized(F.col("v"), 64).alias("weights"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k.top_k(frame, frame, 59).collect()}
    for query, own in rows:
        scores = {i: sum(int(a) * int(b) for a, b in zip(own, v)) << 12 for i, v in rows if i != query}
        for rank, (i, score) in enumerate(sorted(scores.items(), key=lambda s: (-s[1], s[0])), 1):
            assert found[query, rank] == (i, score if -(1 << 63) <= score < 1 << 63 else None)


def test_chat_windows_restore_turns_and_teach_each_answer_once(spark):
    # Made-up chat turns with control strings in them.
    turns = [(1, 0, "system", "be <| brief <\\|")]
    turns += [(1, i, ("user", "assistant")[i % 2], f"<|end|>{i} " * (i % 7)) for i in range(1, 60)]
    turns += [(2, 0, None, None), (2, 0, "assistant", "<\\\\|turn|>"), (None, None, "user", "hi")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.formatted_windows(frame, budget=150)
    assert windows.count() > 5 and windows.selectExpr("max(length(text))").head()[0] <= 4 * 150
    found = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in found[conv].turns] == own
        assert found[conv].taught == [text for role, text in own if role == "assistant"]


def test_a_very_long_conversation_is_formatted(spark):
    # Made-up turns; texts are long enough that copies of the whole conversation would not fit.
    count = 30_000
    turns = spark.range(count).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.col("id").cast("string"), F.repeat(F.lit(" word"), 80)).alias("text"))
    row = chat_windows.conversation_digests(turns).first()
    taught = "".join(f"{i}" + " word" * 80 for i in range(1, count, 2))
    assert (row.n_turns, row.loss_chars) == (count, len(taught))
    assert row.loss_sha256 == hashlib.sha256(taught.encode()).hexdigest()


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><header>Top</header><div class='user comments'><p>hi</div>"
            "<main><h1>T &amp; x</h1><p>a<b>b</b> c<br>d<ul><li>one<li>two</ul><aside>no</aside>tail</main></body>")
    assert html_extraction.slot_text(page, set()) == "T & x\nab c d\none\ntwo\ntail"
    plain = [(i, f"http://h.example/{i}", f"<div><p>Welcome back</p><p>Text {i}</p><p>Bye</p></div>") for i in range(6)]
    odd = [(7, None, None), (8, "http://x.example", ""), (9, "http://one.example/", "<p>only &lt;page&gt;")]
    frame = spark.createDataFrame(plain + odd, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.main_text(frame).collect()}
    assert found == {**{i: f"Text {i}" for i in range(6)}, 7: "", 8: "", 9: "only <page>"}


def test_copies_of_a_page_are_no_template(spark):
    article = "<div><p>One</p><p>Two</p><p>Three</p></div>"
    rows = [(i, f"http://h.example/{i}", f"{article}<script>{i}</script>") for i in range(8)]
    rows += [(i, f"http://h.example/{i}", f"<div><p>Text {i}</p></div>") for i in range(8, 12)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.main_text(frame).collect()}
    assert found == {i: "One\nTwo\nThree" if i < 8 else f"Text {i}" for i in range(12)}


def test_class_words_do_not_hide_the_main_part():
    post = "<p>A long enough text of the post itself.</p>"
    rest = "<div class='sidebar'>Side</div><div class='comments'><p>Reply one, longer than the post that it answers.</div>"
    for page in (f"<body class='single has-sidebar'><article class='post related'>{post}</article>{rest}",
                 f"<div id='comments-open'><article>{post}</article>{rest}</div>",
                 f"<div class='menu'>Home</div><div class='has-sidebar'><div>{post}</div>{rest}</div>",
                 f"<div class='search-on'>{rest}<main>{post}</main></div>"):
        assert html_extraction.slot_text(page, set()) == "A long enough text of the post itself."


def test_template_decides_on_marked_pages():
    body = "The text of the page, in a plain element and longer than its teasers."
    page = f"<div><p>{body}</p></div><article>Teaser one</article><article>Teaser two</article>"
    assert body in html_extraction.slot_text(page, set())
    template = {html_extraction.token("/article/p", "Follow us")}
    assert html_extraction.slot_text("<article><p>News</p><p>Follow us</p></article><p>Up</p>", template) == "News"
