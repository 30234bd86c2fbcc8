"""Rules, extraction, coding, search, scores and totals on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np

from ticksmith.llm.classifier import score_quality
from ticksmith.llm.decontamination import align, benchmark_matches
from ticksmith.llm.html_text import main_text
from ticksmith.llm.pieces import decode_tokens, encode_texts
from ticksmith.llm.quality_rules import clean_documents, judge_documents
from ticksmith.llm.token_rollup import TokenLedger
from ticksmith.llm.url_filters import judge_urls

ODD = [None, "", " ", "  two  spaces\n\n", "▁ ▁a", "héllo 日本語 🎉\t\x00", "a" * 5000, "Plain words. " * 400]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def test_coding_is_an_exact_round_trip(spark):
    decoded = decode_tokens(encode_texts(texts(spark, ODD))).collect()
    assert {r.doc_id: r.text for r in decoded} == {k: t or "" for k, t in enumerate(ODD)}
    assert all(len(r.token_ids) == r.n_tokens for r in decoded)


def test_quality_rules(spark):
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(30))
    rows = [(k, f"Home  page\n{own(k)}", "a") for k in range(6)] + [(10, "home  PAGE\n" * 12, "a"), (11, None, "a"), (12, "", None),
            (13, "x y z v w " * 5, "b"), (14, "Home  page\n" + own(14), "b"), (15, "a #b\n\na #b\n" + own(15), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "length(text) + 0L n_chars", "1 _removed", "2 marks")
    judged = {r.doc_id: r for r in judge_documents(docs, max_documents=5).collect()}
    assert {k for k, r in judged.items() if r.kept} == {0, 1, 2, 3, 4, 5, 14, 15}
    assert judged[0].removed_lines == [0] and judged[14].removed_lines == []
    assert (judged[15].n_symbols, judged[15].n_dup_lines, judged[15].n_words) == (2, 1, 34)
    assert judged[13].n_repeat_words == 25 and judged[13].base_failed
    cleaned = {r.doc_id: r for r in clean_documents(docs, max_documents=5).collect()}
    assert cleaned[1].text == own(1) and cleaned[1].n_chars == len(own(1)) and cleaned[14].text.startswith("Home")


def test_lines_of_near_copies_are_not_frequent(spark):
    lines = [" ".join(f"l{k}x{i}" for i in range(6)) for k in range(20)]
    rows = [(k, "\n".join(lines + [f"edited {k}"]), "a") for k in range(12)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5).collect()
    assert len(judged) == 12 and all(r.kept and r.removed_lines == [] for r in judged)


def test_url_filters(spark):
    urls = ["https://a.Example.NET/en/1?x=/fr/", "http://net/x", "http://notnet/x", "http://b.org/fr/#a", "http://b.org/fr",
            "https://example.com/de/", "https://x.cheap-pills.org/", None, "no scheme", "http://a.net", "http://net/x"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("net", "/x", "net/", "block"),
        2: ("notnet", "/x", None, "allow"), 3: ("b.org", "/fr/", "org/fr/", "allow"), 4: ("b.org", "/fr", None, "allow"),
        5: ("example.com", "/de/", "example.com/de/", "block"), 6: ("x.cheap-pills.org", "/", None, "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("a.net", "", None, "allow"), 10: ("net", "/x", "net/", "block")}


def test_main_text():
    long = "A sentence of the article that goes on for a while. " * 3
    page = (f"<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='cookie-notice'>{long}</div><article><h1>Head &amp; line</h1><p><b>{long}<br><p>Yes.</p><p>Caf&eacute;\n&nbsp; au</p>"
            f"<div class=comments><p>{long}</p></div><aside>{long}</aside></article><form>Name</form><footer>{long}</footer></body></html>")
    assert main_text(page) == f"Head & line\n\n{long.strip()}\n\nYes.\n\nCafé au"
    assert main_text(None) == main_text("") == main_text("<p>") == ""
    assert main_text("just text") == "just text"
    assert main_text(f"<div><div>Short.</div><div>{long}</div><div>{long}</div></div>").startswith("Short.")


def test_main_text_keeps_unequal_sections():
    long = "A sentence of the article that goes on for a while. " * 3
    sections = f"<section><p>{long}<p>{long}<p>{long}</section><section><p>One.<p>Two.<p>Three.<p>Four.</section>"
    want = "\n\n".join([long.strip()] * 3 + ["One.", "Two.", "Three.", "Four."])
    assert main_text(f"<body><div>Top</div><main>{sections}</main></body>") == want
    assert main_text(f"<body><div>{sections}</div></body>") == want


def test_main_text_keeps_wrapped_and_repeated_articles():
    long = "A sentence of the article that goes on for a while. " * 3
    text = long.strip()
    assert main_text(f"<body><div class='content has-sidebar'><article><p>{long}</article></div></body>") == text
    assert main_text(f"<body><form><div><h1>Title</h1><p>{long}</div></form></body>") == f"Title\n\n{text}"
    assert main_text(f"<body><div class=widget><main><p>{long}</main></div><div class=comments><p>{long * 9}</div></body>") == text
    assert main_text(f"<body><article><p>{long}<p class=ad>Buy<p>More text</article></body>") == f"{text}\n\nMore text"
    assert main_text(f"<body><article><p>{long}<section id=social-history><p>Past.</section></article></body>") == f"{text}\n\nPast."
    assert main_text(f"<body><article><p>{long}</article><article><p>Brief.</article></body>") == f"{text}\n\nBrief."
    assert main_text(f"<body><article><p>{long}</article><div class=comments><article>{long}</article></div></body>") == text
    assert main_text(f"<body><ul><li class=ad>Buy<li>{long}</ul></body>") == text


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    item = [word() for _ in range(40)]
    edited = [w for i, w in enumerate(item) if i != 7]
    edited[20], edited[30] = "changed", "other"
    around = lambda inner: " ".join([word() for _ in range(200)] + inner + [word() for _ in range(200)])
    docs = texts(spark, [around(item), around([w.upper() + "," for w in edited]), around([]), None, "", around(item[:12])])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1"), (None, "x y z")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, items).collect()}
    assert set(found) == {(0, 7), (1, 7)}
    assert found[0, 7].score == 1.0 and (found[0, 7].first_word, found[0, 7].last_word) == (200, 239)
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_with_every_fifth_word_replaced(spark):
    item = [f"w{k}" for k in range(40)]
    edited = [f"other{k}" if k % 5 == 4 else word for k, word in enumerate(item)]
    docs = texts(spark, [" ".join(["before"] * 60 + edited + ["after"] * 60), " ".join(item[:12] + ["after"] * 60)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = benchmark_matches(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found] == [(0, 7, 60, 98)]
    assert found[0].score == (32 - 7 * 0.5) / 40


def test_scores_of_documents_without_labels_in_training(spark):
    rng = random.Random(3)
    good, bad = [f"g{k}" for k in range(60)], [f"b{k}" for k in range(60)]
    both = ["and", "the", "of"]
    rows = [(k, " ".join(rng.choice((good if k % 2 else bad) + both) for _ in range(60))) for k in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows] + [(5, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found) and 100 < len(held) < 200
    assert sum(r.predicted == r.doc_id % 2 for r in held) > 0.95 * len(held)
    flipped = labels.selectExpr("doc_id", "case when crc32(cast(cast(doc_id as string) as binary)) % 4 = 2 then 1 - quality else quality end quality")
    assert {r.doc_id: r.score for r in score_quality(docs, flipped).collect()} == {r.doc_id: r.score for r in found}


def test_token_ledger_follows_changes_and_ignores_repeated_batches(spark, scratch):
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    ledger = TokenLedger(spark, scratch)
    assert ledger.totals().count() == 0
    first = batch((1, "a", "en", "one two three", False), (2, "a", "en", "four", False), (3, "b", None, None, False))
    second = batch((1, "a", "de", "eins", None), (2, "a", "en", None, True), (9, "a", "en", None, True))
    os.makedirs(os.path.join(scratch, "commits", "1", "_temporary"))  # as left by a run that stopped
    for _ in range(2):
        ledger.commit("1", first)
        ledger.commit("2", second)
    totals = {(r.source, r.lang): r.documents for r in ledger.totals().collect()}
    assert totals == {("a", "de"): 1, ("b", None): 1}
    direct = TokenLedger(spark, os.path.join(scratch, "direct"))
    direct.commit("1", batch((1, "a", "de", "eins", False), (3, "b", None, None, False)))
    assert sorted(map(str, direct.totals().collect())) == sorted(map(str, ledger.totals().collect()))


def test_benchmark_matches_equal_alignment_of_all_pairs(spark):
    """Copies with every second, third or fourth word replaced, dropped or followed by another one, among common words."""
    rng = random.Random(8)
    word = lambda: f"w{min(rng.randrange(400), rng.randrange(400), rng.randrange(400))}"
    items = [[word() for _ in range(rng.randint(2, 40))] for _ in range(25)]
    edits = [lambda w: [word()], lambda w: [], lambda w: [w, word()], lambda w: [w]]
    rows = []
    for item in items:
        for edit in edits:
            every = rng.choice([1, 2, 3, 3, 4])
            copy = [x for k, w in enumerate(item) for x in (edit(w) if k % every == 0 else [w])]
            rows.append([word() for _ in range(60)] + copy + [word() for _ in range(60)])
    code = lambda words: np.array([int(w[1:]) for w in words])
    want = {(d, i) for d, row in enumerate(rows) for i, item in enumerate(items)
            if align(code(row), code(item))[0] >= 0.5 * len(item)}
    found = benchmark_matches(texts(spark, [" ".join(row) for row in rows]), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 60
