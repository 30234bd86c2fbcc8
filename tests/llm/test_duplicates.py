"""Near duplicates, components, repeated lines and strings against brute force on small made-up corpora."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from ticksmith.llm import line_dedup, near_dup, repeated_text, similar_sets
from ticksmith.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with exact copies, edited copies, shared passages, and null, empty and blank ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["ÉTÉ", "Über", "日本"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", "\n"]) for _ in range(n))
    texts = [text(rng.randint(1, 160)) for _ in range(60)]
    passage = text(90)
    for _ in range(60):
        base = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, 1 + len(base) // 15)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base))
    texts += [text(rng.randint(1, 40)) + "\n" + passage + "\n" + text(rng.randint(1, 40)) for _ in range(25)]
    texts += ["aaaa" * 300, "aaaa" * 300, "One", "one", "", None, " \n\t ", texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(params=[1, 2])
def rows(request):
    return corpus(request.param)


def documents(spark, rows):
    """The rows with extra columns named like ones that the operators add."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, bucket string, marks int")


def linked(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest id reachable over links, by comparing all pairs."""
    sets = {}
    for k, text in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(s), root(k)) for k, s in sets.items()}


def test_components_equal_brute_force(spark, rows):
    found = near_dup.near_duplicates(documents(spark, rows), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (n, root, root == k) for k, (n, root) in linked(rows, 2, 80).items()}


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_similar_sets_equal_brute_force(spark, rows, size, percent):
    found = similar_sets.similar_documents(documents(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows, size, percent)


def test_similar_sets_around_a_template(spark):
    """Pages that share most of their words through a template, some of them close enough to be linked."""
    rng = random.Random(4)
    template = [f"t{k}" for k in range(70)]
    rows = [(k, " ".join(template[:rng.randint(60, 70)] + [f"w{rng.randrange(300)}" for _ in range(rng.randint(2, 14))]))
            for k in range(500)]
    found = similar_sets.similar_documents(documents(spark, rows), 2, 85).collect()
    want = linked(rows, 2, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert 20 < len({root for _, root in want.values()}) < 480


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    assert {r.id: r.component for r in connected_components(edges).collect()} == {k: 0 for k in range(41)} | {90: 90, 91: 90}


def test_repeated_strings_equal_brute_force(spark, rows):
    length = 200
    data = {k: (text or "").encode() for k, text in rows}
    seen = collections.Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    want = {}
    for k, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[k] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = repeated_text.cut_repeated_text(documents(spark, rows), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want
    assert all(r.text == (dict(rows)[r.doc_id] or "") for r in found if not r.n_removed)


def test_repeated_lines_equal_brute_force(spark, rows):
    least, seen, want = 6, set(), {}
    for k, text in rows:
        lines = [(i, line.strip(" \t")) for i, line in enumerate((text or "").split("\n")) if line.strip(" \t")]
        gone = set()
        for i in range(len(lines)):
            for end in range(i, len(lines)):
                if sum(len(WORD.findall(x)) for _, x in lines[i:end + 1]) >= least:
                    run = tuple(x for _, x in lines[i:end + 1])
                    gone |= {j for j, _ in lines[i:end + 1]} if run in seen else set()
                    seen.add(run)
        left = "\n".join(x for i, x in enumerate((text or "").split("\n")) if i not in gone)
        if not gone or WORD.search(left):
            want[k] = left if text is not None else None
    found = line_dedup.drop_repeated_lines(documents(spark, rows), least)
    assert found.columns == ["doc_id", "text", "bucket", "marks"]
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_copies_go_with_their_short_last_lines(spark):
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    text = "\n".join([line("a", 10), line("b", 22), line("c", 93), line("d", 2), line("e", 3)])
    rows = [(0, text), (1, text), (2, "own start\n" + text + "\nown end")]
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()} == {
        0: text, 2: "own start\nown end"}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_dup.near_duplicates(none).count() == 0
    assert similar_sets.similar_documents(none).count() == 0
    assert repeated_text.cut_repeated_text(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_groups_among_some_documents(spark, rows):
    """Only the given documents are grouped, though others would join them."""
    some = [(k, text) for k, text in rows if k % 3]
    ids = spark.createDataFrame([(k,) for k, _ in some], "doc_id long")
    found = near_dup.near_duplicates(documents(spark, rows), 2, 80, among=ids).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(some, 2, 80)
