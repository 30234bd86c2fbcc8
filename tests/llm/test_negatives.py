"""Hard negatives against brute force on small random vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ticksmith.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def test_products_equal_plain_ones():
    rng = np.random.default_rng(3)
    for n, k, m in [(1, 1, 1), (33, 40, 57), (64, 64, 64), (100, 17, 35), (70, 129, 18)]:
        a, b = rng.integers(-2**20, 2**20, (n, k)), rng.integers(-2**20, 2**20, (k, m))
        assert (mining.strassen(a, b) == a @ b).all()


def brute(rows, is_anchor):
    sound = {i: ([math.floor(256 * np.float32(x).item()) for x in v], label) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in sound.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in sound.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-ns, i) for ns, i, other in scored if other != label and -30 * ps <= -100 * ns <= -90 * ps][:10]
            out |= {(a, p, rank, i, -ps, ns) for rank, (ns, i) in enumerate(near, 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "TILE", 50)
    monkeypatch.setattr(mining, "BLOCK_BYTES", 2500)
    rng = random.Random(2)
    vector = lambda n=20: [rng.gauss(0.2, 0.4) for _ in range(n)]
    rows = [(i, vector(), rng.randrange(4), "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], rng.randrange(4), "x") for i in range(60)]
    rows += [(500, None, 1, "x"), (510, vector(), None, "x"), (520, [math.nan] + vector(19), 1, "x"), (530, [None] + vector(19), 1, "x"),
             (540, [math.inf] + vector(19), 1, "x"), (550, [], 1, "x"), (560, vector(7), 2, "x"), (570, vector(), 9, "x"), (571, vector(), 9, "x")]
    rng.shuffle(rows)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = brute(rows, lambda i: i % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_no_anchors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert mining.hard_negatives(spark.createDataFrame([(1, [1.0], 2, "x")], SCHEMA), F.col("vec_id") == 1).count() == 0
