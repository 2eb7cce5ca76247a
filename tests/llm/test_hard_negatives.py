"""Hard negatives against a search in plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cratewise.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, size int, positives string"


def brute_force(rows, anchor, positives=5, negatives=3, band=(50, 95)):
    first = {}
    for i, v, label, *_ in sorted((r for r in rows if None not in r[:3] and r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                                  key=lambda r: (r[2], r[1])):
        first.setdefault(i, ([math.floor(256 * x) for x in v], label))
    out = []
    for a, (v, label) in first.items():
        if not anchor(a):
            continue
        ranked = defaultdict(list)
        for i, (w, other) in first.items():
            if i != a and len(w) == len(v):
                score = max(1 - 2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(v, w))))
                ranked[other == label].append((-score, i))
        for p, i in sorted(ranked[True])[:positives]:
            inside = [(s, n) for s, n in sorted(ranked[False]) if band[0] * -p <= 100 * -s <= band[1] * -p]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, anchor="vec_id % 5 = 0", **options):
    found = hn.hard_negatives(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), anchor, **options)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("size", [3, 70])
def test_equals_brute_force(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((4, size))
    rows = [(i - 20, (centres[i % 4] + rng.standard_normal(size)).tolist(), i % 3) for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(60)]  # one vector many times
    rows += [(2000, None, 1), (2005, [float("nan")] * size, 1), (2010, [None] * size, 1), (None, rows[0][1], 1), (2015, rows[0][1], None),
             (2020, [0.0] * size, 1), (2025, [], 1), (2030, [1.0, 2.0], 1), (2035, [1.5, 2.0], 1), (2036, [1.0, 1.0], 2), rows[5],
             (rows[5][0], rows[6][1], 0)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0) != []
    assert mined(spark, rows, positives=2, negatives=1, band=(20, 80)) == brute_force(rows, lambda i: i % 5 == 0, 2, 1, (20, 80))


def test_blocks_join_without_loss(spark, monkeypatch):
    monkeypatch.setattr(hn, "INDEX_ROWS", 40)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).tolist(), i % 2) for i in range(200)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0) != []


def test_very_large_components_stay_exact(spark):
    rows = [(0, [3e6, 1.0], 1), (1, [2.9e6, 7.5], 1), (2, [2e6, 0.3], 2), (4, [1.7e6, 0.1], 2), (3, [1e200, 1.0], 1), (5, [2.0, 9e9], 1)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0) != []


def test_empty_table(spark):
    assert mined(spark, []) == []


def test_bounds_hold_and_are_narrow():
    rng = np.random.default_rng(2)
    vectors, anchor = rng.standard_normal((500, 64)), rng.standard_normal(64)
    low, high = hn.Anchor(anchor).bounds(*hn.encode(vectors))
    exact = hn.scores(vectors, anchor)
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).max() < exact.max() - exact.min()
