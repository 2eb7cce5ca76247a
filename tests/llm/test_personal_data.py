"""Personal data: patterns against plain searches, and spellings that only the random field knows.

All addresses, cards and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from cratewise.llm import personal_data as pd


def plain_search(text):
    """The four patterns as they are, however long they take."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m.group() if c.isdigit()]
        twice = [x if i % 2 == 0 else (2 * x if x < 5 else 2 * x - 9) for i, x in enumerate(reversed(d))]
        if 14 <= len(d) <= 19 and sum(twice) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_patterns_equal_plain_searches():
    rng = random.Random(4)
    parts = ["a", "bob", "@", "@", ".", ".", "-", "+", "+1 ", " ", "(", ")", "555", "12", "4", "1.2.3.4", "256.1.1.1", "4539578763621486",
             "4539 5787 6362 1486", "é", "\n", "0", "007.1.1.9", "x@y.z", "٣", "1" * 15]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pd.pattern_spans(text) == plain_search(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300000 + "@", "1" * 300000 + ".", "+1" + " " * 300000, "1." * 150000, "@" * 300000, "a@" * 100000):
        pd.pattern_spans(text)
        pd.windows(text)


def test_best_spans_equal_trying_all():
    lattice = pd.Lattice("b (at) 7.c 5")
    rng = random.Random(1)
    weights = {f: [rng.uniform(-1, 2) for _ in range(4)] for s in lattice.spans for f in lattice.features(*s)}
    value = {}
    for i, j in lattice.spans:
        sums = [sum(weights[f][k] for f in lattice.features(i, j)) for k in range(4)]
        value[i, j] = (max(sums) - pd.MARGIN, sums.index(max(sums)))
    apart = lambda spans: all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    every = (c for n in range(5) for c in itertools.combinations(sorted(value), n) if apart(c))
    best = max(every, key=lambda c: sum(value[s][0] for s in c))
    assert pd.best_spans(lattice, weights) == [(lattice.edges[i], value[i, j][1], lattice.edges[j]) for i, j in best] != []


def card(rng):
    number = "4" + "".join(str(rng.randint(0, 9)) for _ in range(14))
    return next(number + c for c in "0123456789" if pd.luhn(number + c))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8)))
    text = lambda x: " ".join([word() for _ in range(12)] + [x] + [word() for _ in range(12)])
    n = lambda k: "".join(str(rng.randint(0, 9)) for _ in range(k))
    rows = []
    for _ in range(60):
        rows += [text(f"{word()}.{n(2)}@{word()}.example.com"), text(".".join(str(rng.randint(0, 255)) for _ in range(4))), text(card(rng)),
                 text(f"+1 ({n(3)}) 555-{n(4)}"), text(f"version {n(1)}.{n(1)}"), text(f"in {n(4)}"), text("id " + n(16)[:15])]
    return rows


NEW = [("write to anna.7 (at) post (dot) example (dot) org today", "email:9:49"), ("the number (212) 555-0182 is new", "phone:11:25"),
       ("host 10[.]20[.]30[.]40 was down", "ip:5:22"), ("paid with 4539.5787.6362.1486 again", "card:10:29"),
       ("chapter 12 of version 2.0 from 1998", ""), ("no numbers here", ""), (None, ""), ("", "")]


def test_new_spellings_and_odd_rows(spark, docs):
    rows = [(i, t, "x", 1) for i, t in enumerate([t for t, _ in NEW] + docs)] + [(None, docs[0], "x", 1), (0, NEW[0][0], "x", 1)]
    found = pd.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, base string, windows int")).collect()
    assert len(found) == len(rows) and sum(r.doc_id is None for r in found) == 1 and sum(r.doc_id == 0 for r in found) == 2
    known = dict(enumerate([t for t, _ in NEW] + docs))
    for r in found:
        base = plain_search(known.get(r.doc_id, docs[0]) or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in base) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(pd.written(base).encode()).hexdigest()
        if r.doc_id is not None and r.doc_id < len(NEW):
            assert r.spans == NEW[r.doc_id][1], known[r.doc_id]
        else:
            assert r.spans == pd.written(base)  # nothing is added to numbers that are not personal


def test_empty_table_and_no_examples(spark):
    schema = "doc_id bigint, text string"
    assert pd.personal_data(spark.createDataFrame([], schema)).collect() == []
    assert pd.personal_data(spark.createDataFrame([(1, "call (212) 555-0182")], schema).repartition(2)).first().spans == ""
