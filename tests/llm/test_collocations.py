"""Phrases against a count in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cratewise.llm import collocations as co

SCHEMA = "doc_id bigint, text string, lang string, chunk bigint, phrase string, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        kept = []
        for phrase, a in found.items():
            if a < least or len(phrase) == 1:
                continue
            score, k = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            longer = (f for p, f in found.items() if f >= least and len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1)))
            if not any(100 * f >= 80 * a for f in longer):
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(out)


def mined(spark, rows, least, best):
    docs = spark.createDataFrame([(i, t, lang, 1, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)
    return sorted(map(tuple, co.collocations(docs, best, least).collect()))


@pytest.mark.parametrize("chunk", [1 << 21, 300])
def test_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(co, "CHUNK_BYTES", chunk)
    rng = random.Random(3)
    words = "New york CITY of the é ñandú Ä a b-c 12% \x00  ".split(" ")
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r", "?"]) for _ in range(n))
    rows = [(text(rng.randint(0, 60)) + "new York city hall" * (i % 3), rng.choice(["en", "de", "und", None])) for i in range(150)]
    rows += [(None, "en"), ("", "fr"), (" \t.", "en"), ("one of the " * 2000, "en"), ("rare words only here", "fr")] + [rows[0]] * 9
    assert mined(spark, rows, 8, 40) == brute_force(rows, 8, 40) != []


def test_nothing_frequent(spark):
    assert mined(spark, [], 2, 10) == [] == mined(spark, [("a b c d", "en")], 2, 10)
    assert mined(spark, [("a, a, b", "en")], 2, 10) == []


def test_small_groups_and_few_common_words(spark, monkeypatch):
    monkeypatch.setattr(co, "GROUP_WINDOWS", 500)
    monkeypatch.setattr(co, "COMMON", 2)
    rng = random.Random(5)
    rows = [(" ".join(rng.choices("abcdefgh", range(8, 0, -1), k=60)) + ".", lang) for lang in ("en", "de") * 40]
    assert mined(spark, rows, 20, 200) == brute_force(rows, 20, 200) != []


def test_a_chunk_sends_each_part_one_row_of_counted_windows():
    words = np.array([1, 2, 3, 4, 0, 5] + [1, 2, 0] * 50)
    found = {row: part for part, columns in co.windows(words, 7, 0) for row in zip(*(c.tolist() for c in columns))}
    assert sorted(found) == [(1, 2, 0, 0, 50), (1, 2, 3, 4, 1), (2, 3, 4, 0, 1), (3, 4, 0, 0, 1), (5, 1, 2, 0, 1)]
    assert found[1, 2, 0, 0, 50] == found[1, 2, 3, 4, 1]
    assert len(list(co.windows(words, 7, 0))) == len(set(found.values()))


def test_packed_numbers_come_back():
    for values in ([], [0, 0], [3], [0, 255, 256], [2 ** 40, 1, 0]):
        assert co.unpack(co.pack(np.array(values, np.int64))).tolist() == values
