"""Each stage of the corpus pipeline on small made-up documents, null and repeated ids among them."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline as pipeline
from cratewise.llm import source_mix
from cratewise.llm.batches import text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river market winter garden silver bottle yellow corner window planet summer doctor letter finger "
         "bridge pocket button castle farmer tunnel").split()


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    return make


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_only_readable_documents_stay(spark, table):
    good = [(i, prose(i), "a") for i in range(60)] + [(None, prose(100), "a"), (5, prose(101), "a")]
    docs = table(good + [(70, None, "a"), (71, "12 !", "b"), (5, "漢字漢字漢字漢字", None)])
    assert kept(pipeline.known_languages(spark, docs, "")) == sorted(((i, t) for i, t, _ in good), key=str)


def test_one_document_of_each_group_stays(spark, table):
    a, b, c, d = map(prose, range(4))
    docs = table([(3, a, "x"), (1, a, "y"), (1, b, "x"), (None, c, "x"), (None, d, None), (7, c, "x"), (8, None, "x"), (9, "", "x"),
                  (1, b, "x")])
    got = kept(pipeline.distinct_texts(spark, docs, ""))
    texts = [t or "" for _, t in got]
    assert sorted(texts) == sorted([a, b, c, d, ""]) and (1, a) in got and (1, b) in got


def test_the_mix_repeats_and_drops_whole_documents(spark, table):
    # weights 1, 2, 3 in the order of the names; the small source can't fill its share
    rows = [(i, prose(i, 50), "abc"[i % 3]) for i in range(300)] + [(None, prose(500, 50), "b"), (3, prose(501, 50), "c")]
    out = pipeline.weighted_sources(spark, table(rows), "")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    words = {s: 0 for s in "abc"}
    times = {}
    for r in out.collect():
        words[r.source] += len(r.text.split())
        times[r.doc_id, r.text] = times.get((r.doc_id, r.text), 0) + 1
    total = 50 * len(rows)
    assert [words[s] / total for s in "abc"] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)
    assert max(times.values()) <= 3 and set(times) <= {(i, t) for i, t, _ in rows}


def test_the_schedule_decides_the_mix(spark, table, monkeypatch):
    docs = table([(i, prose(i, 40), "abc"[i % 3]) for i in range(90)])
    taken = lambda: sorted(map(tuple, source_mix.mixed_documents(docs).select("doc_id", "taken", "target").collect()))
    golden = taken()
    assert golden == taken()
    monkeypatch.setattr(source_mix, "GOLDEN", 0.25)  # four points only: an uneven schedule
    assert golden != taken()


def test_lines_of_many_sources_go(spark, table):
    notice = "all rights reserved by the publisher"
    docs = table([(i, f"{prose(i)}\n{notice}", f"s{i}") for i in range(9)] + [(None, prose(50), None), (50, None, "s1")])
    got = dict(kept(pipeline.distinct_lines(spark, docs, "")))
    assert got == {i: prose(i) + (f"\n{notice}" if i == 0 else "") for i in range(9)} | {None: prose(50), 50: None}


def test_ids_of_every_document(spark, table):
    rows = pipeline.token_ids(spark, table([(1, prose(1), "a"), (1, prose(1), "a"), (None, "é", "a"), (2, None, "a")]), "").collect()
    assert sorted((str(r.doc_id), r.n_tokens == len(r.ids), bool(r.ids)) for r in rows) == [
        ("1", True, True), ("1", True, True), ("2", True, False), ("None", True, True)]


def test_stages_pass_on_empty_tables(spark, table):
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, table([]), "").count() == 0


def test_slices_cover_all_texts():
    texts = ["a" * n for n in (5, 0, 30, 4, 4, 4)] + [None]
    parts = [texts[s] for s in text_slices(texts, rows=3, characters=10)]
    assert sum(parts, []) == texts and all(len(p) <= 3 for p in parts)
    assert all(len(p) == 1 or len(re.sub("None", "", "".join(map(str, p)))) <= 10 for p in parts)
    assert list(text_slices([])) == []
