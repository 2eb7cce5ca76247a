"""Corpus operators against brute force, the tokenizer libraries and cases worked out by hand.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratewise.llm import (language, line_quality, line_sites, main_text, neighbours, partial_matching, piece_bpe,
                           simhash, source_mix, token_files)

SCHEMA = "doc_id bigint, text string, lang string, source string, row bigint, value string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, "\n".join(line(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))), "en", f"s{i % 8}") for i in range(60)]
    rows += [(100 + i, rows[3][1] + (" extra" if i % 2 else ""), None, f"s{i % 8}") for i in range(12)]  # copies
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \t\n ", None, "s1"), (203, "é ñ 12 <b> ### !", "en", None),
             (204, "one two three " * 3000, "en", "s2"), (205, "x" * 20000, "en", "s2")]
    return spark.createDataFrame([(*r, 7, "other") for r in rows], SCHEMA)


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
            '<div class="post post-{0}"><h1>Head &amp; more</h1><p>First  para<br>goes on and on here.<p>Second one, with '
            '<b>bold</b> text.</p><div class="comments"><p>Nice text, thank you!</p></div></div><footer>f</footer></body></html>')
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(3)] + [(8, None, None), (9, "u", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = "Head & more\nFirst para goes on and on here.\nSecond one, with bold text."
    assert {r.page_id: (r.text, r.n_chars) for r in found} == {**{i: (want, len(want)) for i in range(3)}, 8: ("", 0), 9: ("", 0)}


@pytest.mark.parametrize("markup, want", [
    ("<p data-x=don't>One two.</p><p>Three.</p>", "One two.\nThree."),  # an apostrophe in an unquoted value
    ('<p><a href="x"">One</a> two.</p>', "One two."),  # a stray quote
    ('<p title="a > b">One</p><p class="two>Two</p>', "One\nTwo"),
    ('<p>One <span class="ad">Buy <span>now</span>!</span><span hidden>no</span>two</p>', "One two"),
    ('<section class="notice-period"><h2 id="related-work">One</h2><p id="share">Two</p></section>', "One\nTwo"),
    ('<p>One</p><div class="cookieNotice">Two</div><div class="user-comments"><p>Three</p></div>', "One"),
    ("<p>One<!--> two<!-- x --> three</><script>'</p>'</script ><br/>four</p><p>five <b", "One two three four\nfive"),
])
def test_tags_of_one_page(markup, want):
    assert main_text.Page(f"<body><article>{markup}</article></body>").text({}) == want


@pytest.mark.parametrize("part", ["<a ", "<div>", '<p a="', "<a = ", "<!-", "</x>", "<b><i>", "<script>"])
def test_long_broken_pages_are_read_in_linear_time(part):
    started = time.process_time()
    main_text.Page("<p>One</p>" + part * 20000).text({})
    assert time.process_time() - started < 10


def test_pages_of_two_templates(spark):
    """A page with a teaser in the path that most pages of its host use keeps its own article."""
    sentence = "This sentence belongs to the article of page {} and is long enough to count. "
    first = "<body><div class=story><p>{}</p></div><div class=more><p>More to read</p></div></body>"
    second = "<body><div class=story><p>Teaser</p></div><main><p>{}</p></main></body>"
    rows = [(i, "http://h.example/x", (second if i == 9 else first).format(sentence.format(i) * 5)) for i in range(10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for hosts in (100_000, 0):
        found = {r.page_id: r.text for r in main_text.extract_main_text(pages, broadcast_hosts=hosts).collect()}
        assert found == {i: (sentence.format(i) * 5).strip() for i in range(10)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 31, 32])
def test_packed_ids_unpack_in_any_range(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1000, dtype=np.uint64)
    packed = token_files.pack_ids(ids, width)
    for a, b in ((0, 1000), (130, 777), (64, 128), (5, 5)):
        assert (token_files.unpack_ids(packed, width, a, b) == ids[a:b]).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    file = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), file)
    library, start = Tokenizer.from_file(file), 0
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    for row, (doc_id, text) in zip(got, sorted(texts(docs).items()), strict=True):
        assert (row.doc_id, row.start, row.ids) == (doc_id, start, library.encode(text or "", add_special_tokens=False).ids + [1])
        start += row.n_tokens


def test_words_encode_like_the_library():
    import pyarrow as pa
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    # made-up strings of marks, capitals and letters that are easy to get wrong
    texts = ["", "\n", " a", "\u00dcn\u00efcode. ISS,, \u0130stanbul \u00df. \u1e9e x.,y ...", "a\u0301b <|endoftext|> don't 12,5",
             "tab\tnbsp\u00a0x \u00d7 \u00f7a", "z" * 3000, "a\r\nb\x0bc\x00d e\u200bf", "Same same SAME, same."]
    words = token_files.WordIds(library)
    assert words.plain and not list(words.encode(pa.array([], pa.large_string())))
    assert ([ids.tolist() for ids in words.encode(pa.array(texts, pa.large_string()))]
            == [library.encode(t, add_special_tokens=False).ids for t in texts])


def test_pieces_equal_the_library(docs):
    import sentencepiece
    file = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    known = texts(docs)
    for row in piece_bpe.encode_pieces(docs, file).collect():
        ids = library.encode(known[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_pieces_of_odd_strings():
    import sentencepiece
    file, rng = tokenizer("piece_bpe_32k.model"), random.Random(2)
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=file), piece_bpe.PieceTable(file).prepare()
    odd = ["".join(rng.choice("abet h  \n▁éñ中𝒳01.,-\x00") for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    for text in odd + [" " * n + "x" for n in range(40)]:
        assert [int(i) for u in encoder.encode(text) for i in u[1].split(",")] == library.encode(text)


def test_scores(docs):
    held = F.col("doc_id") % 3 == 0
    rows = {r.doc_id: r for r in partial_matching.score_texts(docs, held).collect()}
    counts: dict = {}
    for i, text in texts(docs).items():
        for word in partial_matching.tokens((text or "").encode()) if i % 3 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in texts(docs).items():
        seen = [counts.get(w, 0) for w in partial_matching.tokens((text or "").encode())]
        assert rows[i].n_tokens == len(seen) and rows[i].n_known == sum(n > 0 for n in seen)
        assert rows[i].base_score == pytest.approx(sum(np.log10((n + 1) / (total + len(counts) + 1)) for n in seen))
        assert np.isfinite(rows[i].score) and rows[i].score <= 0
    assert rows[102].score > rows[102].base_score  # a copy of texts that were learned


def test_rare_contexts_count_in_large_corpora(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    learned = [[word() for _ in range(1000)] for _ in range(150)]
    rows = [(i, " ".join(words)) for i, words in enumerate(learned)]
    rows += [(1000, " ".join(rng.choice(words) for words in learned)), (1001, " ".join(word() for _ in learned))]
    found = {r.doc_id: r.score for r in partial_matching.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000).collect()}
    assert found[1000] > found[1001] + 320  # 150 words seen once against 150 never seen; without rare contexts 291


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, f"item {i} we go up to an old inn by the sea at dusk") for i in range(50)]
    rows += [(100, "we go up to an old inn by the sea"), (101, "sea old the go by we inn to up an")]
    found = {r.doc_id: r.score for r in partial_matching.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert found[100] > found[101] + 5


def test_grams_travel_packed():
    text = "The cat sat on the mat, and a cat with a hat sat by Zo\u00eb. ".encode() * 3
    gram, n = np.unique(partial_matching.grams([partial_matching.tokens(text)])[0], return_counts=True)
    pieces = list(partial_matching.dealt(gram, n))
    back = {g: c for _, grams, counts in pieces
            for g, c in zip(partial_matching.unpack_grams(grams).tolist(), partial_matching.unpack(counts).tolist())}
    assert back == dict(zip(gram.tolist(), n.tolist()))
    ends = [{g >> 8 & 0xFFFF for g in partial_matching.unpack_grams(grams).tolist()} for _, grams, _ in pieces]
    assert sum(map(len, ends)) == len(set().union(*ends))


def test_what_may_follow_a_context_adds_up_to_one():
    texts = [partial_matching.tokens(t) for t in (b"the cat sat on the mat", b"a cat and a hat", b"")]
    gram = partial_matching.grams(texts)[0]
    nodes = [np.unique(partial_matching.cut(gram, k), return_counts=True) for k in range(partial_matching.ORDER + 1)]
    model = partial_matching.Contexts(nodes, [0.3, 0.4, 0.5, 0.6, 0.7, 0.8])
    for before in (b"e cat", b"zzcat", b"zzzzt", b"zzzzz", b"\n\n\n\n\n", b" the "):
        every = (int.from_bytes(before, "big") << 8) + np.arange(256)
        assert (10 ** model.score(every)).sum() == pytest.approx(1)


def test_mix_meets_its_targets(docs):
    rows = source_mix.mixed_documents(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts(docs).items()}
    sums: dict = {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        sums[r.target, r.source_size] = sums.get((r.target, r.source_size), 0) + r.taken
    assert sum(r["size"] for r in rows) == pytest.approx(sum(r.taken for r in rows), abs=10)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.mixed_documents(docs).collect()))


def components(prints, distance):
    label = np.arange(len(prints))
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= distance
    while (new := np.where(close, label[None], len(prints)).min(axis=1)).tolist() != label.tolist():
        label = new
    return label


@pytest.mark.parametrize("limit", [16, 4096])
def test_close_fingerprints_link(spark, limit):
    rng, start = random.Random(3), random.Random(4).getrandbits(64)
    prints = {start}
    while len(prints) < 250:
        flips = 0
        for _ in range(rng.randint(0, 6)):
            flips |= 1 << rng.randrange(64)
        prints.add(start ^ flips)
    prints = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(i, int(x)) for i, x in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.close_links(table, 3, limit)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == components(prints, 3).tolist()


def test_near_duplicates(docs):
    rows = sorted(simhash.near_duplicates(docs).collect(), key=lambda r: r.doc_id)
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in components(prints, 3)]
    assert {r.fingerprint for r in rows if r.doc_id in (200, 201, 202)} == {"0" * 16}


def test_language(spark):
    said = {"de": "der hund und die katze schlafen nicht auf dem stuhl", "en": "the dog and the cat do not sleep on the chair"}
    rows = [(i, " ".join(random.Random(i).sample(said[lang].split(), 8)), lang) for i in range(80) for lang in [("de", "en")[i % 2]]]
    docs = spark.createDataFrame(rows + [(90, None, "de"), (91, "12 !", None), (92, "漢字漢字漢字", None)], "doc_id long, text string, lang string")
    models = language.train(docs, F.col("doc_id") < 60)
    found = {r.doc_id: r for r in language.identify(docs, models).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[60:])
    assert [found[i].lang_pred for i in (90, 91)] == ["und", "und"] and all(found[i].rejected for i in (90, 91, 92))


def test_shared_lines(docs):
    found = {r.doc_id: r for r in line_sites.remove_shared_lines(docs).collect()}
    sites, first = {}, {}
    plain = lambda line: re.sub(r"[\x20\x09-\x0D]+", " ", line.lower()).strip(" ")
    sources = {r.doc_id: r.source for r in docs.collect()}
    for i, text in sorted(texts(docs).items()):
        for key in map(plain, (text or "").split("\n")):
            sites.setdefault(key, set()).add(sources[i])
            first.setdefault(key, i)
    gone = lambda line, i: plain(line).count(" ") >= 2 and len(sites[plain(line)]) > 5 and first[plain(line)] != i
    for i, text in texts(docs).items():
        assert found[i].text == (None if text is None else "\n".join(x for x in text.split("\n") if not gone(x, i)))
    assert any(r.lines_removed for r in found.values()) and found[200].value == "other"


def test_long_lines_go_from_two_sites_on(spark):
    long, short = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("a", 50), ("b", 49)))
    alone = " ".join(f"c{i}" for i in range(60))
    rows = [(1, f"first\n{long}\n{short}", "s1"), (2, f"{long.upper()}\n{short}\nsecond", "s2"), (3, alone, "s3"), (4, alone, "s3")]
    found = line_sites.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert texts(found) == {1: rows[0][1], 2: f"{short}\nsecond", 3: alone, 4: alone}


def test_quality_measures(docs):
    found = {r.doc_id: r for r in line_quality.judge(docs).collect()}
    for i, text in texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 500 else dict.fromkeys(windows, 2)
        covered = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (row.base_failed and row.kept)


def test_documents_depleted_of_template_lines(spark):
    """Documents of mostly template lines go, but not the first to hold them nor those on other hosts."""
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    template = "\n".join(own(f"t{j}", 10) for j in range(4))
    small = [(i, f"{template}\n{own(i, 20 if i != 5 else 60)}", "small") for i in range(6)]
    large = [(100 + i, template + "\n" + own(i, 20) if i < 8 else own(i, 60), "large") for i in range(100)]  # 8 of 100
    few = [(300 + i, f"{template}\n{own(i, 20)}", None) for i in range(3)]
    found = line_quality.judge(spark.createDataFrame(small + large + few, "doc_id long, text string, source string"))
    assert {r.doc_id: r.template_words for r in found.filter("not kept").collect()} == dict.fromkeys(range(1, 5), 40)
    assert not found.filter("base_failed").count()


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16)).astype(np.float32)
    vectors[100:140] = vectors[50]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (550, [0.0] * 16), (600, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for q in range(0, 400, 50):
        scores = np.round(unit @ unit[q], 9)
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    assert {r.query_id for r in found} == set(range(0, 400, 50))


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    models = language.train(none, F.lit(True))
    assert not models.languages
    for result in (simhash.near_duplicates(none), source_mix.mixed_documents(none), line_quality.judge(none),
                   line_sites.remove_shared_lines(none), partial_matching.score_texts(none, F.lit(False)),
                   piece_bpe.encode_pieces(none, tokenizer("piece_bpe_32k.model")), language.identify(none, models)):
        assert result.count() == 0
