"""Phrases whose words belong together, mined from the places where frequent words follow each other.

The texts become an occurrence relation: word after word, sorted by piece (the text between two marks
of punctuation) and position. The relation is written in chunks of a bounded size, as arrays with one
empty place between pieces. Words found often enough get a number over all chunks; the others end a
phrase like a mark does, as a phrase can only be frequent if all its words are.

Each place then gives one window: its word and up to three that follow. A chunk sorts and counts its
windows and sends them on as packed columns, dealt by their first two words. All phrases that begin
with the same two words so meet in one group, which counts the phrases of every length at once. Pairs of
very common words are dealt by their third word too, and their counts are summed afterwards.

Phrases stay lists of word numbers until the best are known; only those are spelled out.

Texts are lower-cased in ASCII only. Null texts have no words; a null language counts as ``und``.
Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise
from cratewise.operators.keys import with_dense_key

LONGEST = 4
LEAST_COUNT = 30
COVERED = 80  # percent of its occurrences that a longer phrase may hold before a phrase goes
SCALE = 2_000_000
CHUNK_BYTES = 1 << 21
BROADCAST_WORDS = 1_000_000  # more frequent words than these are joined by shuffling
GROUP_WINDOWS = 1 << 20
COMMON = 256  # pairs of words among the most frequent are too many for one group
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
WINDOWS = ["part", "first", "second", "third", "fourth", "times"]


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers byte plane by byte plane, as many planes as the largest needs."""
    planes = values.astype(np.int64).view(np.uint8).reshape(-1, 8).T[:(int(values.max(initial=0)).bit_length() + 7) // 8]
    return len(values).to_bytes(8, "little") + planes.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    length = int.from_bytes(packed[:8], "little")
    values = np.zeros((length, 8), np.uint8)
    if length:
        planes = np.frombuffer(packed, np.uint8, offset=8).reshape(-1, length)
        values[:, :len(planes)] = planes.T
    return values.view(np.int64).ravel()


def sections(text: bytes) -> Iterator[bytes]:
    """A text cut at marks into sections of a chunk's size; a longer piece stays whole."""
    start = 0
    while len(text) - start > CHUNK_BYTES and (end := text.find(b"\n", start + CHUNK_BYTES)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


def occurrences(text: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number (from 1) of the word at each place, 0 between pieces; the words and their counts."""
    raw = np.frombuffer(text, np.uint8)
    within = (raw != 32) & (raw != 10)
    starts = np.flatnonzero(np.diff(within.astype(np.int8), prepend=0) == 1)
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)
    offsets = np.append(np.cumsum(within)[starts] - 1, within.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[within])])
    encoded = words.dictionary_encode()
    numbers = encoded.indices.to_numpy()
    piece = np.cumsum(raw == 10)[starts]
    places = np.arange(len(starts)) + np.append(0, np.cumsum(np.diff(piece) != 0))
    relation = np.zeros(places[-1] + 1, np.int64)
    relation[places] = numbers + 1
    return relation, encoded.dictionary, np.bincount(numbers)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    made = 0

    def chunk(lang: str) -> pa.RecordBatch:
        nonlocal made
        made += 1
        sizes.pop(lang)
        relation, words, counts = occurrences(b"\n".join(held.pop(lang)))
        one = pa.array([0, len(words)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() << 32 | made], pa.int64()), pa.array([lang]), pa.array([pack(relation)], pa.binary()),
             pa.ListArray.from_arrays(one, words), pa.ListArray.from_arrays(one, pa.array(counts, pa.int64()))],
            names=["chunk", "lang", "phrases", "names", "counts"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for section in sections(text.as_py().lower().translate(MARKS)):
                held.setdefault(lang, []).append(section)
                sizes[lang] = sizes.get(lang, 0) + len(section) + 1
                if sizes[lang] >= CHUNK_BYTES:
                    yield chunk(lang)
    for lang in list(held):
        yield chunk(lang)


def _numbered(frequent: pa.Table, relation: np.ndarray) -> np.ndarray:
    """The relation with the frequent words' keys in place of the chunk's own numbers, 0 for the others."""
    keys = np.zeros(int(relation.max(initial=0)) + 1, np.int64)
    keys[frequent["place"].to_numpy() + 1] = frequent["key"].to_numpy()
    return keys[relation]


def _changes(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def windows(words: np.ndarray, parts: int, common: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The distinct windows of two to four words in each part, as columns of words and how often each occurs."""
    padded = np.append(words, np.zeros(LONGEST - 1, np.int64))
    at = np.flatnonzero((words != 0) & (padded[1:len(words) + 1] != 0))
    first, second, third = padded[at], padded[at + 1], padded[at + 2]
    fourth = np.where(third != 0, padded[at + 3], 0)
    dealt = (first * 0x9E3779B1 + second * 0x85EBCA77) ^ np.where((first <= common) & (second <= common), third * 0xC2B2AE3D, 0)
    part = (dealt ^ dealt >> 15) % parts
    heads, tails = first << 32 | second, third << 32 | fourth
    order = np.lexsort((tails, heads, part))
    part, heads, tails = part[order], heads[order], tails[order]
    starts = _changes(part, heads, tails)
    times = np.diff(np.append(starts, len(order)))
    part, heads, tails = part[starts], heads[starts], tails[starts]
    bounds = _changes(part)
    for start, end in zip(bounds, [*bounds[1:], len(part)]):
        some = slice(start, end)
        yield int(part[start]), [heads[some] >> 32, heads[some] & 0xFFFFFFFF, tails[some] >> 32, tails[some] & 0xFFFFFFFF, times[some]]


def _deal(frequent: pa.Table, relation: pa.Table, parts: int, common: int) -> pa.Table:
    rows = [(part, pack(np.diff(first, prepend=0)), *map(pack, others)) for packed in relation["phrases"].to_pylist()
            for part, (first, *others) in windows(_numbered(frequent, unpack(packed)), parts, common)]
    columns = zip(*rows) if rows else [[]] * len(WINDOWS)
    return pa.table([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)], names=WINDOWS)


def _count(dealt: pa.Table, least: int, common: int) -> pa.Table:
    """Phrases of a part with at least ``least`` occurrences, and all pairs of common words."""
    first = np.concatenate([np.cumsum(unpack(v)) for v in dealt["first"].to_pylist()])
    second, third, fourth, times = (np.concatenate([unpack(v) for v in dealt[c].to_pylist()]) for c in WINDOWS[2:])
    heads, tails = first << 32 | second, third << 32 | fourth
    order = np.lexsort((tails, heads))
    words = np.stack([c[order] for c in (first, second, third, fourth)], axis=1)
    sums = np.append(0, np.cumsum(times[order]))
    out = []
    for length in range(2, LONGEST + 1):
        starts = _changes(*words[:, :length].T)
        a = np.diff(sums[np.append(starts, len(words))])
        phrases = words[starts, :length]
        kept = (phrases[:, -1] != 0) & ((a >= least) | ((length == 2) & (phrases <= common).all(axis=1)))
        offsets = np.arange(kept.sum() + 1, dtype=np.int32) * length
        out.append(pa.table([pa.ListArray.from_arrays(offsets, pa.array(phrases[kept].ravel(), pa.int32())), pa.array(a[kept], pa.int64())],
                            names=["phrase", "a"]))
    return pa.concat_tables(out)


def _small(frequent: DataFrame) -> DataFrame:
    """Frequent words, marked for a broadcast join if their number allows it."""
    return F.broadcast(frequent) if frequent.count() <= BROADCAST_WORDS else frequent


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text",
                     lang: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of two to four words and single words found at least ``least`` times, and each language's size.

    Returns ``(phrase, a)`` with phrases as lists of word keys, ``(lang, word, a, key)`` and ``(lang, n)``.
    A key belongs to a word of one language.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    chunks = materialise(rows.filter("text is not null").mapInArrow(
        _chunks, "chunk bigint, lang string, phrases binary, names array<string>, counts array<bigint>"), "occurrences")
    found = (chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("names", "counts")).alias("place", "found"))
             .select("chunk", "lang", "place", F.col("found.names").alias("word"), F.col("found.counts").alias("count")))
    often = found.groupBy("lang", "word").agg(F.sum("count").alias("a")).filter(F.col("a") >= least)
    words = materialise(with_dense_key(often, "key", [F.desc("a"), "lang", "word"]), "words")
    parts = 1 + (words.agg(F.sum("a")).first()[0] or 0) // GROUP_WINDOWS
    common = COMMON
    kept = found.join(_small(words.drop("a")), ["lang", "word"]).select(F.col("chunk").alias("within"), "place", "key")
    dealt = (kept.groupBy("within").cogroup(chunks.select("chunk", "phrases").groupBy("chunk"))
             .applyInArrow(lambda frequent, relation: _deal(frequent, relation, parts, common),
                           ", ".join(f"{c} {'binary' if i else 'bigint'}" for i, c in enumerate(WINDOWS))))
    counted = dealt.groupBy("part").applyInArrow(lambda some: _count(some, least, common), "phrase array<int>, a bigint")
    phrases = materialise(counted.groupBy("phrase").agg(F.sum("a").alias("a")).filter(F.col("a") >= least), "phrases")
    return phrases, words, found.groupBy("lang").agg(F.sum("count").alias("n"))


def collocations(docs: DataFrame, best: int = 2000, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's best phrases of two to four words.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of the
    language. The score is ``2000000 * a / (l + r)``, rounded down. A phrase goes if a longer one that
    holds it has at least ``COVERED`` percent of its occurrences.
    """
    phrases, words, totals = frequent_phrases(docs, least, text, lang)
    length = F.size("phrase")
    counts = (phrases.unionByName(words.select(F.array(F.col("key").cast("int")).alias("phrase"), "a"))
              .select(F.col("phrase").alias("part"), F.col("a").alias("f")))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    for name, part in (("l", F.slice("phrase", F.lit(1), F.col("cut"))), ("r", F.slice("phrase", F.col("cut") + 1, length))):
        cuts = cuts.withColumn("part", part).join(counts, "part").withColumnRenamed("f", name).drop("part")
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCALE}) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    held = (phrases.filter(length > 2).select("phrase", "a", F.explode(F.sequence(F.lit(2), length - 1)).alias("size"))
            .select("phrase", "a", "size", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)).alias("start"))
            .groupBy(F.slice("phrase", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("most")))
    kept = (scored.join(held, "phrase", "left").filter(F.coalesce(100 * F.col("most") < COVERED * F.col("a"), F.lit(True)))
            .select("phrase", "a", "weakest.*", F.col("phrase")[0].alias("key")).join(words.select("key", "lang"), "key"))
    order = [F.desc("score"), F.desc("a")]
    # phrases with equal figures are told apart by their spelling, so all of them are spelled out
    leading = (kept.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
               .select("lang", "phrase", "a", "l", "r", "score", F.posexplode("phrase").alias("place", "key")))
    spelled = (leading.join(words.select("key", "word"), "key").groupBy("lang", "phrase", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    return (spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
            .filter(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
