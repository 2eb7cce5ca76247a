"""Hard negatives for contrastive training: rows of another label that score just below a positive.

A row's score is its integer inner product with the anchor, over components ``floor(256 * x)``. The
search runs twice over the same blocks: first for each anchor's best rows of its own label, then, with
the scores of those positives known, for the best rows of other labels within a band below each one.

Most rows are ruled out without their vectors. A vector is turned by a random rotation and kept as one
sign bit per dimension with its alignment, the length of the vector along the signs. What the signs
miss is turned and coded again, ``LEVELS`` times, and the length of the last remainder is stored. An
anchor is cut into bit planes, so that AND and popcount give its inner product with the codes. By the
Cauchy-Schwarz inequality the true score lies within the remainder's length times the anchor's length
of that estimate, always, so no row that belongs in the result is ever ruled out. Rows whose interval
can still matter get their integer score.

Every anchor block meets every index block; both have a bounded number of rows, so a label or a vector
that a third of the rows share costs no more than any other.

Rows without an id or a label, null or empty vectors and vectors with a null or non-finite component take no part.
Rows of one id count as one: the smallest by label, then vector. Vectors of different lengths are not
compared. Scores beyond 63 bits are cut to 2^63 - 1 or its negative. Of equal scores the smaller
id comes first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise

INDEX_ROWS = 8192
ANCHOR_ROWS = 512
LEVELS = 6
PLANES = 6
SCALE = 256
LIMIT = 2 ** 63 - 1
BLOCK = "size int, ids binary, labels binary, vectors binary, codes binary, alignments binary, remainders binary"
ANCHORS = "a_size int, a_ids binary, a_labels binary, a_vectors binary, a_positives binary"


def rotations(size: int) -> np.ndarray:
    """One random orthogonal matrix per level, the same in every task."""
    random = np.random.default_rng([11, size])
    return np.stack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(LEVELS)])


def pack(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    spare = -bits.shape[-1] % 64
    padded = np.concatenate([bits, np.zeros((*bits.shape[:-1], spare), bool)], axis=-1)
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes ``(level, row, word)``, alignments ``(level, row)`` and lengths of the remainders."""
    rest, codes, alignments = np.floor(vectors * SCALE), [], []
    for turn in rotations(vectors.shape[1]):
        rest = rest @ turn
        signs = rest > 0
        alignment = np.abs(rest).mean(axis=1)
        rest = rest - np.where(signs, 1.0, -1.0) * alignment[:, None]
        codes.append(pack(signs))
        alignments.append(alignment)
    return np.stack(codes), np.stack(alignments), np.sqrt((rest * rest).sum(axis=1))


class Anchor:
    """An anchor turned like the index and cut into bit planes, level by level."""

    def __init__(self, vector: np.ndarray):
        turned = np.floor(vector * SCALE)
        self.length = np.sqrt((turned * turned).sum())
        self.levels = []
        for turn in rotations_of(len(vector)):
            turned = turned @ turn
            low = turned.min()
            step = max((turned.max() - low) / (2 ** PLANES - 1), 1e-300)
            steps = np.rint((turned - low) / step).astype(np.int64)
            planes = pack((steps[None, :] >> np.arange(PLANES)[:, None]) & 1 == 1)
            missed = turned - (low + step * steps)
            self.levels.append((low, step, planes, turned.sum() - missed.sum(), np.sqrt((missed * missed).sum() * len(vector))))

    def bounds(self, codes: np.ndarray, alignments: np.ndarray, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval that each coded row's score lies in."""
        estimate = np.zeros(codes.shape[1])
        spread = (remainders + 1e-9 * alignments.sum(axis=0)) * self.length + 1e-6  # with room for rounding
        for (low, step, planes, total, missed), code, alignment in zip(self.levels, codes, alignments):
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            steps = np.zeros(len(code), np.int64)
            for p, plane in enumerate(planes):
                steps += np.bitwise_count(code & plane).sum(axis=1, dtype=np.int64) << p
            estimate += alignment * (2 * (low * ones + step * steps) - total)
            spread = spread + alignment * missed
        return estimate - spread, estimate + spread


_rotations: dict[int, np.ndarray] = {}


def rotations_of(size: int) -> np.ndarray:
    """The rotations of the size in use, kept between anchors."""
    if size not in _rotations:
        _rotations.clear()
        _rotations[size] = rotations(size)
    return _rotations[size]


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    a, b = np.floor(vectors * SCALE), np.floor(anchor * SCALE)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * len(b) < 2 ** 53:
        return (a @ b).astype(np.int64)  # every partial sum is a whole number that a double holds
    whole = [[math.floor(Fraction(x) * SCALE) for x in row] for row in [anchor.tolist(), *vectors.tolist()]]
    exact = (sum(x * y for x, y in zip(row, whole[0])) for row in whole[1:])
    return np.array([max(-LIMIT, min(LIMIT, s)) for s in exact], np.int64)


def _best(ids: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -found))[:k]


def _bar(low: np.ndarray, k: int) -> float:
    """The ``k``-th largest lower bound: rows that can't reach it are not among the best ``k``."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def _pack_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for size, rows in _by_size(batches, INDEX_ROWS):
        vectors = np.frombuffer(b"".join(r[2] for r in rows), np.float64).reshape(-1, size)
        codes, alignments, remainders = encode(vectors)
        yield _record(BLOCK, size, np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64), vectors,
                      codes, alignments, remainders)


def _pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor blocks; positives are rows ``(place of the anchor, id, score)``."""
    for size, rows in _by_size(batches, ANCHOR_ROWS):
        positives = [(place, p["positive_id"], p["positive_score"]) for place, r in enumerate(rows) for p in r[3] or ()]
        yield _record(ANCHORS, size, np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64),
                      np.frombuffer(b"".join(r[2] for r in rows), np.float64), np.array(positives, np.int64))


def _by_size(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, list[tuple]]]:
    """Rows ``(vec_id, label, vector as bytes, positives)`` in lists of vectors of one length."""
    held: dict[int, list[tuple]] = {}
    for batch in batches:
        positives = batch.column("positives").to_pylist() if "positives" in batch.schema.names else [None] * len(batch)
        for vec_id, label, vector, found in zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(),
                                                batch.column("vector"), positives):
            rows = held.setdefault(len(vector), [])
            rows.append((vec_id, label, np.asarray(vector.values, np.float64).tobytes(), found))
            if len(rows) == most:
                yield len(vector), held.pop(len(vector))
    yield from held.items()


def _record(schema: str, size: int, *arrays: np.ndarray) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                                      names=names)


def _pairs(batches: Iterator[pa.RecordBatch], search: Callable) -> Iterator[pa.RecordBatch]:
    """Run ``search`` on every pair of an index block and an anchor block."""
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            if size != row["a_size"]:
                continue
            ids, labels, a_ids, a_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
            vectors, anchors = (np.frombuffer(row[c], np.float64).reshape(-1, size) for c in ("vectors", "a_vectors"))
            codes = np.frombuffer(row["codes"], np.uint64).reshape(LEVELS, len(ids), -1)
            alignments = np.frombuffer(row["alignments"], np.float64).reshape(LEVELS, -1)
            remainders = np.frombuffer(row["remainders"], np.float64)
            positives = np.frombuffer(row["a_positives"], np.int64).reshape(-1, 3)
            out = []
            for place, (anchor_id, label, anchor) in enumerate(zip(a_ids, a_labels, anchors)):
                out += search(place, anchor_id, label, anchor, positives, ids, labels, vectors, codes, alignments, remainders)
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _positives(place, anchor_id, label, anchor, positives, ids, labels, vectors, codes, alignments, remainders, k: int) -> list[tuple]:
    own = np.flatnonzero((labels == label) & (ids != anchor_id))
    low, high = Anchor(anchor).bounds(codes[:, own], alignments[:, own], remainders[own])
    near = own[~(high < _bar(low, k))]
    found = scores(vectors[near], anchor)
    return [(anchor_id, ids[near[i]], found[i], None, None) for i in _best(ids[near], found, k)]


def _negatives(place, anchor_id, label, anchor, positives, ids, labels, vectors, codes, alignments, remainders, k: int,
               band: tuple[int, int]) -> list[tuple]:
    wanted = positives[positives[:, 0] == place]
    other = np.flatnonzero(labels != label)
    if not len(wanted) or not len(other):
        return []
    low, high = Anchor(anchor).bounds(codes[:, other], alignments[:, other], remainders[other])
    out = []
    for _, positive_id, score in wanted.tolist():
        least, most = -(-band[0] * score // 100), band[1] * score // 100
        if least > most:
            continue
        sure = low[(low >= least) & (high <= most)]  # certainly within the band
        near = other[~((high < max(least, _bar(sure, k))) | (low > most))]
        found = scores(vectors[near], anchor)
        inside = (found >= least) & (found <= most)
        near, found = near[inside], found[inside]
        out += [(anchor_id, positive_id, score, ids[near[i]], found[i]) for i in _best(ids[near], found, k)]
    return out


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` is an SQL condition on ``vec_id``. Each anchor has up to ``positives`` positives, each
    of them up to ``negatives`` rows of another label that score within ``band`` percent of it.
    """
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .filter("vec_id is not null and label is not null and size(vector) > 0 and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    rows = materialise(rows, "vectors")
    blocks = rows.count() // INDEX_ROWS + 1
    index = materialise(rows.repartition(blocks, "vec_id").mapInArrow(_pack_index, BLOCK), "index")
    result = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"

    def search(anchors: DataFrame, how: Callable) -> DataFrame:
        packed = anchors.repartition(blocks // 16 + 1, "vec_id").mapInArrow(_pack_anchors, ANCHORS)
        return index.crossJoin(materialise(packed, "anchors")).mapInArrow(partial(_pairs, search=how), result)

    anchors = rows.filter(is_anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (search(anchors, partial(_positives, k=positives)).withColumn("rank", F.row_number().over(order))
             .filter(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(anchors.join(found, "vec_id"), partial(_negatives, k=negatives, band=band))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))
