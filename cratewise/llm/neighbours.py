"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Each vector is turned by random rotations and keeps one sign bit per dimension, with the scalar that
corrects the estimate for what the signs lost. The inner product of a query with the signs, divided
by that scalar, estimates the cosine; its error has a known bound that holds with a chosen
confidence. Only vectors whose upper bound reaches the best lower bounds found are compared exactly.

The index and the queries are cut into blocks, and every query block meets every index block in a
task of bounded size. Equal vectors are indexed once with the smallest ids that have them, so one
very common vector costs no more than any other.

Null vectors, vectors of zeros and vectors with a null or non-finite component take no part. Vectors
of different lengths are not compared. Of equal scores the smaller id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_ROWS = 8192
QUERY_ROWS = 512
ROTATIONS = 4
NO_ID = np.iinfo(np.int64).min  # fills lists of ids up to equal lengths
CONFIDENCE = 3.0  # standard errors that the bounds allow for
BLOCK = "size int, ids binary, vectors binary, codes binary, factors binary"


def rotations(size: int, seed: int = 7) -> np.ndarray:
    """Random orthogonal matrices side by side, the same in every task."""
    random = np.random.default_rng([seed, size])
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(ROTATIONS)],
                          axis=1).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _distinct(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """The ``keep`` smallest ids of each different vector in a partition."""
    found: dict[bytes, list[int]] = {}

    def out() -> pa.RecordBatch:
        rows = [(v, i) for v, ids in found.items() for i in ids]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.int64())], names=["vector", "vec_id"])

    for batch in batches:
        for i, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
            key = (np.asarray(vector.values, np.float64) + 0.0).tobytes()  # -0.0 counts as 0.0
            ids = found.setdefault(key, [])
            ids.append(i)
            if len(ids) > keep:
                ids.remove(max(ids))
        if len(found) > 16 * INDEX_ROWS:
            yield out()
            found.clear()
    yield out()


def _blocks(batches: Iterator[pa.RecordBatch], rows: int, index: bool) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``(vector, ids)`` into blocks of vectors of one length."""
    held: dict[int, list[tuple[bytes, list[int]]]] = {}

    def block(size: int) -> pa.RecordBatch:
        part = held.pop(size)
        vectors = np.frombuffer(b"".join(v for v, _ in part), np.float64).reshape(-1, size)
        most = max(len(ids) for _, ids in part)
        ids = np.array([sorted(ids) + [NO_ID] * (most - len(ids)) for _, ids in part], np.int64)
        codes = factors = b""
        if index:
            turned = unit(vectors).astype(np.float32) @ rotations(size)
            codes = np.packbits(turned > 0, axis=1).tobytes()
            factors = (np.abs(turned).reshape(len(part), ROTATIONS, size).sum(axis=2) / np.sqrt(size)).astype(np.float32).tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([size], pa.int32()), *(pa.array([x], pa.binary()) for x in (ids.tobytes(), vectors.tobytes(), codes, factors))],
            names=["size", "ids", "vectors", "codes", "factors"])

    for batch in batches:
        for vector, ids in zip(batch.column("vector").to_pylist(), batch.column("ids").to_pylist()):
            size = len(vector) // 8
            held.setdefault(size, []).append((vector, ids))
            if len(held[size]) == rows:
                yield block(size)
    for size in list(held):
        yield block(size)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            size = row["size"]
            if size != row["q_size"]:
                continue
            vectors, queries = (unit(np.frombuffer(row[c], np.float64).reshape(-1, size)) for c in ("vectors", "q_vectors"))
            ids = np.frombuffer(row["ids"], np.int64).reshape(len(vectors), -1)
            query_ids = np.frombuffer(row["q_ids"], np.int64)
            bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8).reshape(len(vectors), -1), axis=1,
                                 count=ROTATIONS * size)
            signs = (bits.astype(np.float32) * 2 - 1).reshape(len(vectors), ROTATIONS, size)
            factors = np.frombuffer(row["factors"], np.float32).reshape(-1, ROTATIONS)
            signs /= (factors * np.float32(ROTATIONS * np.sqrt(size)))[:, :, None]
            turned = queries.astype(np.float32) @ rotations(size)
            estimates = turned @ signs.reshape(len(vectors), -1).T
            spread = ((1 - np.minimum(factors, 1) ** 2) / factors ** 2).sum(axis=1) / max(size - 1, 1)
            error = CONFIDENCE * np.sqrt(spread) / ROTATIONS + 1e-5
            # one more than k, as the query itself may be among them
            low = estimates - error
            bar = np.partition(low, -min(k + 1, len(vectors)), axis=1)[:, -min(k + 1, len(vectors))]
            out = []
            for q, (query_id, query) in enumerate(zip(query_ids, queries)):
                near = np.flatnonzero(estimates[q] + error >= bar[q])
                scores = (vectors[near] * query).sum(axis=1)
                all_ids = ids[near]
                flat_ids, flat_scores = all_ids.ravel(), np.repeat(scores, all_ids.shape[1])
                real = (flat_ids != NO_ID) & (flat_ids != query_id)
                flat_ids, flat_scores = flat_ids[real], flat_scores[real]
                best = np.lexsort((flat_ids, -flat_scores))[:k]
                out += zip([query_id] * len(best), flat_ids[best], flat_scores[best])
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()),
                 pa.array([r[2] for r in out], pa.float64())], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: str, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest cosine to each query.

    ``is_query`` is an SQL condition on ``vec_id``; queries are rows of the same table and never
    find themselves. Ids are any 64-bit integers but the smallest one; rows without an id take no part.
    Rows that repeat an id with another vector are vectors of their own.
    """
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter("vec_id is not null and exists(vector, x -> x != 0) and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    classes = (rows.mapInArrow(partial(_distinct, keep=k + 1), "vector binary, vec_id bigint")
               .groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids")))
    index = classes.mapInArrow(partial(_blocks, rows=INDEX_ROWS, index=True), BLOCK)
    queries = (rows.filter(is_query).mapInArrow(partial(_distinct, keep=1 << 62), "vector binary, vec_id bigint")
               .select("vector", F.array("vec_id").alias("ids"))
               .mapInArrow(partial(_blocks, rows=QUERY_ROWS, index=False), BLOCK))
    blocks = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("size", "ids", "vectors")))
    found = index.crossJoin(blocks).mapInArrow(partial(_search, k=k), "query_id bigint, vec_id bigint, score double")
    # at most k rows of each index block for a query
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
