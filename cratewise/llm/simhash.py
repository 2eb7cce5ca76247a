"""SimHash near-duplicates by pigeonhole blocks.

Two 64-bit fingerprints that differ in at most ``distance`` bits, cut into ``distance + SHARED``
blocks, agree in at least ``SHARED`` whole blocks. So each distinct fingerprint gets one key for
every choice of ``SHARED`` blocks, fingerprints that share a key meet in one group, and their
Hamming distance is verified there. No close pair is missed, and no other comparison is made.

Copies collapse into one fingerprint before the search. Within a group only the links of a
spanning forest leave the task, never all pairs, and a group beyond ``GROUP_ROWS`` fingerprints is
cut into chunks that are compared pair by pair in tasks of their own.

Null and empty texts have fingerprint zero and are linked like any other. Other columns are not
read. Each row is a document of its own, whatever its id; a null id is never the smallest of a group,
unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.components import connected_components
from cratewise.llm.storage import materialise

SHARED = 3
GROUP_ROWS = 4096
SEED = 42


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingles' XXH64 have it."""
    from xxhash import xxh64_intdigest

    tokens = (text or b"").lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        found = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; the fingerprint's 64 bits are a signed bigint."""
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_fingerprints, words=words), f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fingerprint bigint"))


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links ``(i, others)`` that join all rows within reach of each other, one link for each row
    that is reached."""
    rest = np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[i]) <= distance
            if near.any():
                yield i, rest[near]
                reached += rest[near].tolist()
                rest = rest[~near]


def _links(batches: Iterator[pa.RecordBatch], distance: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys. Rows of longer runs than ``limit`` leave as they are,
    with the number of their chunk."""
    columns = ("part", "key", "fingerprint", "node")
    held = {c: np.zeros(0, np.int64) for c in columns}
    passed = 0  # rows of the held run that have left already

    def out(a, b, part=None, key=None, chunk=None, fingerprint=None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        arrays = [a, b, *(none if x is None else x for x in (part, key, chunk, fingerprint))]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays],
                                          names=["a", "b", "part", "key", "chunk", "fingerprint"])

    def chunks(rows: dict, before: int) -> pa.RecordBatch:
        place = (before + np.arange(len(rows["node"]))) // limit
        return out(rows["node"], rows["node"], rows["part"], rows["key"], place, rows["fingerprint"])

    def linked(rows: dict) -> Iterator[pa.RecordBatch]:
        if not len(rows["node"]):
            return
        edge = np.flatnonzero((np.diff(rows["part"]) != 0) | (np.diff(rows["key"]) != 0)) + 1
        starts, stops = np.r_[0, edge], np.r_[edge, len(rows["node"])]
        prints, node = rows["fingerprint"].view(np.uint64), rows["node"]
        two = starts[stops - starts == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
        a, b = [node[two]], [node[two + 1]]
        for start, stop in zip(starts, stops):
            if stop - start > limit:
                yield chunks({c: v[start:stop] for c, v in rows.items()}, 0)
            elif stop - start > 2:
                for i, others in forest(prints[start:stop], distance):
                    a.append(np.full(len(others), node[start + i]))
                    b.append(node[start + others])
        yield out(np.concatenate(a), np.concatenate(b))

    for batch in batches:
        rows = {c: np.concatenate([held[c], batch.column(c).to_numpy()]) for c in columns}
        if not len(rows["node"]):
            continue
        last = int(np.flatnonzero((rows["part"] != rows["part"][-1]) | (rows["key"] != rows["key"][-1])).max(initial=-1)) + 1
        if last and passed:  # the run that began to leave ends here
            end = int(np.flatnonzero((rows["part"] != held_key[0]) | (rows["key"] != held_key[1])).min())
            yield chunks({c: v[:end] for c, v in rows.items()}, passed)
            rows, last, passed = {c: v[end:] for c, v in rows.items()}, last - end, 0
        yield from linked({c: v[:last] for c, v in rows.items()})
        held = {c: v[last:] for c, v in rows.items()}
        held_key = held["part"][0], held["key"][0]
        if passed or len(held["node"]) > limit:
            yield chunks(held, passed)
            passed += len(held["node"])
            held = {c: v[:0] for c, v in held.items()}
    if passed:
        yield chunks(held, passed)
    else:
        yield from linked(held)


def close_links(prints: DataFrame, distance: int, limit: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` between nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` holds each ``(node, fingerprint)`` once. The links join exactly the nodes that are
    within reach of each other over such pairs.
    """
    blocks = distance + SHARED
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), SHARED)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = (prints.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("part", "mask"))
             .select(F.col("part").cast("bigint").alias("part"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
                     "fingerprint", "node"))
    schema = "a bigint, b bigint, part bigint, key bigint, chunk bigint, fingerprint bigint"
    found = materialise(keyed.repartition("part", "key").sortWithinPartitions("part", "key")
                        .mapInArrow(partial(_links, distance=distance, limit=limit), schema), "close")
    links = found.filter("chunk is null").select("a", "b")
    large = found.filter("chunk is not null")
    sizes = large.groupBy("part", "key").agg(F.max("chunk").alias("chunks"))
    pairs = (large.join(sizes, ["part", "key"])
             .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "chunks")).alias("other"))
             .select(F.xxhash64("part", "key").alias("part"),
                     (F.least("chunk", "other") * (F.col("chunks") + 1) + F.greatest("chunk", "other")).alias("key"),
                     "fingerprint", F.col("a").alias("node")))
    return links.union(pairs.repartition("part", "key").sortWithinPartitions("part", "key")
                       .mapInArrow(partial(_links, distance=distance, limit=1 << 62), schema).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: near-duplicate groups of whole texts.

    Documents belong together if a chain of fingerprints, each within ``distance`` bits of the
    next, leads from one to the other; ``component_id`` is the smallest document id of the group.
    ``fingerprint`` is 16 lowercase hexadecimal digits.
    """
    prints = materialise(fingerprints(docs, words, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fingerprint"))
    groups = connected_components(close_links(distinct, distance))
    # copies all look up one row, so the small side is joined to the distinct fingerprints first
    labelled = distinct.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = (labelled.join(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "component")
                .select("fingerprint", "component_id"))
    return (prints.join(labelled, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
