"""Language-model scores by prediction by partial matching (PPM) over the bytes of running text.

A text counts as its words (runs of anything but ASCII white space, A-Z in lower case) with a space
after each, and one end. Every byte is predicted from the ``ORDER`` bytes before it, across words. A
byte that never followed them escapes to the next shorter context, which leaves out the bytes that the
longer one already ruled out (symbol exclusion). Escapes are estimated from how many continuations
each context length has seen only once or twice.

All contexts of the training part are kept. Texts are taken in chunks of about ``CHUNK_BYTES``. A chunk
sends its distinct contexts, packed and dealt by their last two bytes, to the groups that add up the
counts of all chunks, and gets their values back; its words' counts come by a join. No task holds the
whole model.

The word counts also give a plain word model with add-one smoothing as a yardstick.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.collocations import pack, unpack
from cratewise.llm.storage import materialise

ORDER = 5  # with the byte that follows, a context fits into a 64-bit number
CHUNK_BYTES = 32_000_000
PARTS = 512
HELD_GRAMS = 1 << 22  # added up before more are unpacked
TEXTS = 1000
END = b"\n"
LOG10 = np.log(10.0)


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts as the lowest byte of a number, below the ``ORDER`` bytes before it, and
    where each text starts. Ends stand before the first word."""
    spelled = [END * ORDER + b" ".join(words) for words in texts]
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    codes = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64)
    out = codes.copy()
    for back in range(1, ORDER + 1):
        out[back:] |= codes[:-back] << (8 * back)
    starts = np.cumsum(lengths) - lengths
    scored = np.ones(len(codes), bool)
    scored[starts[:, None] + np.arange(ORDER)] = False
    return out[scored], starts - ORDER * np.arange(len(starts))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a whole batch would take much memory."""
    return (b.slice(start, TEXTS) for b in batches for start in range(0, b.num_rows, TEXTS))


def pack_texts(batch: pa.RecordBatch) -> bytes:
    """Rows compressed together, as texts take most of the space that a chunk needs."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(group, np.concatenate(times), len(distinct)).astype(np.int64)


def pack_grams(gram: np.ndarray) -> bytes:
    """Grams with their last bytes first: sorted like this, neighbours share most bytes."""
    return pack((gram.byteswap().view(np.uint64) >> np.uint64(16)).view(np.int64))


def unpack_grams(packed: bytes) -> np.ndarray:
    return (unpack(packed) << 16).byteswap()


def dealt(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Grams and their counts, packed in one piece for each part; a part has all that share the last two bytes of their contexts."""
    part = (((gram >> 8) & 0xFFFF) * 0x9E3779B1 >> 16) % PARTS
    order = np.lexsort((gram.byteswap().view(np.uint64), part))
    part, gram, n = part[order], gram[order], n[order]
    bounds = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(bounds, [*bounds[1:], len(part)]):
        yield int(part[start]), pack_grams(gram[start:end]), pack(n[start:end])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts, packed, with the number of their chunk, and after them the chunk's distinct grams, packed by
    part, and words, each with its count in training texts."""
    from pyspark import TaskContext

    chunk, size, keys, times, words = TaskContext.get().partitionId() << 33, 0, [], [], Counter()
    kinds: dict[str, pa.DataType] = {}

    def out(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(size, chunk)),
                                           *(columns.get(c, pa.nulls(size, kind)) for c, kind in kinds.items())],
                                          names=["chunk", *kinds])

    def counted() -> Iterator[pa.RecordBatch]:
        parts, packed, counts = zip(*dealt(*_summed(keys, times)))
        yield out(len(parts), part=pa.array(parts, pa.int64()), grams=pa.array(packed, pa.binary()), counts=pa.array(counts, pa.binary()))
        yield out(len(words), word=pa.array(words.keys(), pa.binary()), n=pa.array(words.values(), pa.int64()))

    for batch in _slices(batches):
        kinds = {"texts": pa.binary(), "part": pa.int64(), "grams": pa.binary(), "counts": pa.binary(), "word": pa.binary(), "n": pa.int64()}
        raw = batch.column("text").cast(pa.binary()).fill_null(b"")
        held = batch.column("held_out")
        rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), held, raw], names=["doc_id", "held_out", "text"])
        yield out(1, texts=pa.array([pack_texts(rows)], pa.binary()))
        texts = [tokens(t) for t in raw.to_pylist()]
        for learned in (True, False):
            some = [t for t, h in zip(texts, held.to_pylist()) if (h is False) == learned]
            if some:
                gram, n = np.unique(grams(some)[0], return_counts=True)
                keys.append(gram)
                times.append(n * learned)
                if learned:
                    for text in some:
                        words.update(text)
                else:
                    words.update(dict.fromkeys(set().union(*some), 0))
        size += raw.nbytes
        if size >= CHUNK_BYTES:
            yield from counted()
            chunk, size, keys, times, words = chunk + 1, 0, [], [], Counter()
    if keys:
        yield from counted()


def cut(gram: np.ndarray, k: int) -> np.ndarray:
    """Grams with only the last ``k`` bytes of their context."""
    return gram & ((1 << 8 * (k + 1)) - 1)


class Contexts:
    """Counts of what followed each context, as sorted arrays for each context length.

    ``nodes[k]`` holds the grams with contexts of ``k`` bytes and their counts; ``less[k]`` is what each
    of these counts gives to the unseen.
    """

    def __init__(self, nodes: list[tuple[np.ndarray, np.ndarray]], less: list[float]):
        self.nodes, self.less, self.contexts = nodes, less, []
        for k, (node, n) in enumerate(nodes):
            context, first, group = np.unique(node >> 8, return_index=True, return_inverse=True)
            total, kinds = np.bincount(group, n, len(context)), np.bincount(group, minlength=len(context)).astype(float)
            left, left_kinds = np.zeros(len(context)), np.zeros(len(context))
            if k and len(context):
                # what the next shorter context has left once the bytes known here are ruled out
                short, counts = nodes[k - 1]
                used = np.bincount(group, counts[np.searchsorted(short, cut(node, k - 1))], len(context))
                at = np.searchsorted(self.contexts[k - 1][0], cut(node[first], k - 1) >> 8)
                left = self.contexts[k - 1][1][at] - used
                left_kinds = self.contexts[k - 1][2][at] - kinds
            self.contexts.append((context, total, kinds, left, left_kinds))
        self.other = np.log(1 / max(1, 256 - len(nodes[0][0])))

    def score(self, gram: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the others."""
        out, todo = np.zeros(len(gram)), np.arange(len(gram))
        total, kinds = np.full(len(gram), -1.0), np.zeros(len(gram))  # what is left for those that escaped
        for k in range(ORDER, -1, -1):
            contexts, sums, types, left, left_kinds = self.contexts[k]
            if not len(contexts):
                continue
            node = cut(gram[todo], k)
            spot = np.minimum(np.searchsorted(contexts, node >> 8), len(contexts) - 1)
            known = contexts[spot] == node >> 8
            at, spot, node = todo[known], spot[known], node[known]
            fresh = total[at] < 0
            total[at] = np.where(fresh, sums[spot], total[at])
            kinds[at] = np.where(fresh, types[spot], kinds[at])
            nodes, counts = self.nodes[k]
            place = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            hit = nodes[place] == node
            found, missed = at[hit], at[~hit]
            out[found] += np.log((counts[place[hit]] - self.less[k]) / total[found])
            some = missed[total[missed] > 0]  # with nothing left, the escape is certain
            out[some] += np.log(self.less[k] * kinds[some] / total[some])
            total[missed], kinds[missed] = left[spot[~hit]], left_kinds[spot[~hit]]
            todo = np.setdiff1d(todo, found, assume_unique=True)
        out[todo] += self.other
        return out / LOG10


def _nodes(part: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of a part's grams over all chunks, for each length of context."""
    keys, times, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for grams_, counts in zip(part["grams"], part["counts"]):
        gram, n = unpack_grams(grams_.as_py()), unpack(counts.as_py())
        keys.append(gram[n > 0])
        times.append(n[n > 0])
        held += len(keys[-1])
        if held >= HELD_GRAMS:
            (gram, n), held = _summed(keys, times), 0
            keys, times = [gram], [n]
    nodes = [_summed(keys, times)]
    for k in range(ORDER - 1, -1, -1):
        gram, n = nodes[0]
        nodes.insert(0, _summed([cut(gram, k)], [n]))
    return nodes


def _levels(part: pa.Table) -> pa.Table:
    """The nodes with contexts of less than two bytes, which other parts have too; how many of the others were seen once or twice."""
    nodes = _nodes(part)
    rows = [(k, node, n, 0, 0) for k in range(2) for node, n in zip(*(c.tolist() for c in nodes[k]))]
    rows += [(k, None, 0, int((nodes[k][1] == 1).sum()), int((nodes[k][1] == 2).sum())) for k in range(2, ORDER + 1)]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], names=["k", "node", "n", "one", "two"])


def _values(part: pa.Table, short: list[tuple[np.ndarray, np.ndarray]], less: list[float]) -> pa.Table:
    """The log10 probabilities of each chunk's grams."""
    model = Contexts(short + _nodes(part)[len(short):], less)
    values = [model.score(unpack_grams(packed.as_py())).tobytes() for packed in part["grams"]]
    return pa.table([part["chunk"], part["grams"], pa.array(values, pa.binary())], names=["of", "grams", "scores"])


def gram_values(packed: DataFrame) -> DataFrame:
    """``(of, grams, scores)``: log10 probabilities of the grams of each chunk, learned from the counts of all.

    ``packed`` has the columns ``(chunk, part, grams, counts)``.
    """
    levels = (packed.select("part", "grams", "counts").groupBy("part")
              .applyInArrow(_levels, "k bigint, node bigint, n bigint, one bigint, two bigint")
              .groupBy("k", "node").agg(*(F.sum(c).alias(c) for c in ("n", "one", "two"))))
    # pairs of bytes at most, at any size of the corpus
    few = levels.toArrow().to_pandas().sort_values(["k", "node"])
    short = [tuple(few.loc[few["k"] == k, c].to_numpy(np.int64) for c in ("node", "n")) for k in range(2)]
    rare = [((n == 1).sum(), (n == 2).sum()) for _, n in short]
    rare += [tuple(few.loc[few["k"] == k, c].sum() for c in ("one", "two")) for k in range(2, ORDER + 1)]
    less = [float(min(0.9, max(0.1, one / (one + 2 * two)))) if one else 0.5 for one, two in rare]
    return packed.groupBy("part").applyInArrow(lambda part: _values(part, short, less), "of bigint, grams binary, scores binary")


def _score(texts: pa.Table, known: pa.Table, places: float) -> pa.Table:
    """Score the texts of a chunk with the values of its grams and the counts of its words."""
    of_grams, of_words = known.filter(known.column("grams").is_valid()), known.filter(known.column("word").is_valid())
    index = pd.Index(np.concatenate([unpack_grams(g.as_py()) for g in of_grams.column("grams")]))
    values = np.concatenate([np.frombuffer(v.as_py()) for v in of_grams.column("scores")])
    at = {w: i for i, w in enumerate(of_words.column("word").to_pylist())}
    seen = of_words.column("n").to_numpy()
    base = np.log10((seen + 1) / places)
    out = []
    for batch in (b for packed in texts.column("texts") for b in pa.ipc.open_stream(packed.as_buffer())):
        words = [tokens(t) for t in batch.column("text").to_pylist()]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found, first = np.fromiter((at[w] for ws in words for w in ws), np.int64), np.cumsum(lengths) - lengths
        gram, starts = grams(words)
        out.append(pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths),
             pa.array(np.add.reduceat((seen[found] > 0).astype(np.int64), first)), pa.array(np.add.reduceat(base[found], first)),
             pa.array(np.add.reduceat(values[index.get_indexer(gram)], starts))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]))
    return pa.Table.from_batches(out)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with models of the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score and score: log10 probabilities of the text in the plain word model and
    in the PPM model. Null texts count as empty, so they consist of the end alone. Repeated ids stay
    separate rows. Without training rows the word model gives 0 and all bytes are equally likely.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    parts = materialise(rows.mapInArrow(_chunks, "chunk bigint, texts binary, part bigint, grams binary, counts binary, word binary, n bigint"), "chunks")
    by_word = parts.filter("word is not null")
    words = materialise(by_word.groupBy("word").agg(F.sum("n").alias("n")), "words")
    sizes = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    known = (gram_values(parts.filter("grams is not null").select("chunk", "part", "grams", "counts"))
             .unionByName(by_word.select("chunk", "word").join(words, "word").select(F.col("chunk").alias("of"), "word", "n"),
                          allowMissingColumns=True))
    places = float(sizes["total"] + sizes["kinds"] + 1)
    scored = (parts.filter("texts is not null").select("chunk", "texts").groupBy("chunk")
              .cogroup(known.groupBy("of"))
              .applyInArrow(lambda texts, of_chunk: _score(texts, of_chunk, places),
                            f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(sizes["total"]).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
