"""SentencePiece BPE encoding and decoding with a prefix table.

Byte-pair merging has a useful property: every prefix of a text has exactly one last token that
its own encoding ends with. Going through a text once from left to right, an automaton over the
vocabulary gives the tokens that end at each character, and the right one is the token that can
stand next to the last token of the prefix before it. Two tokens can stand side by side if merging
their joined text would never join characters across their border. The ids are then read backwards
from the last prefix. Time is linear in the length of the text, however long a word is.

The result equals that of the ``sentencepiece`` library for BPE models with byte fallback and
without normalisation; other models are refused. Texts are cut before each space that follows
another character (no piece of such a model crosses that border), and the pieces of each such unit
are kept in a cache of bounded size.

Null texts count as empty; an empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from sys import getsizeof

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.batches import text_slices

SPACE = "▁"
CACHED_BYTES = 128 << 20  # of units with their ids and texts, in each task
UNIT_BYTES = 220  # what a cached unit takes besides its strings
CACHED_PAIRS = 400_000
NEVER = 1 << 60


def merge_best(parts: list[tuple[str, int]], ranks: dict[str, int]) -> int | None:
    """Join the best-ranked neighbours, the leftmost among equals; returns their place, if any.

    Each part carries the time it was complete: the highest rank that its merges took.
    """
    rank, i = min((ranks.get(parts[i][0] + parts[i + 1][0], NEVER), i) for i in range(len(parts) - 1))
    if rank == NEVER:
        return None
    parts[i:i + 2] = [(parts[i][0] + parts[i + 1][0], max(rank, parts[i][1], parts[i + 1][1]))]
    return i


def merge_pieces(text: str, ranks: dict[str, int]) -> list[str]:
    """Plain byte-pair merging of a short text."""
    parts = [(c, -1) for c in text]
    while len(parts) > 1 and merge_best(parts, ranks) is not None:
        pass
    return [p for p, _ in parts]


class PieceTable:
    """The vocabulary of a model, prepared for encoding and decoding."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.hidden = {i for i in range(size) if model.is_control(i)}
        self.ids = {self.pieces[i]: i for i in plain}
        order = sorted({model.get_score(i) for i in plain}, reverse=True)
        place = {score: n for n, score in enumerate(order)}
        self.ranks = {self.pieces[i]: place[model.get_score(i)] for i in plain if len(self.pieces[i]) > 1}
        if (len(self.bytes) != 256 or model.encode("é ﬁ  x ") == model.encode("é fi x")
                or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)):
            raise ValueError("the model must be BPE with byte fallback, no normalisation and no piece across words")
        # a piece whose own text merges into something else never appears
        self.reached = [p for p in self.ids if len(merge_pieces(p, self.ranks)) == 1]

    def prepare(self) -> "PieceEncoder":
        return PieceEncoder(self)


class PieceEncoder:
    """Encodes texts with a :class:`PieceTable`; made once in each task."""

    def __init__(self, table: PieceTable):
        import ahocorasick

        self.table, self.ranks, self.ids = table, table.ranks, table.ids
        self.found = ahocorasick.Automaton()
        for piece in table.reached:
            self.found.add_word(piece, piece)
        self.found.make_automaton()
        self.shown = [b"" if i in table.hidden else p.replace(SPACE, " ").encode("utf-8")
                      for i, p in enumerate(table.pieces)]
        for byte, i in table.bytes.items():
            self.shown[i] = bytes([byte])
        self.spines: dict[str, tuple[list, list]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, str, str]] = {}
        self.held = 0  # bytes of the cached units

    def spine(self, piece: str) -> tuple[list, list]:
        """The piece's parts at its right and at its left edge, from the single character to the
        whole piece, each with the times from and until which it exists."""
        if piece not in self.spines:
            parts = [(c, -1) for c in piece]
            right, left = [parts[-1]], [parts[0]]
            while len(parts) > 1:
                i = merge_best(parts, self.ranks)
                if i == len(parts) - 1:
                    right.append(parts[-1])
                if i == 0:
                    left.append(parts[0])
            self.spines[piece] = tuple(
                [(p, t, edge[i + 1][1] if i + 1 < len(edge) else NEVER) for i, (p, t) in enumerate(edge)]
                for edge in (right, left))
        return self.spines[piece]

    def fit(self, a: str, b: str) -> bool:
        """Whether merging the joined text of two tokens gives these two tokens."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = self._fit(a, b)
        return known

    def _fit(self, a: str, b: str) -> bool:
        right, left = self.spine(a)[0], self.spine(b)[1]
        i = j = 0
        while True:
            (x, x_from, x_to), (y, y_from, y_to) = right[i], left[j]
            rank = self.ranks.get(x + y)
            if rank is not None:
                at, until = max(rank, x_from, y_from), min(x_to, y_to)
                if at < until:
                    return False
                if at == until != NEVER:  # a tie of times: let the merging itself decide
                    return merge_pieces(a + b, self.ranks) == [a, b]
            if x_to == y_to == NEVER:
                return True
            if x_to <= y_to:
                i += 1
            if y_to <= x_to:
                j += 1

    def encode_unit(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as the space mark."""
        last = [""] * (len(text) + 1)
        pairs = self.pairs
        for end, piece in self.found.iter(text):
            end += 1
            if not last[end]:
                before = last[end - len(piece)]  # none at the start and after a character that no piece holds
                fits = pairs.get((before, piece)) if before else True
                if fits or fits is None and self.fit(before, piece):
                    last[end] = piece
        end, out = len(text), []
        while end:
            piece = last[end]
            if piece:
                out.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                out += [self.table.bytes[b] for b in reversed(text[end].encode("utf-8"))]
        return out[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: space marks become spaces, byte ids their characters, and the space
        before the first word goes."""
        text = self.decode_inner(ids)
        return text[1:] if text.startswith(" ") else text

    def decode_inner(self, ids: list[int]) -> str:
        return b"".join([self.shown[i] for i in ids]).decode("utf-8", errors="replace")

    def encode(self, text: str) -> list[tuple[int, str, str]]:
        """For each unit of a text: number of ids, ids joined by commas, decoded text."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            units = [u[1:] for u in re.findall(r" +[^ ]*", " " + text)]
        else:
            units = text.split(" ")
        known = self.units
        try:
            return [known[u] for u in units]
        except KeyError:
            if self.held > CACHED_BYTES:
                known.clear()
                self.held = 0
            for u in units:
                if u not in known:
                    ids = self.encode_unit(SPACE + u.replace(" ", SPACE))
                    known[u] = found = len(ids), ",".join(map(str, ids)), self.decode_inner(ids)
                    self.held += UNIT_BYTES + getsizeof(u) + getsizeof(found[1]) + getsizeof(found[2])
            return [known[u] for u in units]


def _encode(batches: Iterator[pd.DataFrame], table: PieceTable, digest: bool) -> Iterator[pd.DataFrame]:
    from hashlib import sha256

    encoder = table.prepare()
    for batch in batches:
        doc_ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
        for part in text_slices(texts):
            rows = []
            for doc_id, text in zip(doc_ids[part], texts[part]):
                units = encoder.encode(text or "")
                ids = ",".join([u[1] for u in units])
                decoded = "".join([u[2] for u in units])[1:]
                if digest:
                    ids, decoded = (sha256(x.encode("utf-8")).hexdigest() for x in (ids, decoded))
                rows.append((doc_id, sum([u[0] for u in units]), ids, decoded))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids", "decoded"])


def _run(docs: DataFrame, model_file: str, doc_id: str, text: str, digest: bool) -> DataFrame:
    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(partial(_encode, table=PieceTable(model_file), digest=digest),
                         f"doc_id {kind}, n_tokens bigint, ids string, decoded string"))


def encode_pieces(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, ids, decoded.

    ``model_file`` is read on the driver and its vocabulary, whose size is fixed, goes to the
    executors. ``ids`` is an array; no begin or end ids are added.
    """
    out = _run(docs, model_file, doc_id, text, digest=False)
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>"))
    return out.withColumn("ids", ids)


def piece_digests(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As :func:`encode_pieces`, with the SHA-256 of the comma-joined ids and of the decoded text."""
    return (_run(docs, model_file, doc_id, text, digest=True)
            .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"}))
