"""Personal data in texts: patterns, and a semi-Markov conditional random field for other spellings.

Patterns find plain e-mail addresses, IP addresses, payment cards and phone numbers. The random field
finds them where a pattern fails, such as ``name (at) host (dot) com``. It scores whole candidate spans
by features of their shape, digits and surroundings, and dynamic programming over spans of a bounded
length picks the boundaries and kinds that together score best. What the patterns found stays.

The field learns from the corpus itself: up to ``EXAMPLES`` surroundings of each kind's pattern matches
and of other numbers, chosen by a hash of their text, once as they are and once respelled. A kind that
the corpus has no match of is never added.

The texts are read once. Null texts count as empty; rows with equal ids are judged one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.storage import materialise

KINDS = ["email", "ip", "card", "phone"]
EXAMPLES = 100
AROUND = 40  # characters of surroundings
MOST_TOKENS = 22
MOST_CHARS = 80
STEPS = 60
RATE = 0.5
DECAY = 0.01
MARGIN = 1.0  # a span must beat plain text by this much

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")
TOKEN = re.compile(r"[A-Za-z0-9]+|\s+|.", re.S)
FOUND = "base array<struct<start: int, kind: int, end: int>>, windows array<struct<start: int, text: string>>"
Span = tuple[int, int, int]  # start, kind, end


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def byte_sized(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for at in re.finditer("@", text):
        start = at.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at.start() and (domain := DOMAIN.match(text, at.end())):
            end = domain.end()
            yield start, end


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind; each kind is searched on its own."""
    spans = [(start, 0, end) for start, end in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if byte_sized(m.group().split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := digits(m.group())) <= 19 and luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m.group())) <= 15]
    return sorted(spans)


def windows(text: str) -> list[tuple[int, str]]:
    """The parts of a text that may hold personal data, with their surroundings."""
    out, start, end = [], None, 0
    for sign in SIGN.finditer(text):
        if start is None or sign.start() > end:
            if start is not None:
                out.append((start, text[start:end]))
            start = max(sign.start() - AROUND, end)
        end = sign.end() + AROUND
    return out if start is None else [*out, (start, text[start:end])]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern matches and windows of each text, without the text."""
    for batch in batches:
        base, parts = [], []
        for text in batch.column("text").to_pylist():
            found = SIGN.search(text) is not None
            base.append([dict(zip(("start", "kind", "end"), s)) for s in pattern_spans(text)] if found else [])
            parts.append([{"start": s, "text": t} for s, t in windows(text)] if found else [])
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        part = pa.struct([("start", pa.int32()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(parts, pa.list_(part))],
                                         names=["doc_id", "base", "windows"])


class Lattice:
    """A window's tokens and the spans that may be personal data."""

    def __init__(self, text: str, taken: list[tuple[int, int]] = ()):
        self.text = text
        self.edges = [0, *(m.end() for m in TOKEN.finditer(text))]
        self.spans: list[tuple[int, int]] = []  # token numbers: first, one past the last
        signs = np.zeros(len(text) + 1, np.int64)
        signs[[m.start() + 1 for m in SIGN.finditer(text)]] = 1
        for start, end in taken:
            signs[start + 1:end + 1] = -10 ** 9  # no span may touch what is taken
        signs = np.cumsum(signs)
        solid = [text[a] in "+([" or text[a].isalnum() for a in self.edges[:-1]]
        closed = [text[b - 1].isalnum() or text[b - 1] in ")]" for b in self.edges[1:]]
        for i, a in enumerate(self.edges[:-1]):
            if solid[i]:
                for j in range(i + 1, min(i + MOST_TOKENS, len(self.edges) - 1) + 1):
                    b = self.edges[j]
                    if b - a > MOST_CHARS:
                        break
                    if closed[j - 1] and signs[b] > signs[a]:
                        self.spans.append((i, j))

    def features(self, i: int, j: int) -> list[str]:
        """What the field knows about a whole span."""
        a, b = self.edges[i], self.edges[j]
        text = self.text[a:b]
        numbers = re.findall("[0-9]+", text)
        count = sum(map(len, numbers))
        shape = re.sub("[a-z]+", "a", re.sub("[0-9]+", "9", re.sub(r"\b(at|dot)\b", "=", text.lower())))
        joints = "".join(sorted(set(re.sub(r"[a-z0-9\s]|\b(at|dot)\b", "", text.lower()))))
        return [
            "any", f"shape {shape[:24]}", f"joints {joints}", f"digits {count if count < 20 else 20}",
            "groups " + "-".join(str(min(len(n), 5)) for n in numbers[:6]), f"parts {len(re.findall('[a-z0-9]+', text.lower())) // 2}",
            f"card {14 <= count <= 19 and not re.search('[a-zA-Z]', text) and luhn(''.join(numbers))}",
            f"bytes {len(numbers) == 4 and byte_sized(numbers)}", f"letters {bool(re.search('[a-zA-Z]', text))}",
            f"at {bool(re.search(r'@|[(\[]at[)\]]', text))}", f"first {self._kind(a)} after {self._kind(a - 1)}",
            f"last {self._kind(b - 1)} before {self._kind(b)}"]

    def _kind(self, at: int) -> str:
        if not 0 <= at < len(self.text) or self.text[at].isspace():
            return " "
        c = self.text[at]
        return "9" if c.isdigit() else "a" if c.isalpha() else c


def respelled(kind: int, text: str) -> str:
    """Another way in which people write the same thing, one that the patterns miss."""
    if kind == 0:
        name, _, host = text.partition("@")
        return f"{name} (at) {host.replace('.', ' (dot) ')}" if len(text) % 2 else f"{name}[at]{host.replace('.', '[dot]')}"
    if kind == 1:
        return text.replace(".", "[.]")
    if kind == 2:
        d = digits(text)
        return ".".join(d[i:i + 4] for i in range(0, len(d), 4))
    return re.sub(r"^\+[0-9]{1,3}[ .-]*", "", text)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of pattern matches (kind 0 to 3) and of other numbers (kind 4)."""
    for batch in batches:
        out = []
        for base, parts in zip(batch.column("base").to_pylist(), batch.column("windows").to_pylist()):
            spans = [(s["start"], s["kind"], s["end"]) for s in base]
            for part in parts:
                a, text = part["start"], part["text"]
                inside = [s for s in spans if a <= s[0] < a + len(text)]
                if not inside and text.count("at)") + text.count("at]") == 0:  # those may well be e-mail addresses
                    out.append((4, text[:4 * AROUND], 0, 0))
                for start, kind, end in inside:
                    if not any(s != (start, kind, end) and s[0] < end + AROUND and s[2] > start - AROUND for s in inside):
                        left = max(start - a - AROUND, 0)
                        out.append((kind, text[left:end - a + AROUND], start - a - left, end - a - left))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int32(), pa.string(), pa.int32(), pa.int32()))],
                                         names=["kind", "text", "start", "end"])


def train(examples: list[tuple[int, str, int, int]]) -> dict[str, list[float]]:
    """Weights per feature and kind that make the examples' spans most likely.

    ``examples`` are ``(kind, text, start, end)``; kind 4 has no span. The likelihood of a text's spans
    is compared with that of all ways to cut the text into spans and plain tokens.
    """
    cases = []
    for kind, text, start, end in sorted(examples):
        cases.append((kind, text, start, end))
        if kind < 4:
            other = respelled(kind, text[start:end])
            cases.append((kind, text[:start] + other + text[end:], start, start + len(other)))
    numbers: dict[str, int] = defaultdict(lambda: len(numbers))
    rows, features, gold = [], [], []
    for case, (kind, text, start, end) in enumerate(cases):
        lattice = Lattice(text)
        for i, j in lattice.spans:
            rows.append((case, i, j))
            features.append([numbers[f] for f in lattice.features(i, j)])
            gold.append(kind if kind < 4 and (lattice.edges[i], lattice.edges[j]) == (start, end) else -1)
    if not rows:
        return {}
    case, first, last = np.array(rows).T
    features, gold = np.array(features), np.array(gold)
    target = gold[:, None] == np.arange(4)
    weights, squares = np.zeros((len(numbers), 4)), np.full((len(numbers), 4), 1e-8)
    size = last.max() + 1
    ends, starts = ([np.flatnonzero(x == t) for t in range(size)] for x in (last, first))
    for _ in range(STEPS):
        scores = weights[features].sum(axis=1)
        total = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.zeros((len(cases), size)), np.zeros((len(cases), size))
        for t in range(1, size):
            forward[:, t] = forward[:, t - 1]
            np.logaddexp.at(forward[:, t], case[ends[t]], forward[case[ends[t]], first[ends[t]]] + total[ends[t]])
        for t in range(size - 2, -1, -1):
            backward[:, t] = backward[:, t + 1]
            np.logaddexp.at(backward[:, t], case[starts[t]], backward[case[starts[t]], last[starts[t]]] + total[starts[t]])
        expected = np.exp(scores + (forward[case, first] + backward[case, last] - backward[case, 0])[:, None])
        slope = -DECAY * weights
        missing = np.repeat(target - expected, features.shape[1], axis=0)
        slope += np.stack([np.bincount(features.ravel(), missing[:, k], len(numbers)) for k in range(4)], axis=1)
        squares += slope ** 2
        weights += RATE * slope / np.sqrt(squares)
    return {f: weights[n].tolist() for f, n in numbers.items()}


def best_spans(lattice: Lattice, weights: dict[str, list[float]]) -> list[Span]:
    """The spans and kinds that together score best; plain text scores zero."""
    at: dict[int, list[tuple[float, int, int]]] = defaultdict(list)
    none = [0.0] * 4
    for i, j in lattice.spans:
        known = [weights.get(f, none) for f in lattice.features(i, j)]
        score, kind = max((sum(w[k] for w in known), -k) for k in range(4))
        if score > MARGIN:
            at[j].append((score - MARGIN, i, -kind))
    best, back = [0.0], [None]
    for j in range(1, len(lattice.edges)):
        score, step = max([(best[j - 1], None), *((best[i] + s, (i, k)) for s, i, k in at[j])], key=lambda x: x[0])
        best.append(score)
        back.append(step)
    out, j = [], len(best) - 1
    while j > 0:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            out.append((lattice.edges[i], kind, lattice.edges[j]))
            j = i
    return out[::-1]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _decide(batches: Iterator[pa.RecordBatch], weights: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for base, parts in zip(batch.column("base").to_pylist(), batch.column("windows").to_pylist()):
            spans = [(s["start"], s["kind"], s["end"]) for s in base]
            added, at = [], 0
            for part in parts if weights else ():
                a, b = part["start"], part["start"] + len(part["text"])
                while at < len(spans) and spans[at][2] <= a:
                    at += 1
                taken = []
                for s in spans[at:]:
                    if s[0] >= b:
                        break
                    taken.append((max(s[0] - a, 0), min(s[2], b) - a))
                added += [(a + s, k, a + e) for s, k, e in best_spans(Lattice(part["text"], taken), weights)]
            counts = np.bincount([s[1] for s in spans], minlength=4) if spans else np.zeros(4, np.int64)
            out.append((*counts.tolist(), hashlib.sha256(written(spans).encode()).hexdigest(), written(spans + added)))
        columns = list(zip(*out)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
            names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for every document.

    The counts and the digest are those of the pattern matches; ``spans`` lists all spans as
    ``kind:start:end``, in characters, by start.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = materialise(rows.mapInArrow(_search, f"doc_id {id_type}, {FOUND}"), "found")
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text", "start")
    examples = (found.filter("size(windows) > 0").select("base", "windows").mapInArrow(_examples, "kind int, text string, start int, end int")
                .distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= EXAMPLES).drop("place"))
    weights = train([tuple(r) for r in examples.collect()])  # a bounded number of short texts
    return found.mapInArrow(partial(_decide, weights=weights),
                            f"doc_id {id_type}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
