"""Language identification with character language models.

One interpolated Kneser-Ney model of character n-grams is trained per language. Words are runs of
letters in lower case; a word is predicted character by character from the ones before it in the
word, then its end. The code length of a text in a language is thus a sum over its words, so each
distinct word is scored once in a task. The text gets the language with the lowest cross-entropy
per character.

The n-grams of a language lie in sorted arrays of 64-bit hashes beside their interpolated log
probabilities and back-off weights, and whole arrays of characters are looked up at once.

A text is rejected if its cross-entropy is more than ``MARGIN`` times the highest that held-back
training texts of its language reach; a text without letters has no language (``und``).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from sys import getsizeof

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.batches import text_slices

ORDER = 4
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 400
UNKNOWN = "und"
MARGIN = 2.0  # times the highest cross-entropy of the held-back texts of a language
CACHED_BYTES = 64 << 20  # of words with their scores, in each task
WORD_BYTES = 150  # what a cached word takes besides its characters and scores
LETTERS = re.compile(r"[^\W\d_]+")
PRIME = np.uint64(0x9E3779B97F4A7C15)


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position (wrong for the first ones)."""
    out = np.zeros(len(codes), np.uint64)
    for back in range(order - 1, -1, -1):
        shifted = np.zeros(len(codes), np.uint64)
        shifted[back:] = codes[:len(codes) - back]
        out = (out + shifted + np.uint64(1)) * PRIME
        out ^= out >> np.uint64(29)
    return out


def codes_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the words, each word between spaces, and each character's place in its word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    return codes, np.arange(len(codes)) - np.repeat(starts, lengths)


class CharModel:
    """Interpolated Kneser-Ney model of the characters in words.

    ``counts`` maps words to how often they occur. ``grams[k]`` holds for n-grams of ``k + 1``
    characters their sorted hashes and log probabilities, ``backs[k]`` for contexts of ``k + 1``
    characters their sorted hashes and back-off weights.
    """

    def __init__(self, counts: dict[str, int], order: int = ORDER, discount: float = DISCOUNT):
        self.order = order
        seen = [Counter() for _ in range(order)]
        for word, n in counts.items():
            text = f" {word} "
            for end in range(2, len(text) + 1):
                # an n-gram at the start of a word has no longer form; it keeps its full count
                seen[min(order, end) - 1][text[max(0, end - order):end]] += n
        for k in range(order - 1, 0, -1):  # below the top, the number of different characters before it
            for gram in list(seen[k]):
                seen[k - 1][gram[1:]] += 1
        total, kinds = sum(seen[0].values()), len(seen[0])
        self.unseen = float(np.log(discount * kinds / total / 0x110000)) if total else float(np.log(1 / 0x110000))
        probability = {g: (n - discount) / total + discount * kinds / total / 0x110000 for g, n in seen[0].items()}
        self.grams, self.backs = [self.sorted(probability)], []
        for k in range(1, order):
            sums, types, higher = defaultdict(int), defaultdict(int), {}
            for gram, n in seen[k].items():
                sums[gram[:-1]] += n
                types[gram[:-1]] += 1
            weight = {c: discount * types[c] / sums[c] for c in sums}
            for gram, n in seen[k].items():
                higher[gram] = (n - discount) / sums[gram[:-1]] + weight[gram[:-1]] * probability.get(
                    gram[1:], discount * kinds / total / 0x110000)
            self.grams.append(self.sorted(higher))
            self.backs.append(self.sorted(weight))
            probability = higher

    @staticmethod
    def sorted(values: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        keys = list(values)
        if not keys:
            return np.zeros(1, np.uint64), np.zeros(1, np.float32)
        codes = np.array([list(map(ord, k)) for k in keys], np.uint64)
        found = np.zeros(len(keys), np.uint64)
        for column in codes.T:
            found = (found + column + np.uint64(1)) * PRIME
            found ^= found >> np.uint64(29)
        order = np.argsort(found)
        return found[order], np.log(np.array([values[k] for k in keys]))[order].astype(np.float32)

    def score(self, codes: np.ndarray, place: np.ndarray, hashed: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each character; 0 for the space that opens a word."""
        out = np.zeros(len(codes), np.float64)
        open_ = np.flatnonzero(place > 0)
        for k in range(self.order - 1, -1, -1):
            at = open_[place[open_] >= k] if k else open_
            keys, values = self.grams[k]
            spot = np.minimum(np.searchsorted(keys, hashed[k][at]), len(keys) - 1)
            hit = keys[spot] == hashed[k][at]
            out[at[hit]] += values[spot[hit]]
            missed = at[~hit]
            if k:
                keys, values = self.backs[k - 1]
                before = hashed[k - 1][missed - 1]
                spot = np.minimum(np.searchsorted(keys, before), len(keys) - 1)
                known = keys[spot] == before
                out[missed[known]] += values[spot[known]]
                open_ = np.concatenate([open_[place[open_] < k], missed])
            else:
                out[missed] += self.unseen
        return out


class LanguageModels:
    """The models of all languages and the cross-entropy above which a text is rejected."""

    def __init__(self, counts: dict[str, dict[str, int]], limits: dict[str, float] | None = None):
        self.languages = sorted(counts)
        self.models = [CharModel(counts[lang]) for lang in self.languages]
        self.limits = limits or {}

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word its natural log probability in each language, then its length with its end."""
        runs = [LETTERS.findall(w.lower()) for w in words]
        flat = [r for found in runs for r in found]
        out = np.zeros((len(words), len(self.models) + 1))
        if flat:
            codes, place = codes_of(flat)
            hashed = [hashes(codes, k + 1) for k in range(ORDER)]
            owner = np.repeat(np.repeat(np.arange(len(words)), [len(r) for r in runs]), [len(r) + 2 for r in flat])
            for i, model in enumerate(self.models):
                out[:, i] = np.bincount(owner, model.score(codes, place, hashed), len(words))
            out[:, -1] = np.bincount(owner, place > 0, len(words))
        return out

    def score_texts(self, batches: Iterator[list[str | None]], cached: int = CACHED_BYTES) -> Iterator[np.ndarray]:
        """For each text the sums over its words."""
        places: dict[str, int] = {}
        scores = np.zeros((0, len(self.models) + 1))
        held = 0
        for texts in batches:
            if held > cached:
                places, scores, held = {}, np.zeros((0, len(self.models) + 1)), 0
            words = [(t or "").split() for t in texts]
            if new := list(set().union(*words).difference(places)):
                places.update(zip(new, range(len(places), len(places) + len(new))))
                scores = np.concatenate([scores, self.score_words(new)])
                held += sum(map(getsizeof, new)) + len(new) * (WORD_BYTES + 8 * scores.shape[1])
            found = np.fromiter((places[w] for ws in words for w in ws), np.int64)
            ends = np.cumsum([len(ws) for ws in words])
            sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores[found], axis=0)])
            yield sums[ends] - sums[ends - [len(ws) for ws in words]]

    def predict(self, sums: np.ndarray) -> pd.DataFrame:
        """Language, score (how far its code length leads, from 0 to 1), cross-entropy, rejection."""
        length = np.maximum(sums[:, -1:], 1)
        entropy = -sums[:, :-1] / length
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        # the languages' shares if every character were as telling as the average one, over a few words
        share = 1 / np.exp(-8 * (entropy - lowest[:, None])).sum(axis=1)
        letters = sums[:, -1] > 0
        names = np.array([*self.languages, UNKNOWN], object)
        # a language without held-back texts takes the widest limit of the others
        widest = max(self.limits.values(), default=np.inf)
        limit = np.array([self.limits.get(lang, widest) for lang in self.languages])
        return pd.DataFrame({
            "lang_pred": names[np.where(letters, best, len(self.languages))], "score": np.where(letters, share, 0.0),
            "cross_entropy": np.where(letters, lowest, np.nan), "rejected": ~letters | (lowest > limit[best])})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.update((lang, w) for w in LETTERS.findall(text.lower()))
    yield pd.DataFrame([(lang, w, n) for (lang, w), n in counts.items()], columns=["lang", "word", "n"])


def train(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Train on the rows where ``learn`` holds and text and language are present.

    About ``docs_per_language`` documents of each language are used, chosen by a hash of their id,
    which bounds the models at any size of the corpus. A tenth of them is held back to set each
    language's limit for rejection.
    """
    labelled = (docs.filter(learn & F.col(text).isNotNull() & F.col(lang).isNotNull())
                .select(F.col(lang).alias("lang"), F.xxhash64(F.col(doc_id)).alias("h"), F.col(text).alias("text")))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({})
    # hashes are even over the 64-bit range, so a share of the range is that share of the documents
    share = F.create_map(*[F.lit(x) for lang_, n in sizes.items() for x in (lang_, min(1.0, docs_per_language / n))])
    chosen = labelled.filter((F.col("h") / F.lit(float(1 << 64)) + 0.5) <= share[F.col("lang")])
    held = F.pmod("h", F.lit(10)) == 0
    rows = (chosen.filter(~held).select("lang", "text").mapInPandas(_count_words, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    counts = {lang_: {} for lang_ in sizes}
    for lang_, word, n in zip(rows["lang"], rows["word"], rows["n"]):
        counts[lang_][word] = n
    models = LanguageModels({k: v for k, v in counts.items() if v})
    if models.languages:
        check = identify(chosen.filter(held).withColumn("key", F.lit(1)), models, "key", "text")
        top = check.filter("cross_entropy is not null").groupBy("lang_pred").agg(F.max("cross_entropy").alias("top"))
        models.limits = {r["lang_pred"]: MARGIN * r["top"] for r in top.collect()}
    return models


def _identify(batches: Iterator[pd.DataFrame], models: LanguageModels) -> Iterator[pd.DataFrame]:
    keys = []

    def texts() -> Iterator[list[str | None]]:
        for batch in batches:
            whole = batch["text"].tolist()
            for part in text_slices(whole):  # the words of a whole batch would take much memory
                keys.append(batch["doc_id"].iloc[part])
                yield whole[part]

    for sums in models.score_texts(texts()):
        yield pd.concat([keys.pop().reset_index(drop=True), models.predict(sums)], axis=1)


def identify(docs: DataFrame, models: LanguageModels, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, cross_entropy, rejected)`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and rejected. Only the text
    decides; other columns are not read, and repeated ids stay separate rows.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(partial(_identify, models=models),
                         f"doc_id {kind}, lang_pred string, score double, cross_entropy double, rejected boolean"))
