"""Quality rules: text measures, and line frequency across the documents of a host.

A line is template text on a host where more than a tenth of the documents hold it, but at least
``FEWEST_DOCUMENTS`` and at most ``MOST_DOCUMENTS``, so small hosts are judged as large ones are. It counts
for the document with the smallest id that holds it and is left out of all others. A document that
keeps less than ``LEAST_SHARE`` of its words is depleted and rejected, as is one that fails the base
rules: fewer than ``LEAST_WORDS`` words, or more than half of its words in repeated windows.

Words are runs of anything but ASCII white space. Null texts have no words and are rejected. All
documents without a host count as one host. Everything is computed with SQL functions, the repeated
windows within the row of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.line_sites import line_hashes
from cratewise.llm.storage import materialise

FEWEST_DOCUMENTS = 3
MOST_DOCUMENTS = 20
HOST_SHARE = 0.1
LINE_WORDS = 3
LEAST_SHARE = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent
WINDOW = 3
WHITE = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BROADCAST_LINES = 100_000


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), lambda w: w != "")


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once, however often later functions use it within a row."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_repeats(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add the number of words that lie in a window of ``WINDOW`` words found at least twice.

    Each window's hash gives way to its place in the lowest bits, as many as the places need. Sorted,
    equal windows lie side by side, and the places that remain tell which words they cover. Windows of
    equal hashes are compared word by word.
    """
    n = F.size(words)
    df = with_value(df, "_mask", F.pow(F.lit(2), F.ceil(F.log2(n + 1))).cast("bigint") - 1)
    windows = F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))).bitwiseAND(F.bitwise_not("_mask")).bitwiseOR(i.cast("bigint")))
    none = F.array().cast("array<bigint>")
    df = with_value(df, "_sorted", F.sort_array(F.when(n >= WINDOW, windows).otherwise(none)))
    word = lambda x, k: F.get(words, x.bitwiseAND(F.col("_mask")).cast("int") + k)

    def same(x: Column, y: Column) -> Column:
        equal = F.bitwise_not("_mask").bitwiseAND(x.bitwiseXOR(y)) == 0
        for k in range(WINDOW):
            equal = equal & (word(x, k) == word(y, k))
        return F.coalesce(equal, F.lit(False))

    twice = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i + 1)) | same(x, F.when(i > 0, F.get("_sorted", i - 1))))
    df = with_value(df, "_places", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_mask")))))
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).cast("bigint").alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW).cast("bigint"), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"])
    return df.withColumn(name, covered).drop("_mask", "_sorted", "_places")


def text_measures(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``, all bigint."""
    whole = F.coalesce(F.col(text), F.lit(""))
    with_word = F.filter(F.split(whole, "\n"), lambda x: F.translate(x, " " + WHITE, "") != "")
    df = with_value(with_value(docs, "_words", words_of(whole)), "_lines", with_word)
    df = with_repeats(df, "_words", "n_repeat_words")
    return df.select(
        *(F.col(f"`{c}`") for c in docs.columns), F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.translate(whole, " " + WHITE, "")).cast("bigint").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words")


def judge(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, most: int = MOST_DOCUMENTS, doc_id: str = "doc_id", text: str = "text",
          host: str = "source") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, template_words,
    base_failed, kept)`` for every document; repeated rows are judged alike."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"),
                       F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"))
    sizes = F.transform(F.split("text", "\n"), lambda x: F.size(words_of(x)))
    lines = materialise(
        rows.select("doc_id", "hash", "host", F.explode(F.arrays_zip(line_hashes("text", LINE_WORDS).alias("line"), sizes.alias("words"))).alias("x"))
        .select("doc_id", "hash", "host", F.col("x.line.a").alias("a"), F.col("x.line.b").alias("b"), F.col("x.words").alias("words"))
        .filter("a is not null")
        .groupBy("doc_id", "hash", "host", "a", "b").agg(F.sum("words").alias("words")), "lines")
    hosts = materialise(rows.groupBy("host").agg(F.least(F.lit(most), F.greatest(F.lit(fewest), HOST_SHARE * F.count(F.lit(1))))
                                                 .alias("limit")), "hosts")
    if hosts.count() <= BROADCAST_LINES:
        hosts = F.broadcast(hosts)
    frequent = materialise(lines.groupBy("host", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
                           .filter(F.col("n") > fewest).join(hosts, "host").filter("n > limit").drop("n", "limit"), "frequent")
    if frequent.count() <= BROADCAST_LINES:
        frequent = F.broadcast(frequent)
    template = (lines.join(frequent, ["host", "a", "b"]).filter("doc_id != first").groupBy("doc_id", "hash")
                .agg(F.sum("words").alias("template_words")))
    judged = text_measures(rows, "text").drop("text", "host").join(template, ["doc_id", "hash"], "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("template_words", F.lit(0))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.coalesce("template_words", F.lit(0)).alias("template_words"), failed.alias("base_failed"),
                         (~failed & (left >= LEAST_SHARE * F.col("n_words"))).alias("kept"))
