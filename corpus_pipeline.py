"""From raw documents to a training mix of token ids, in stages that are written one by one.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with their columns, which
become the input of the next stage; the last returns token ids. ``run`` starts with the table
``documents`` under ``root``.

A document is known by its id and its text together, so null and repeated ids lose no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm import language, line_sites, piece_bpe, simhash, source_mix
from cratewise.llm.queries import tokenizer
from cratewise.llm.storage import materialise, read_table


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("hash"))


def has_key(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> Column:
    """Whether a document is the one that ``keys`` names, for joins of the two."""
    return docs["doc_id"].eqNullSafe(keys[key]["doc_id"]) & (F.xxhash64(docs["text"]) == keys[key]["hash"])


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, and those that read like none of the labelled languages."""
    models = language.train(docs, F.lit(True))
    judged = language.identify(docs.select(document_key().alias("key"), "text"), models, doc_id="key")
    rejected = materialise(judged.filter("rejected").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, has_key(docs, rejected), "left_anti")


def distinct_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many sources share, and documents that consist of nothing else."""
    cleaned = line_sites.remove_shared_lines(docs)
    return (cleaned.filter((F.col("lines_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars"))
                        .otherwise(F.length("text").cast("bigint"))).drop("lines_removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row for each document; only where some repeat do whole rows have to meet."""
    repeated = docs.groupBy(document_key()).count().filter("count > 1")
    return docs if repeated.isEmpty() else docs.dropDuplicates(["doc_id", "text"])


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    keys = docs.select(document_key().alias("key"), "text")
    groups = simhash.near_duplicates(keys, words=3, distance=3, doc_id="key")
    first = materialise(groups.filter("doc_id <=> component_id").select("doc_id").distinct(), "first")
    return without_repeats(docs.join(first, has_key(docs, first), "left_semi"))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights: a document stays out or appears up to three times,
    in the order of the mix."""
    copies = materialise(source_mix.mixed_copies(docs.select(document_key().alias("key"), "text", "source"), doc_id="key"), "copies")
    once = without_repeats(docs)  # the copies of repeated rows are all there already
    return (once.join(copies, has_key(once, copies)).repartitionByRange(copies["slot"]).sortWithinPartitions(copies["slot"])
            .select(*(once[c] for c in docs.columns)))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of every document of the mix."""
    return piece_bpe.encode_pieces(docs, tokenizer("piece_bpe_32k.model")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("known_languages", known_languages),
    ("distinct_lines", distinct_lines),
    ("distinct_texts", distinct_texts),
    ("weighted_sources", weighted_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name)
    return docs
