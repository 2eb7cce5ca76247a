"""Corpus queries: each takes ``(spark, root)`` and returns the result DataFrame.

``root`` is a folder with the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm import (collocations, language, line_quality, line_sites, main_text, neighbours, partial_matching,
                           personal_data, piece_bpe, simhash, source_mix, token_files)
from cratewise.llm.storage import new_folder, read_table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, chosen by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as bit-packed token ids and read back where each lies, with a checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer("word_bpe_49k.json"))
    return token_files.token_checksums(spark, path)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    return partial_matching.score_texts(read_table(spark, root, "documents"), in_fold(7, 2))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_bpe.piece_digests(read_table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def source_mix_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return source_mix.mixed_documents(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words=3, distance=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of the labels is held out of training."""
    docs = read_table(spark, root, "documents")
    models = language.train(docs, ~in_fold(4, 2))
    return language.identify(docs, models).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score",
                                                  "cross_entropy", "rejected")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    return line_sites.remove_shared_lines(read_table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return line_quality.judge(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine to every fiftieth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that hold together best."""
    return collocations.collocations(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in every document."""
    return personal_data.personal_data(read_table(spark, root, "documents"))
