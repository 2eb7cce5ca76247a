"""Token-id files: fixed-width bit-packed ids with random access.

A token folder is a Parquet table of blocks. A block holds consecutive documents: their ids, the
number of token ids of each, and all token ids packed in ``width`` bits each, the fewest that the
vocabulary needs. Every 64 ids fill exactly ``width`` 64-bit little-endian words, so the place of
any id follows from its index and ranges unpack with whole-array NumPy shifts.

Documents are written in ascending document id. ``shard`` numbers the range partitions in that
order, ``block`` the blocks within one, and ``shard_start`` counts the ids of the shard before
the block.

Null or empty texts give a document of the end id alone. Repeated document ids stay separate
documents, a null document id sorts first, other columns of the input are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = ("shard int, block int, shard_start bigint, doc_ids array<bigint>, lengths array<bigint>, "
                "n_ids bigint, width int, packed binary")
IDS_PER_BLOCK = 1 << 18
BYTES_AT_ONCE = 1 << 24


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2**width`` (width 1 to 32); the last group of 64 is filled with zeros."""
    groups = -(-len(ids) // 64)
    padded = np.zeros(groups * 64, np.uint64)
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(groups, 64).T)
    words = np.zeros((width, groups), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).astype("<u8").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block as unsigned 32-bit integers."""
    if stop <= start:
        return np.zeros(0, np.uint32)
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(packed, "<u8", (last - first) * width, first * width * 8)
    words = np.ascontiguousarray(words.reshape(-1, width).T)
    columns = np.empty((64, last - first), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        columns[i] = value & mask
    return columns.T.reshape(-1)[start - first * 64:stop - first * 64]


def take_lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Lists ``index`` end to end, of lists that lie in ``values`` at ``starts``."""
    sizes = lengths[index]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1]) + np.repeat(starts[index] - ends + sizes, sizes)]


class WordIds:
    """Encodes texts by their distinct words, for tokenizers that drop white space.

    Such a tokenizer gives the same ids for a text as for its space-separated words one after the
    other. Words of Latin letters need no normalising or splitting but small letters; they go to the
    model directly, without the full stop or comma behind them.
    """

    LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = tokenizer
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        small = [chr(c) for c in (*range(0x61, 0x7b), *range(0xdf, 0xf7), *range(0xf8, 0x100))]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in small})
        samples = [*small, "".join(small), "thes", "unbelievably", "ing", "stra\u00dfe", "\u00fcber"]
        # whether the short way gives the tokenizer's own ids, capitals and marks included
        self.plain = (self.letter_ids(samples) == [ids(w) for w in samples]
                      and all(ids(w) == ids(w.upper()) for w in small if w.upper() != "SS" and w.upper() < "\u0100")
                      and all(ids("ab" + m) == ids("ab") + ids(m) for m in ".,"))

    @staticmethod
    def suits(tokenizer) -> bool:
        """Whether white space leaves no trace in the ids."""
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        return not ids(" \n ") and ids("one two\n 3") == ids("one") + ids("two") + ids("3")

    def letter_ids(self, words: list[str]) -> list[list[int]]:
        """The ids of words of small letters."""
        tokens = self.tokenizer.model.tokenize
        return [[t.id for t in tokens(w)] for w in " ".join(words).translate(self.as_bytes).split(" ")]

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words end to end, and where each word's ids start and how many they are."""
        plain = pc.match_substring_regex(words, f"^{self.LETTERS}[.,]?$") if self.plain else pa.array([False] * len(words))
        is_plain = plain.to_numpy(zero_copy_only=False)
        short = words.filter(plain)
        stems = pc.utf8_lower(pc.utf8_rtrim(short, ".,")).dictionary_encode()
        rest = [".", ",", "", *words.filter(pc.invert(plain)).to_pylist()]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        if len(stems.dictionary):
            found += self.letter_ids(stems.dictionary.to_pylist())
        values = np.fromiter(chain.from_iterable(found), np.uint32)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        # every word is a stem or an odd word, then a mark or nothing
        parts = np.full((len(words), 2), 2)
        parts[~is_plain, 0] = np.arange(3, len(rest))
        parts[is_plain, 0] = stems.indices.to_numpy() + len(rest)
        stop, comma = (pc.ends_with(short, m).to_numpy(zero_copy_only=False) for m in ".,")
        parts[is_plain, 1] = np.where(stop, 0, np.where(comma, 1, 2))
        values = take_lists(values, np.cumsum(lengths) - lengths, lengths, parts.ravel())
        lengths = lengths[parts].sum(axis=1)
        return values, np.cumsum(lengths) - lengths, lengths

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without nulls among the texts."""
        if not len(texts):
            return
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]):
            split = pc.split_pattern(pc.replace_substring(texts[start:stop], "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            ids = self.word_ids(words.dictionary)
            index = words.indices.to_numpy()
            last = np.cumsum(pc.list_value_length(split).to_numpy())
            for a, b in pairwise([0, *last.tolist()]):
                yield take_lists(*ids, index[a:b])


@lru_cache(1)
def _encoder(tokenizer_json: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Encodes texts to ids; kept for the next tasks of the same Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if WordIds.suits(tokenizer):
        return WordIds(tokenizer).encode
    return lambda texts: (np.array(tokenizer.encode(t.as_py(), add_special_tokens=False).ids, np.uint32) for t in texts)


def _encode_blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int,
                   width: int, per_block: int) -> Iterator[pa.RecordBatch]:
    import os

    from pyspark import TaskContext
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    encode = _encoder(tokenizer_json)
    shard, block, start = TaskContext.get().partitionId(), 0, 0
    end = np.array([end_id], np.uint32)
    doc_ids, lengths, parts, held = [], [], [], 0

    def full() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
             pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
             pa.array([len(ids)], pa.int64()), pa.array([width], pa.int32()),
             pa.array([pack_ids(ids, width)], pa.binary())],
            names=["shard", "block", "shard_start", "doc_ids", "lengths", "n_ids", "width", "packed"])

    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
            doc_ids.append(doc_id)
            lengths.append(len(ids) + 1)
            parts += (ids, end)
            held += lengths[-1]
            if held >= per_block:
                yield full()
                block, start = block + 1, start + held
                doc_ids, lengths, parts, held = [], [], [], 0
    if doc_ids:
        yield full()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids, each document ended by ``end_id``, to ``path``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library on the driver; its content goes to
    the executors. Documents are range-partitioned before they are encoded, so each is encoded
    once and a long run of documents spreads over many tasks.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    size = max(Tokenizer.from_str(content).get_vocab(with_added_tokens=True).values(), default=0)
    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(partial(_encode_blocks, tokenizer_json=content, end_id=end_id,
                         width=max(1, int(max(size, end_id)).bit_length()), per_block=IDS_PER_BLOCK), BLOCK_SCHEMA)
     .write.parquet(path))


def _each_document(batches: Iterator[pa.RecordBatch], value: Callable[[np.ndarray], object],
                   kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack_ids(row["packed"], row["width"], 0, row["n_ids"])
            stops = np.cumsum(np.array(row["lengths"], np.int64))
            starts = stops - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                 pa.array(row["lengths"], pa.int64()),
                 pa.array([value(ids[a:b]) for a, b in zip(starts, stops)], kind)],
                names=["doc_id", "start", "n_tokens", "value"])


def _read_documents(spark: SparkSession, path: str, value, kind: pa.DataType, sql_kind: str) -> DataFrame:
    blocks = spark.read.parquet(path)
    # one row per shard: at most the number of partitions of the writing job
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before")))
    return (blocks.join(F.broadcast(shards), "shard")
            .select((F.col("ids_before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "n_ids",
                    "width", "packed")
            .mapInArrow(partial(_each_document, value=value, kind=kind),
                        f"doc_id bigint, start bigint, n_tokens bigint, value {sql_kind}"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids."""
    return _read_documents(spark, path, np.ndarray.tolist, pa.list_(pa.int64()), "array<bigint>") \
        .withColumnRenamed("value", "ids")


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder with the CRC-32 of their ids as 32-bit integers instead of the ids."""
    return _read_documents(spark, path, _crc32, pa.int64(), "bigint").withColumnRenamed("value", "ids_crc32")
