"""Token files: documents' ids in the fewest bits that hold the vocabulary.

A token file set is a Parquet folder written in ascending document order. One
row is a block of whole documents: their ids bit-packed back to back, the
block's place in its shard, and where each document's ids lie in the block.
Any document or block can be read without the others, by a pushed-down filter
on the shard and block, and numpy unpacks a block at once. Parquet carries the
blocks, so every store that Spark reaches can hold them.

Defined results: a NULL or empty text has only the end id. Rows with equal
document ids follow each other in the order of their texts; a NULL id comes
first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from orelytics.llm.splitting import PieceCache, encode_texts
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

# A block closes once it holds this many ids.
BLOCK_IDS = 1 << 16


def id_bits(vocabulary_size: int) -> int:
    """Bits that the largest id needs."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest first. 64 ids fill ``bits`` whole
    64-bit words, so ids are packed column by column over groups of 64."""
    groups = -(-len(ids) // 64)
    padded = np.zeros(groups * 64, dtype=np.uint64)
    padded[: len(ids)] = ids
    lanes = np.ascontiguousarray(padded.reshape(groups, 64).T)
    words = np.zeros((bits, groups), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` wrote."""
    groups = -(-count // 64)
    words = np.frombuffer(data.ljust(groups * bits * 8, b"\0"), dtype="<u8").reshape(groups, bits).T
    lanes = np.empty((groups, 64), dtype=np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        lanes[:, i] = value & mask
    return lanes.reshape(-1)[:count]


def byte_letters() -> dict[int, int]:
    """The letter that byte-level tokenizers write for each byte: itself if it
    is printable in Latin-1, else the next one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + place for place, byte in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer_pieces(tokenizer_json: str) -> PieceCache:
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(tokenizer_json).model, byte_letters()

    def merge(pieces: list[str]) -> list[list[int]]:
        # Pieces are split already, so they go straight to the tokenizer's model.
        return [[token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(letters))] for piece in pieces]

    return PieceCache(merge)


def _vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> None:
    """Encode every text, close it with ``end_id`` and write the packed blocks.

    Texts are sorted before they are encoded: each is encoded once, and the
    shuffle moves compressed text. The tokenizer must split texts by the
    byte-level pattern of :mod:`orelytics.llm.splitting`; it encodes each
    distinct piece of a batch once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = id_bits(_vocabulary_size(tokenizer_json))
    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, position = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, sizes = encode_texts([text or "" for text in batch.column(1).to_pylist()], tokenizer_pieces(tokenizer_json))
            closes = np.cumsum(sizes)
            ids = np.insert(ids, closes, end_id)
            sizes = sizes + 1
            begins = np.cumsum(sizes) - sizes
            first = 0
            while first < len(sizes):
                after = int(np.searchsorted(begins, begins[first] + BLOCK_IDS, side="left"))
                after = max(after, first + 1)
                count = int(sizes[first:after].sum())
                documents = pa.StructArray.from_arrays(
                    [batch.column(0)[first:after].cast(id_type), pa.array(begins[first:after] - begins[first], pa.int64()),
                     pa.array(sizes[first:after], pa.int64())], names=["id", "offset", "n_ids"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([position], pa.int64()),
                     pa.array([count], pa.int64()), pa.array([bits], pa.int32()),
                     pa.array([pack(ids[begins[first]:begins[first] + count], bits)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, after - first], pa.int32()), documents)],
                    names=["shard", "block", "position", "n_ids", "bits", "data", "documents"])
                block, position, first = block + 1, position + count, after

    id_sql = docs.schema[id_col].dataType.simpleString()
    (docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
     .mapInArrow(blocks, "shard int, block int, position bigint, n_ids bigint, bits int, data binary, "
                         f"documents array<struct<id: {id_sql}, offset: bigint, n_ids: bigint>>")
     .write.parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file set, ``start`` being how many ids of the
    whole set come before the block. Only one row per shard is ordered."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("position")).drop("before")


def block_checksums(blocks: DataFrame) -> DataFrame:
    """Unpack blocks and give every document's place, length and CRC-32 of its
    ids as little-endian 32-bit integers."""
    id_type = blocks.schema["documents"].dataType.elementType["id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, bits, data, documents in zip(*(batch.column(i) for i in range(5))):
                ids = unpack(data.as_py(), count.as_py(), bits.as_py()).astype("<u4")
                inside = documents.values
                offsets, sizes = inside.field("offset").to_numpy(), inside.field("n_ids").to_numpy()
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(offsets.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [inside.field("id"), pa.array(offsets + start.as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["id", "start", "n_ids", "crc32"])

    return (blocks.select("start", "n_ids", "bits", "data", "documents")
            .mapInArrow(read, f"id {id_type.simpleString()}, start bigint, n_ids bigint, crc32 bigint"))


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Write the token files of all documents and read every document back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or run_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file, path)
    found = block_checksums(read_blocks(spark, path))
    return found.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))
