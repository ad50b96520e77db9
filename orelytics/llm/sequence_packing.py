"""Packs documents into as few training sequences of fixed length as possible.

Every document becomes token ids and an end id. One that is longer than a
sequence is cut into whole sequences, of which the first may be shorter; no
other document is cut. Where a piece goes depends on its length alone:

1. Tasks encode their documents and number the pieces of each length.
2. The histogram of lengths gives the plan (:mod:`orelytics.llm.length_packing`).
   Its size depends on the sequence length, not on the number of documents.
3. With the pieces that earlier tasks have of a length, each piece knows its
   number in the corpus, and the plan says where that number goes.

A sequence is thus all pieces of one ``sequence_id`` in the order of ``offset``.

Defined results: a NULL or empty text is its end id alone; repeated rows are
packed each on its own, and so are rows without an id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType

from orelytics.llm.batches import text_pieces
from orelytics.llm.length_packing import plan_slots
from orelytics.llm.packed_ids import tokenizer_pieces
from orelytics.llm.splitting import encode_texts
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

# Counts per task and length that are sent to every task: 20 bytes each.
BROADCAST_ROWS = 1_000_000


def cut(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents with these numbers of ids: document, number in it,
    first id in it, and how many ids. All pieces but a document's first fill a sequence."""
    pieces = -(-sizes // length)
    document = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * length
    return (document, number, np.where(number > 0, first[document] + (number - 1) * length, 0),
            np.where(number > 0, length, first[document]))


def write_pieces(docs: DataFrame, tokenizer_file: str, path: str, length: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode and cut all texts. ``part`` is the task that a piece comes from,
    ``place`` its number among that task's pieces of the same length."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, dtype=np.int64)
        for rows, texts in text_pieces(batches, 1):
            ids, sizes = encode_texts(texts, tokenizer_pieces(tokenizer_json))
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            document, number, start, count = cut(sizes, length)
            order = np.argsort(count, kind="stable")
            per_length = np.bincount(count, minlength=length + 1)
            place = np.empty(len(count), dtype=np.int64)
            place[order] = np.arange(len(count)) - np.repeat(np.cumsum(per_length) - per_length, per_length)
            place += seen[count]
            seen += per_length
            bounds = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(id_type).take(pa.array(document)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(count),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))), pa.array(np.full(len(count), part, dtype=np.int32)),
                 pa.array(place)], names=["id", "piece", "start", "length", "ids", "part", "place"])

    id_sql = docs.schema[id_col].dataType.simpleString()
    (docs.select(id_col, text_col)
     .mapInArrow(pieces, f"id {id_sql}, piece int, start bigint, length bigint, ids array<int>, part int, place bigint").write.parquet(path))


def packed_sequences(docs: DataFrame, tokenizer_file: str, path: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per piece: ``id``, ``piece`` (its number in the document),
    ``start`` (the document's ids before it), ``length``, ``ids``, and where it
    goes: ``sequence_id`` and ``offset``. The encoded pieces are stored at ``path``."""
    write_pieces(docs, tokenizer_file, path, length, end_id, id_col, text_col)
    pieces = docs.sparkSession.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram, offsets = np.zeros(length + 1, dtype=np.int64), 0
    for row in counts.groupBy("length").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).collect():  # `length` rows at most
        histogram[row.length] = row.n
        offsets += row.parts
    slots = plan_slots(histogram)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in slots.place(lengths.to_numpy(), numbers.to_numpy())],
                                          names=["sequence_id", "offset"])

    # One row per task and length, ordered within a length.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if offsets <= BROADCAST_ROWS:  # else the pieces are shuffled to them
        before = F.broadcast(before)
    return (pieces.join(before, ["length", "part"])
            .select("id", "piece", "start", "length", "ids", place("length", F.col("before") + F.col("place")).alias("to"))
            .select("id", "piece", "start", "length", "ids", "to.sequence_id", "to.offset"))


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<u4")
    bounds = ids.offsets.to_numpy().tolist()
    return pa.array([zlib.crc32(values[first:after]) for first, after in zip(bounds, bounds[1:])], pa.int64())


def document_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens: every piece's place
    and the checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packed_sequences(read_table(spark, base_dir, "documents"), tokenizer_file, run_dir(spark, "sequences"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", _crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
