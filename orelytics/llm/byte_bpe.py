"""Byte-level BPE encoding of a text column, and decoding of its ids.

The vocabulary is a rank file: one token per line as base64 text and its rank.
The file's bytes (about a megabyte) travel inside the function that tasks run,
so executors need no copy of it on their disks.

Defined results: a NULL or empty text has no ids; repeated rows are encoded
each on its own; every other column is kept. A very long text is split and
merged like any other, by itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from orelytics.llm.batches import with_text_columns
from orelytics.llm.splitting import PieceCache, encode_texts
from orelytics.sources.tables import read_table

TOKENS = StructType([StructField("ids", ArrayType(IntegerType())), StructField("ends", ArrayType(IntegerType()))])
# Splits nothing: pieces arrive already split.
_WHOLE = r"(?s:.+)"


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


@lru_cache(maxsize=2)
def _pieces(vocabulary: bytes) -> PieceCache:
    encoding = tiktoken.Encoding("ranks", pat_str=_WHOLE, mergeable_ranks=_ranks(vocabulary), special_tokens={})
    return PieceCache(lambda pieces: [encoding.encode_ordinary(piece) for piece in pieces])


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in id order, and where each token begins in them."""
    ranks = _ranks(vocabulary)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _encoded(texts: list[str], vocabulary: bytes) -> pa.StructArray:
    ids, sizes = encode_texts(texts, _pieces(vocabulary))
    _, begins = _token_bytes(vocabulary)
    upto = np.concatenate([[0], np.cumsum(np.diff(begins)[ids])])
    first = np.cumsum(sizes) - sizes
    ends = (upto[1:] - np.repeat(upto[first], sizes)).astype(np.int32)
    return pa.StructArray.from_arrays([_lists(ids, sizes), _lists(ends, sizes)], names=TOKENS.names)


def with_tokens(docs: DataFrame, rank_file: str, text_col: str = "text", tokens_col: str = "tokens",
                decoded_col: str | None = None) -> DataFrame:
    """Add a struct column: ``ids``, and ``ends``, the byte offset in the UTF-8
    text at which each token ends. ``decoded_col`` asks for a column with the bytes
    that the ids stand for as well, as :func:`with_decoded` gives it, made while a
    text's ids are at hand."""
    vocabulary = Path(rank_file).read_bytes()
    added = [StructField(tokens_col, TOKENS)] + ([StructField(decoded_col, BinaryType())] if decoded_col else [])

    def encode(rows: pa.RecordBatch, texts: list[str]) -> list[pa.Array]:
        tokens = _encoded(texts, vocabulary)
        return [tokens, pa.array(_decoded(tokens, vocabulary), type=pa.binary())] if decoded_col else [tokens]

    return with_text_columns(docs, text_col, StructType(added), lambda: encode)


def _decoded(tokens: pa.StructArray, vocabulary: bytes) -> Iterator[bytes]:
    data, begins = _token_bytes(vocabulary)
    ids_of, ends_of = tokens.field("ids"), tokens.field("ends")
    for row in range(len(tokens)):
        ids, ends = ids_of[row].values, ends_of[row].values
        if not ids:
            yield b""
            continue
        ids, ends = ids.to_numpy(), ends.to_numpy()
        starts = np.concatenate([[0], ends[:-1]])
        source = np.repeat(begins[ids] - starts, ends - starts)
        source += np.arange(len(source))
        yield data[source].tobytes()


def with_decoded(docs: DataFrame, rank_file: str, tokens_col: str = "tokens", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that a column written by :func:`with_tokens` stands for.

    The kept offsets say where each token's bytes go, so all tokens of a text
    are copied in one indexed read of the vocabulary.
    """
    vocabulary = Path(rank_file).read_bytes()

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        return pa.array(_decoded(tokens, vocabulary), type=pa.binary())

    return docs.withColumn(out_col, decode(F.col(tokens_col)))


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of
    the ids and of the decoded bytes, one row per document."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = with_tokens(docs, rank_file, decoded_col="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
