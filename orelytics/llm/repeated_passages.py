"""Removal of passages that occur more than once in a corpus.

Every run of ``window`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes. Words covered by a window that also starts anywhere else
are removed, overlapping windows merging into maximal intervals.

Most windows are unique, and moving all their hashes would cost more than the
texts themselves. Each window therefore has an anchor, the smallest hash of
the short word runs inside it. Equal windows have equal anchors, and
neighbours mostly share theirs, so there are about fifteen times fewer
anchors than windows. Windows whose anchor occurs once are unique; only the
others' hashes are counted. A count of one also says where the single
occurrence is, so what comes back to a document is the list of its *unique*
anchors and windows, and no join meets a hash that many documents share.

Defined results: a NULL or empty text has no words, and a text shorter than a
window loses none. Repeated rows are copies of each other and lose all words
that a window covers. Other columns are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm.columns import sets_aside
from orelytics.llm.words import chunks, hash_words, window_hashes, word_spans
from orelytics.sources.tables import read_table


def _encoded(texts: pa.Array) -> list[bytes]:
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Smallest hash of the short runs inside each window."""
    run = max(1, window // 4)
    return _sliding_min(window_hashes(words, run), window - run + 1)


def _chunk_windows(texts: list[bytes], window: int):
    """For each chunk of texts: its range, spans of words, word counts, and of
    the windows that lie in one text their first word, text and hashes."""
    for first, after in chunks(texts):
        data, starts, ends, counts = word_spans(texts[first:after])
        words = hash_words(data, starts, ends)
        text = np.repeat(np.arange(after - first), counts)
        n = max(0, len(words) - window + 1)
        at = np.flatnonzero(text[:n] == text[window - 1:]) if n else np.zeros(0, dtype=np.int64)
        if len(at):
            anchors, hashes = _anchors(words, window)[at], window_hashes(words, window)[at]
        else:
            anchors = hashes = np.zeros(0, dtype=np.uint64)
        yield first, after, (data, starts, ends, counts), at, text[at], anchors, hashes


def _lists(values: list[np.ndarray], sizes: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, dtype=np.int64), *sizes]))]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *(v.view(np.int64) for v in values)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _listed(column: pa.ListArray, first: int, after: int) -> np.ndarray:
    """All values in the lists of some rows, sorted."""
    return np.sort(column[first:after].flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    if not len(listed):
        return np.zeros(len(values), dtype=bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _occurring_once(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Per document (``_id``), the list of its values that no other row has."""
    return (rows.groupBy(value).agg(F.count("*").alias("_n"), F.min("_id").alias("_id")).where("_n = 1")
            .groupBy("_id").agg(F.collect_list(value).alias(out)))


@sets_aside("_id", "_own_anchors", "_own_windows", "_result")
def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the words left, one
    space between them)."""

    @F.arrow_udf("array<bigint>")
    def anchor_list(texts: pa.Array) -> pa.Array:
        values, sizes = [], []
        for first, after, _, _, text, anchors, _ in _chunk_windows(_encoded(texts), window):
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            values.append(anchors[new])
            sizes.append(np.bincount(text[new], minlength=after - first))
        return _lists(values, sizes)

    @F.arrow_udf("array<bigint>")
    def shared_windows(texts: pa.Array, own_anchors: pa.Array) -> pa.Array:
        values, sizes = [], []
        for first, after, _, _, text, anchors, hashes in _chunk_windows(_encoded(texts), window):
            shared = ~_among(anchors, _listed(own_anchors, first, after))
            values.append(hashes[shared])
            sizes.append(np.bincount(text[shared], minlength=after - first))
        return _lists(values, sizes)

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def remove(texts: pa.Array, own_anchors: pa.Array, own_windows: pa.Array) -> pa.Array:
        totals, removed, kept_texts = [], [], []
        for first, after, spans, at, text, anchors, hashes in _chunk_windows(_encoded(texts), window):
            data, starts, ends, counts = spans
            repeated = ~(_among(anchors, _listed(own_anchors, first, after)) | _among(hashes, _listed(own_windows, first, after)))
            order = np.lexsort((hashes, text))  # windows that occur twice in one text
            twice = np.flatnonzero((hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1]))
            repeated[order[twice]] = repeated[order[twice + 1]] = True
            cover = np.zeros(len(starts) + window + 1, dtype=np.int64)
            cover[at[repeated]] += 1
            cover[at[repeated] + window] -= 1
            keep = np.cumsum(cover)[: len(starts)] == 0
            # Keep each word's bytes and the separator after it, as a space.
            edge = np.zeros(len(data) + 2, dtype=np.int8)
            edge[starts[keep]] += 1
            edge[ends[keep] + 1] -= 1
            spaced = data.copy()
            spaced[ends[keep]] = 32
            left = spaced[np.cumsum(edge, dtype=np.int8)[: len(data)].astype(bool)].tobytes()
            owner = np.repeat(np.arange(after - first), counts)
            sizes = np.bincount(owner[keep], weights=(ends - starts + 1)[keep], minlength=after - first).astype(np.int64)
            upto = np.cumsum(sizes).tolist()
            kept_texts += [left[end - size:max(end - 1, end - size)] for end, size in zip(upto, sizes.tolist())]
            totals.append(counts)
            removed.append(np.bincount(owner[~keep], minlength=after - first))
        none = [np.zeros(0, dtype=np.int64)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(none + totals)), pa.array(np.concatenate(none + removed)),
             pa.array(kept_texts, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept_text"])

    def once(rows: DataFrame, hashes: Column, out: str) -> DataFrame:
        return _occurring_once(rows.select(F.col(id_col).alias("_id"), F.explode(hashes).alias("_hash")), "_hash", out)

    def beside(rows: DataFrame, lists: DataFrame) -> DataFrame:
        return rows.join(lists, rows[id_col].eqNullSafe(lists["_id"]), "left").drop("_id")

    text = F.col(text_col)
    anchored = beside(docs, once(docs, anchor_list(text), "_own_anchors"))
    both = beside(anchored, once(anchored, shared_windows(text, F.col("_own_anchors")), "_own_windows"))
    return (both.withColumn("_result", remove(text, F.col("_own_anchors"), F.col("_own_windows")))
            .withColumns({name: F.col(f"_result.{name}") for name in ("n_words", "n_removed", "kept_text")})
            .drop("_own_anchors", "_own_windows", "_result"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated 35-word passages, and
    a digest of the text that is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
