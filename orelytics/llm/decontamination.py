"""Search for benchmark items inside training documents.

Texts are compared by their five-word shingles, weighted by length. A SimHash
fingerprint stands for several shingles in a row: each of its 64 bits is the
weighted vote of their hashes. An item is fingerprinted window by window, and
so is every place of a document.

A stretch of a document that is ``threshold`` similar to an item has lost at
most the rest of the item's weight. Each item's windows are as long as they can
be while such a loss can't touch all of them: one is left unchanged, and its
fingerprint with it. Fingerprints are looked up by blocks of their bits. Two
that differ in at most ``RADIUS`` bits agree in one of ``RADIUS + 1`` blocks, so
all of them are found.

Where one is found, the item is compared exactly with every stretch of the
document that has as many words, or fewer at the document's ends. The highest
similarity must reach ``threshold``.

Items travel to the tasks in blocks of at most ``block_items``; documents are
never shuffled.

Defined results: an item of one to four words is found where a text holds just
these words in a row. NULL or empty texts hold no items, and such items are in
no text. An item found several times in a document is reported once, where it
matches best; ``first_word`` is where the whole item would lie, judged by a
shingle that both have. Repeated rows are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm.columns import sets_aside
from orelytics.llm.words import chunks, hash_words, window_hashes, word_spans
from orelytics.sources.tables import read_table

SHINGLE = 5
# Most bits in which a document's fingerprint may differ from an item's.
RADIUS = 2
# Fingerprints of a document are made for so many places at once.
PLACES = 1 << 14


@dataclass
class Item:
    """A benchmark item: its distinct shingles in order, their weights, and
    the places of each, which are ``places[first:first + copies]``."""
    shingles: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    places: np.ndarray


def weighted_shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of every five words in a row, also across texts."""
    upto = np.concatenate([[0], np.cumsum(lengths)])
    return window_hashes(words, SHINGLE), upto[SHINGLE:] - upto[:-SHINGLE]


def read_item(words: np.ndarray, lengths: np.ndarray) -> Item:
    hashes, weights = weighted_shingles(words, lengths)
    shingles, first, copies = np.unique(hashes, return_index=True, return_counts=True)
    return Item(shingles, weights[first], np.cumsum(copies) - copies, copies, np.argsort(hashes, kind="stable"))


def fingerprints(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every ``size`` shingles in a row; ``size`` is a power of two."""
    heaviest = np.iinfo(np.int16).max // size
    votes = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int16) * 2 - 1
    votes *= np.minimum(weights, heaviest).astype(np.int16)[:, None]
    width = 1
    while width < size:
        votes = votes[:-width] + votes[width:]
        width *= 2
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


def window_size(item: Item, threshold: float) -> int:
    """The longest windows (in shingles) of which one is unchanged in
    everything that is ``threshold`` similar to the item."""
    # A shingle's weight is lost once, wherever its copies stand.
    shares = np.empty(len(item.places))
    shares[item.places] = np.repeat(item.weights / item.copies, item.copies)

    def least_loss(size: int) -> float:
        """The least weight that has a part in every window."""
        loss: list[float] = []
        for place, share in enumerate(shares.tolist()):
            loss.append(share + (min(loss[place - size:]) if place >= size else 0))
        return min(loss[-size:])

    size = 1
    while 2 * size <= len(shares) and least_loss(2 * size) > (1 - threshold) * shares.sum() * (1 + 1e-9):
        size *= 2
    return size


class Fingerprints:
    """Fingerprints of items' windows of one size, found by blocks of their bits."""

    def __init__(self, size: int, values: np.ndarray, owners: np.ndarray) -> None:
        self.size, self.blocks = size, []
        edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
        for low, high in zip(edges, edges[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << high - low) - 1)
            keys = values >> shift & mask
            order = np.argsort(keys, kind="stable")
            present = np.zeros(1 << min(high - low, 22), dtype=bool)
            present[keys & np.uint64(len(present) - 1)] = True
            self.blocks.append((shift, mask, present, keys[order], values[order], owners[order]))

    def near(self, shingles: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places whose fingerprints are within the radius of an item's, and the items."""
        for first in range(0, len(shingles) - self.size + 1, PLACES):
            part = slice(first, first + PLACES + self.size - 1)
            own = fingerprints(shingles[part], weights[part], self.size)
            for shift, mask, present, keys, values, owners in self.blocks:
                block = own >> shift & mask
                at = np.flatnonzero(present[block & np.uint64(len(present) - 1)])
                at, found = equal_keys(keys, block[at], at)
                near = np.bitwise_count(own[at] ^ values[found]) <= RADIUS
                yield first + at[near], owners[found[near]]


def equal_keys(keys: np.ndarray, wanted: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each equal pair of a wanted key and one of the sorted ``keys``: the
    wanted key's entry of ``at`` and the other's position."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    counts = high - low
    return np.repeat(at, counts), np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def best_match(item: Item, shingles: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """Highest weighted Jaccard similarity of the item and a stretch of a text
    that shares a shingle with it, and the first word where the item lies.
    It is 0 for a text without such a stretch, whose fingerprint is near by chance."""
    size, at = len(item.places), np.arange(len(shingles))
    order = np.argsort(shingles, kind="stable")
    again = shingles[order[1:]] == shingles[order[:-1]]
    before = np.full(len(at), -size)
    before[order[1:][again]] = order[:-1][again]
    # A stretch counts a shingle once, at its first copy: so do all that begin after the copy before
    # it. Stretches are numbered from the one that reaches only the text's first shingle.
    begins = np.maximum(before + size, at)

    def held(weights: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(begins, weights, len(at) + size) - np.bincount(at + size, weights, len(at) + size))

    known = np.minimum(np.searchsorted(item.shingles, shingles), len(item.shingles) - 1)
    common = item.shingles[known] == shingles
    if not common.any():
        return 0.0, 0
    shared = held(weights * common)
    alike = shared / (held(weights) + item.weights.sum() - shared + (shared == 0))
    at, known = at[common], known[common]
    lies = np.zeros(len(alike), dtype=bool)
    for copy in range(item.copies[known].max()):
        several = item.copies[known] > copy
        lies[at[several] - item.places[item.first[known[several]] + copy] + size - 1] = True
    best = int(np.argmax(np.where(lies, alike, -1)))
    return float(alike.max()), max(0, best - size + 1)


def leaks(text: Column, item_ids: pa.Array, item_texts: list[bytes], id_sql: str, threshold: float = 0.8) -> Column:
    """The items that a text holds, as an array of structs."""
    items: list[Item] = []
    rows, n_words = [], []
    windows: dict[int, list[tuple[np.ndarray, int]]] = {}
    phrases: dict[int, list[tuple[int, int]]] = {}
    for row, one in enumerate(item_texts):
        data, starts, ends, _ = word_spans([one])
        words = hash_words(data, starts, ends)
        if not len(words):
            continue
        item = read_item(words, ends - starts)
        if len(words) < SHINGLE:
            phrases.setdefault(len(words), []).append((int(window_hashes(words, len(words))[0]), len(items)))
        else:
            size = window_size(item, threshold)
            windows.setdefault(size, []).append((fingerprints(*weighted_shingles(words, ends - starts), size), len(items)))
        items.append(item)
        rows.append(row)
        n_words.append(len(words))
    indexes = [Fingerprints(size, np.concatenate([values for values, _ in found]), np.repeat([item for _, item in found], [len(values) for values, _ in found]))
               for size, found in windows.items()]
    exact = {size: (np.array([key for key, _ in sorted(found)], dtype=np.uint64), np.array([item for _, item in sorted(found)]))
             for size, found in phrases.items()}

    @F.arrow_udf(f"array<struct<item_id: {id_sql}, first_word: bigint, n_words: bigint, similarity: double>>")
    def search(texts: pa.Array) -> pa.Array:
        encoded = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
        matches = []
        for first, after in chunks(encoded):
            data, starts, ends, counts = word_spans(encoded[first:after])
            words, stops = hash_words(data, starts, ends), np.cumsum(counts)
            shingles, weights = weighted_shingles(words, ends - starts)

            def within(at: np.ndarray, item: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
                """Text, item and place of what lies inside one text."""
                text = np.searchsorted(stops, at, side="right")
                inside = at + size <= stops[text]
                return zip(text[inside].tolist(), item[inside].tolist(), (at - stops[text] + counts[text])[inside].tolist())

            found = set()
            for index in indexes:
                for at, item in index.near(shingles, weights):
                    found |= {(one, number) for one, number, _ in within(at, item, index.size + SHINGLE - 1)}
            for one, number in found:
                own = slice(stops[one] - counts[one], stops[one] - SHINGLE + 1)
                alike, place = best_match(items[number], shingles[own], weights[own])
                if alike >= threshold:
                    matches.append((first + one, number, place, alike))
            for size, (keys, owners) in exact.items():
                hashes = window_hashes(words, size)
                at, key = equal_keys(keys, hashes, np.arange(len(hashes)))
                places: dict[tuple[int, int], int] = {}
                for one, number, place in within(at, owners[key], size):
                    places.setdefault((one, number), place)
                matches += [(first + one, number, place, 1.0) for (one, number), place in places.items()]
        matches.sort()
        sizes = np.bincount(np.array([match[0] for match in matches], dtype=np.int64), minlength=len(texts))
        structs = pa.StructArray.from_arrays(
            [item_ids.take(pa.array([rows[match[1]] for match in matches], pa.int64())), pa.array([match[2] for match in matches], pa.int64()),
             pa.array([n_words[match[1]] for match in matches], pa.int64()), pa.array([match[3] for match in matches], pa.float64())],
            names=["item_id", "first_word", "n_words", "similarity"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), structs)

    return search(text)


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "leaks", block_items: int = 50_000) -> DataFrame:
    """Add the benchmark items (``item_id``, ``text``) that each text holds."""
    blocks = -(-items.count() // block_items)
    found = [F.array().cast(f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, first_word: bigint, "
                            "n_words: bigint, similarity: double>>")]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        texts = [text.encode() if text else b"" for text in part.column("text").to_pylist()]
        found.append(leaks(F.col(text_col), part.column("item_id").combine_chunks(), texts, items.schema["item_id"].dataType.simpleString()))
    return docs.withColumn(out_col, F.concat(*found))


@sets_aside("_leaks")
def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return with_leaks(docs, items, out_col="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for every document and benchmark item found in it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
