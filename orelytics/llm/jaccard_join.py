"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Every text becomes its set of five-word shingles. Equal sets are one class,
   whatever their number, and only classes are compared.
2. MinHash values grouped in bands put similar sets into common buckets (a
   pair at the threshold shares none with a chance of one in ten million).
3. In a bucket, pairs compare their MinHash values a few at a time. A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold falls below ``TOLERANCE``.
4. The pairs left link sets to clusters. All pairs of a cluster are verified
   exactly on their shingles.

Buckets and clusters of any size are cut into blocks, and pairs of blocks are
separate pieces of work, so no task holds a whole large group. Pairs exist
only inside tasks: out come link counts and one edge per set.

Defined results: a text of one to four words is one shingle. A NULL or empty
text is similar to nothing. Equal rows are copies of each other. Sets are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm.components import connected_components
from orelytics.llm.words import WORD_BASE, chunks, hash_words, mix, stretch_hashes, word_spans
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

SHINGLE = 5
BANDS, BAND_ROWS = 30, 4
HASHES = BANDS * BAND_ROWS
TOLERANCE = 1e-5
# Most sets of a bucket or cluster in one block.
BLOCK = 192
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: their distinct shingles, sorted within each
    text, and how many each text has."""
    for first, after in chunks(texts):
        data, starts, ends, counts = word_spans(texts[first:after])
        words = hash_words(data, starts, ends)
        owner = np.repeat(np.arange(after - first), counts)
        begins = np.cumsum(counts) - counts
        at = np.arange(len(words))
        stop = (begins + counts)[owner]
        at = at[(at + SHINGLE <= stop) | (at == begins[owner])]
        hashes, owner = mix(stretch_hashes(words, at, np.minimum(at + SHINGLE, stop[at]), WORD_BASE)), owner[at]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.bincount(owner[new], minlength=after - first)


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    ends = np.cumsum(sizes)
    return mix(stretch_hashes(hashes, ends - sizes, ends, WORD_BASE) + sizes.astype(np.uint64))


def _binary(values: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in values]


def _encoded(texts: pa.Array) -> list[bytes]:
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Set key, band keys and one byte of every MinHash value per text that has words."""

    @F.arrow_udf("struct<key: bigint, bands: array<bigint>, signs: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        keys, bands, signs, empty = [], [], [], []
        for hashes, sizes in shingle_sets(_encoded(texts)):
            filled = np.flatnonzero(sizes)
            lowest = np.zeros((len(sizes), HASHES), dtype=np.uint64)
            if len(filled):
                begins = (np.cumsum(sizes) - sizes)[filled]
                for i, factor in enumerate(_FACTORS):
                    lowest[filled, i] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), begins)
            keys.append(set_keys(hashes, sizes))
            empty.append(sizes == 0)
            band = np.zeros((len(sizes), BANDS), dtype=np.uint64)
            for i in range(BAND_ROWS):
                band = mix(band + lowest[:, i::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 40))
            bands.append(band)
            signs += _binary((lowest & np.uint64(255)).astype(np.uint8))
        if not keys:
            return pa.array([], pa.struct([("key", pa.int64()), ("bands", pa.list_(pa.int64())), ("signs", pa.binary())]))
        flat = np.concatenate(bands)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * BANDS), pa.array(flat.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), lists, pa.array(signs, pa.binary())],
                                          names=["key", "bands", "signs"], mask=pa.array(np.concatenate(empty)))

    return docs.select(F.col(id_col).alias("id"), sketch(text_col).alias("sketch")).select("id", "sketch.*")


def fewest_matches(threshold: float, step: int) -> list[int]:
    """After each ``step`` compared values, how many must match for the
    posterior chance of reaching the threshold to stay above the tolerance.

    With a uniform prior, the chance after ``m`` matches in ``n`` is that of at
    most ``m`` successes in ``n + 1`` trials at the threshold.
    """
    rate = threshold + (1 - threshold) / 256  # one byte also matches by chance
    needed = []
    for n in range(step, HASHES + 1, step):
        chance, m = 0.0, 0
        while (chance := chance + comb(n + 1, m) * rate ** m * (1 - rate) ** (n + 1 - m)) < TOLERANCE:
            m += 1
        needed.append(m)
    return needed


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches cut so that rows with one key, which follow each other, stay together."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if len(keys) and keys[0] != keys[-1] else 0
        if last:
            yield rest.slice(0, last).combine_chunks()
            rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def in_blocks(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the members of large groups into pairs of blocks: ``work`` names
    the pair, ``side`` the member's block, ``cross`` whether they differ."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    dealt = members.withColumn("side", F.pmod(F.xxhash64("key"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (dealt.withColumn("work", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other")))
            .withColumn("cross", F.col("side") != F.col("other")))


def _pairs(work: np.ndarray, side: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare: all within a block, or across two."""
    change = np.flatnonzero(np.diff(work)) + 1
    ends = np.repeat(np.append(change, len(work)), np.diff(np.concatenate([[0], change, [len(work)]])))
    counts = ends - np.arange(len(work)) - 1
    upto = np.concatenate([[0], np.cumsum(counts)])
    first = 0
    while first < len(work):
        after = max(first + 1, int(np.searchsorted(upto, upto[first] + most, side="right")) - 1)
        left = np.repeat(np.arange(first, after), counts[first:after])
        yield left, left + 1 + np.arange(len(left)) - np.repeat(upto[first:after] - upto[first], counts[first:after])
        first = after


def _roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Smallest row that each row is linked to, directly or through others."""
    roots = np.arange(count)
    while True:
        lower = np.minimum(roots[left], roots[right])
        before = roots.copy()
        np.minimum.at(roots, left, lower)
        np.minimum.at(roots, right, lower)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def candidate_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges ``a``, ``b`` between set keys that may be similar, one or so per set and bucket."""
    step = 8
    needed = fewest_matches(threshold, step)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "work"):
            keys, work, side = (table.column(name).to_numpy() for name in ("key", "work", "side"))
            cross = table.column("cross").to_numpy()
            signs = np.frombuffer(b"".join(table.column("signs").to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
            lefts, rights = [], []
            for left, right in _pairs(work, side):
                meet = ~cross[left] | (side[left] != side[right])
                left, right = left[meet], right[meet]
                matches = np.zeros(len(left), dtype=np.int16)
                for i, fewest in enumerate(needed):
                    part = slice(i * step, (i + 1) * step)
                    matches += (signs[left, part] == signs[right, part]).sum(axis=1, dtype=np.int16)
                    alive = matches >= fewest
                    left, right, matches = left[alive], right[alive], matches[alive]
                lefts.append(left)
                rights.append(right)
            roots = _roots(np.concatenate(lefts), np.concatenate(rights), len(keys))
            linked = np.flatnonzero(roots != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[roots[linked]])], names=["a", "b"])

    places = sets.select("key", F.explode("bands").alias("band")).distinct()
    sizes = places.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = places.join(sizes, "band").join(sets.groupBy("key").agg(F.first("signs").alias("signs")), "key")
    return (_dealt(in_blocks(members, "band", "size"), "key", "work", "side", "cross", "signs")
            .mapInArrow(prune, "a bigint, b bigint").distinct())


def _dealt(members: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``work`` together, by key: then the first row of a
    cluster is its smallest key, whichever bucket or block it is seen in, and
    repeated edges fall together."""
    return members.select(*columns).repartition("work").sortWithinPartitions("work", "key")


def _shared(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by products of 0/1 matrices over
    the shingles that several sets have."""
    flat = np.concatenate(shingles)
    owner = np.repeat(np.arange(len(shingles)), [len(one) for one in shingles])
    _, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    several = counts[column] > 1
    column, owner = place[column[several]], owner[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(shingles), len(shingles)), dtype=np.float64)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(shingles), width), dtype=np.float32)
        present[owner[low:high], column[low:high] - first] = 1
        shared += present @ present.T
    return shared


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per set key and block: similar documents in the other sets (``links``)
    and a smallest linked key (``root``)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "work"):
            work, keys = table.column("work").to_numpy(), table.column("key").to_numpy()
            side, cross, copies = (table.column(name).to_numpy() for name in ("side", "cross", "copies"))
            shingles = table.column("shingles")
            edges = np.concatenate([[0], np.flatnonzero(np.diff(work)) + 1, [len(work)]])
            links, roots = np.zeros(len(work), dtype=np.int64), np.arange(len(work))
            chosen = np.zeros(len(work), dtype=bool)
            for first, after in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows = first + np.sort(np.unique(keys[first:after], return_index=True)[1])  # repeated rows came twice
                sets = [np.frombuffer(shingles[row].as_py(), dtype=np.uint64) for row in rows.tolist()]
                sizes = np.array([len(one) for one in sets])
                shared = _shared(sets)
                alike = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9
                np.fill_diagonal(alike, False)
                if cross[first]:
                    alike &= side[rows][:, None] != side[rows]
                links[rows] = alike @ copies[rows]
                left, right = np.nonzero(alike)
                roots[rows] = rows[_roots(left, right, len(rows))]
                chosen[rows] = links[rows] > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), pa.array(links[chosen]), pa.array(keys[roots[chosen]])],
                                             names=["key", "links", "root"])

    return (_dealt(in_blocks(members, "component", "size"), "key", "work", "side", "cross", "copies", "shingles")
            .mapInArrow(verify, "key bigint, links bigint, root bigint"))


def near_duplicates(docs: DataFrame, path: str, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``class_id``, the smallest id of the documents it
    is linked to directly or through others, and ``n_links``, how many other
    documents are at least ``threshold`` similar to it. Tables between the
    steps are written below ``path``."""
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    @F.arrow_udf("struct<key: bigint, shingles: binary>")
    def shingles_of(texts: pa.Array) -> pa.Array:
        keys, sets = [np.zeros(0, dtype=np.uint64)], []
        for hashes, sizes in shingle_sets(_encoded(texts)):
            keys.append(set_keys(hashes, sizes))
            sets += [part.tobytes() for part in np.split(hashes, np.cumsum(sizes)[:-1])]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(sets, pa.binary())], names=["key", "shingles"])

    sketched = kept(sketches(docs, id_col, text_col), "sketches")
    sets = sketched.where("key is not null")
    clusters = connected_components(candidate_edges(sets, threshold), f"{path}/candidates").withColumnRenamed("node", "key")
    classes = sets.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    clustered = clusters.join(classes, "key").join(sizes, "component")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    members = (clustered.join(texts, clustered["id"].eqNullSafe(texts["_id"]))
               .withColumn("_set", shingles_of("_text")).where(F.col("_set.key") == F.col("key")).withColumn("shingles", F.col("_set.shingles")))
    links = kept(verified_links(members, threshold), "links")
    groups = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")), f"{path}/classes")
    found = (classes.join(groups.withColumnRenamed("node", "key"), "key", "left")
             .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    first = found.groupBy("component").agg(F.min("id").alias("class_id"))
    found = found.join(first, "component").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_class(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose id is the smallest of their class. Rows that share
    an id go only if every one of them belongs to another's class."""
    found = near_duplicates(docs, path, id_col=id_col, text_col=text_col)
    others = found.groupBy(id_col).agg(F.bool_and(F.col("class_id") != F.col(id_col)).alias("_other")).where("_other")
    return docs.join(others.select(id_col), id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"), run_dir(spark, "near-duplicates"))
