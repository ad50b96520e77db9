"""Quality scores learned from labelled documents.

A document is described by a few statistics of its text. Random Fourier
features turn them into a Gaussian kernel machine that is linear, so ridge
regression needs only the normal equations: every partition sums its own, and
Spark adds them cell by cell. Isotonic regression on labelled documents that
the ridge didn't see turns raw scores into probabilities.

What reaches the driver (a few thousand sums) doesn't grow with the data.

Defined results: a NULL text counts as empty; empty texts are scored too.
Several labels of one document are averaged, NULL labels ignored. Without any
labels every score is 0.5. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orelytics.llm.columns import sets_aside
from orelytics.llm.words import chunks, hash_words, window_hashes, word_spans
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

STATISTICS = ("log_words", "word_length", "capitals", "symbols", "stops", "digits", "distinct_words", "repeated_triples",
              "words_per_line")
_CLASSES = [np.isin(np.arange(256), list(characters)) for characters in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>{}[]\\^~_=+@", b"!?", b"0123456789", b"\n")]


def _distinct(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """How many distinct values each owner has."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=count)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of :data:`STATISTICS` per text."""
    found = [np.zeros((0, len(STATISTICS)))]
    for first, after in chunks(texts):
        count = after - first
        data, starts, ends, words = word_spans(texts[first:after])
        hashes = hash_words(data, starts, ends)
        owner = np.repeat(np.arange(count), words)
        begins = np.cumsum([1, *(len(text) + 1 for text in texts[first:after - 1])])
        size = np.bincount(owner, weights=ends - starts, minlength=count)
        capitals, symbols, stops, digits, lines = (np.add.reduceat(table[data], begins, dtype=np.int64) for table in _CLASSES)
        triples = window_hashes(hashes, 3)
        whole = owner[: len(triples)] == owner[2:] if len(triples) else np.zeros(0, dtype=bool)
        n_triples = np.bincount(owner[: len(triples)][whole], minlength=count)
        some, full = np.maximum(words, 1), np.maximum(size, 1)
        found.append(np.column_stack([
            np.log1p(words), size / some, capitals / full, symbols / full, stops / full, digits / full,
            _distinct(owner, hashes, count) / some ** 0.9,
            1 - _distinct(owner[: len(triples)][whole], triples[whole], count) / np.maximum(n_triples, 1) * (n_triples > 0),
            np.log1p(words / np.maximum(lines, 1))]))
    return np.concatenate(found)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pa.Array) -> pa.Array:
    values = text_statistics([text or b"" for text in texts.cast(pa.binary()).to_pylist()])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


@dataclass
class QualityModel:
    """Scaling and random projection of the statistics, ridge weights, and the
    calibration curve from raw scores to probabilities."""
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(statistics)), waves])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the products of all features, and of features and labels."""
    size = len(model.phases) + 1
    upper = np.triu_indices(size)

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, targets = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            features = model.features(_matrix(batch.column(0)))
            products += features.T @ features
            targets += features.T @ batch.column(1).to_numpy()
        cells = np.concatenate([products[upper], targets])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["cell", "value"])

    sums = rows.select("statistics", "label").mapInArrow(partition_sums, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    cells = np.zeros(len(upper[0]) + size)
    for cell, value in sums.collect():
        cells[cell] = value
    products = np.zeros((size, size))
    products[upper] = cells[: len(upper[0])]
    return products + np.triu(products, 1).T, cells[len(upper[0]):]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Nearest non-decreasing sequence, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, count = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += count
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def with_scores(docs: DataFrame, model: QualityModel, out_col: str = "score") -> DataFrame:
    """Add the calibrated score of rows with a ``statistics`` column."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(np.interp(model.raw_scores(_matrix(statistics)), model.raw, model.probability))

    return docs.withColumn(out_col, score("statistics"))


def fit(fitting: DataFrame, calibrating: DataFrame, n_features: int = 128, width: float = 3.0, ridge: float = 1e-3,
        seed: int = 7) -> QualityModel:
    """Learn from rows of ``statistics`` and ``label`` (0 to 1)."""
    moments = fitting.agg(*(F.struct(F.avg(F.get("statistics", F.lit(i))), F.stddev_pop(F.get("statistics", F.lit(i))))
                            for i in range(len(STATISTICS)))).first()
    mean, scale = (np.array([moment[k] or 0.0 for moment in moments]) for k in (0, 1))
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(scale > 0, scale, 1), random.normal(size=(len(STATISTICS), n_features)) / width,
                         random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))
    products, targets = _normal_equations(fitting, model)
    model.weights = np.linalg.solve(products + (ridge * products[0, 0] / n_features + 1e-9) * np.eye(len(products)), targets)

    @F.arrow_udf("int")
    def step(statistics: pa.Array) -> pa.Array:
        return pa.array(np.round(np.clip(model.raw_scores(_matrix(statistics)), -1, 2) * 400).astype(np.int32))

    steps = calibrating.groupBy(step("statistics").alias("step")).agg(F.avg("label"), F.count("*")).collect()
    if steps:
        curve = np.array(sorted(map(tuple, steps)), dtype=float)
        model.raw, model.probability = curve[:, 0] / 400, isotonic(curve[:, 1], curve[:, 2])
    return model


def fold(doc_id: Column) -> Column:
    """Which quarter of the documents one belongs to: 0 to 3."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4))


def learn(docs: DataFrame, labels: DataFrame, path: str) -> tuple[QualityModel, DataFrame]:
    """The model, and the documents' ``statistics`` and ``fold``, which are
    written to ``path`` so that texts are read once.

    Quarter 2 is held out: its labels are never used. The ridge learns from
    quarters 0 and 1, the calibration from quarter 3.
    """
    docs.select("doc_id", statistics_of("text").alias("statistics"), fold(F.col("doc_id")).alias("fold")).write.parquet(path)
    described = docs.sparkSession.read.parquet(path)
    marks = (labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("_labelled"))
             .agg(F.avg("quality").alias("label")))
    labelled = described.where("fold <> 2").join(marks, F.col("doc_id") == F.col("_labelled"))
    return fit(labelled.where("fold < 2"), labelled.where("fold = 3")), described


@sets_aside("statistics", "_score")
def good_documents(docs: DataFrame, labels: DataFrame, path: str, least: float = 0.7) -> DataFrame:
    """The documents that score at least ``least``."""
    model, _ = learn(docs, labels, path)
    scored = with_scores(docs.withColumn("statistics", statistics_of("text")), model, "_score")
    return scored.where(F.col("_score") >= least).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with labels of three quarters known."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    model, described = learn(read_table(spark, base_dir, "documents"), labels, run_dir(spark, "quality-statistics"))
    return with_scores(described, model).select(
        "doc_id", (F.col("fold") == 2).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
