"""Severity of toxic language by ordinal regression.

A cumulative-link model says how likely a text is at least as severe as each
grade. All thresholds share one weight per word, and the expected severity is
the sum of these probabilities. Features are the distinct words of a text and
the beginnings of its words, so that inflected and compound forms share
weight, case and punctuation aside.

Labels only tell toxic from clean. Toxic training texts are graded 1 to 3 by
how many of the words that mark toxic texts they hold, in three groups of
about equal size. The model is fitted on at most ``max_rows`` labelled texts
(a bounded sample, chosen by a hash of the id); every text is scored.

Defined results: a NULL or empty text has no words and scores as such a text.
Repeated rows are scored each on their own. Without toxic labels every
severity is 0. Other columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orelytics.llm.columns import sets_aside
from orelytics.llm.words import PUNCTUATION, chunks, hash_words, mix, word_spans
from orelytics.sources.tables import read_table

GRADES = 3
# Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 5, 6, 7, 8)


def _features(texts: pa.Array):
    """For each chunk of texts: how many there are, and hashes of the words and
    word beginnings with the texts that have them."""
    encoded = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    for first, after in chunks(encoded):
        data, starts, ends, counts = word_spans(encoded[first:after], PUNCTUATION)
        owner = np.repeat(np.arange(after - first), counts)
        hashes, owners = [hash_words(data, starts, ends)], [owner]
        for size in BEGINNINGS:
            longer = ends - starts > size
            found = hash_words(data, starts[longer], starts[longer] + size)
            hashes.append(mix(found + np.uint64(size)))
            owners.append(owner[longer])
        yield after - first, np.concatenate(hashes), np.concatenate(owners)


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


@F.arrow_udf(T.ArrayType(T.LongType()))
def feature_set(texts: pa.Array) -> pa.Array:
    sizes, values = [np.zeros(1, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for count, hashes, owner in _features(texts):
        hashes, owner = _distinct(hashes, owner)
        sizes.append(np.bincount(owner, minlength=count))
        values.append(hashes.view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(values)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of every grade from 1 up, one column each."""
        return np.where(np.isinf(self.thresholds), 0.0, _sigmoid(scores[:, None] - self.thresholds))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, ridge: float = 0.05, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative logit model, by damped Newton steps."""
    rows, size = features.shape
    cuts = int(grades.max())
    # Row k of `above` picks the threshold over grade k, row k of `below` the one under it.
    above, below = np.eye(cuts + 1, cuts), np.eye(cuts + 1, cuts, -1)
    top, bottom = above[grades], below[grades]
    penalty = np.concatenate([np.zeros(cuts), np.full(size, ridge)])
    shares = np.cumsum(np.bincount(grades))[:-1] / rows
    found = np.concatenate([np.log(shares / (1 - shares)), np.zeros(size)])

    def parts(values: np.ndarray):
        scores = features @ values[cuts:]
        upper = np.where(grades < cuts, top @ values[:cuts] - scores, 40.0)
        lower = np.where(grades > 0, bottom @ values[:cuts] - scores, -40.0)
        return upper, lower, np.maximum(_sigmoid(upper) - _sigmoid(lower), 1e-12)

    def loss(values: np.ndarray) -> float:
        if np.any(np.diff(values[:cuts]) <= 0):
            return np.inf
        return -np.log(parts(values)[2]).sum() + 0.5 * (penalty * values ** 2).sum()

    for _ in range(steps):
        upper, lower, share = parts(found)
        up, low = _sigmoid(upper), _sigmoid(lower)
        d_up, d_low = up * (1 - up) / share, low * (1 - low) / share
        to_up = np.hstack([top, -features])
        to_low = np.hstack([bottom, -features])
        gradient = to_up.T @ d_up - to_low.T @ d_low - penalty * found
        curve_up, curve_low = d_up * (1 - 2 * up) - d_up ** 2, -d_low * (1 - 2 * low) - d_low ** 2
        cross = (to_up * (d_up * d_low)[:, None]).T @ to_low
        hessian = (to_up * curve_up[:, None]).T @ to_up + (to_low * curve_low[:, None]).T @ to_low + cross + cross.T
        move = np.linalg.solve(np.diag(penalty + 1e-6) - hessian, gradient)
        scale, now = 1.0, loss(found)
        while scale > 1e-4 and not loss(found + scale * move) < now:
            scale /= 2
        if scale <= 1e-4:
            break
        found = found + scale * move
        if np.abs(scale * move).max() < 1e-4:
            break
    return found[cuts:], found[:cuts]


def fit(words: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, max_features: int = 256, min_texts: int = 4) -> SeverityModel:
    """Learn from texts' distinct features (all in one array) and 0/1 labels."""
    none = SeverityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.full(GRADES, np.inf))
    if not toxic.any() or toxic.all():
        return none
    known, column = np.unique(words, return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    in_toxic = np.bincount(column, weights=toxic[row], minlength=len(known))
    in_all = np.bincount(column, minlength=len(known))
    share = toxic.mean()
    spread = np.sqrt(in_all * share * (1 - share))
    marks = np.where(in_all >= min_texts, (in_toxic - in_all * share) / np.maximum(spread, 1e-9), 0)
    chosen = np.sort(np.argsort(-np.abs(marks), kind="stable")[:max_features])
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    features = np.zeros((len(sizes), len(chosen)))
    features[row[used], place[column[used]]] = 1
    # Words found almost only in toxic texts grade them.
    telling = (in_toxic[chosen] >= 0.9 * in_all[chosen]) & (marks[chosen] > 4)
    held = features[:, telling].sum(axis=1)
    edges = np.quantile(held[toxic > 0], [1 / 3, 2 / 3])
    grades = np.where(toxic > 0, 1 + np.searchsorted(edges, held, side="left"), 0)
    grades = np.unique(grades, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(features, grades)
    return SeverityModel(known[chosen], weights, thresholds)


@sets_aside("_judged")
def with_severity(docs: DataFrame, model: SeverityModel, text: Column) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (more likely than not)."""
    possible = np.zeros(1 << 16, dtype=bool)  # low bits of the known features' hashes
    possible[model.features & np.uint64(0xFFFF)] = True

    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for count, hashes, owner in _features(texts):
            maybe = possible[hashes & np.uint64(0xFFFF)]
            hashes, owner = _distinct(hashes[maybe], owner[maybe])
            at = np.minimum(np.searchsorted(model.features, hashes), max(len(model.features) - 1, 0))
            known = model.features[at] == hashes if len(model.features) else np.zeros(len(hashes), dtype=bool)
            scores.append(np.bincount(owner[known], weights=model.weights[at[known]], minlength=count))
        likely = model.at_least(np.concatenate(scores))
        return pa.StructArray.from_arrays([pa.array(likely.sum(axis=1)), pa.array(likely[:, 0] >= 0.5)], names=["severity", "toxic"])

    return docs.withColumn("_judged", judge(text)).withColumns(
        {"severity": F.col("_judged.severity"), "toxic": F.col("_judged.toxic")}).drop("_judged")


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> SeverityModel:
    """Fit on at most ``max_rows`` labelled documents."""
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("_labelled"))
              .agg(F.max("toxic").alias("_toxic")).orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_rows))
    rows = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
            .select("_toxic", feature_set(F.lower("text")).alias("words")).toArrow())
    words = rows.column("words").combine_chunks()
    sizes = np.diff(words.offsets.to_numpy()) if len(words) else np.zeros(0, dtype=np.int64)
    return fit(words.flatten().to_numpy().view(np.uint64), sizes, rows.column("_toxic").to_numpy())


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, base_dir, "labels").select("doc_id", "toxic"))
    return with_severity(docs, model, F.lower("text")).select("doc_id", "severity", "toxic")
