"""Groups the spelling variants of a corpus's words around their common form.

Words are counted in Spark; all later work is on distinct words, of which a
corpus has far fewer than texts. Two words are near if one inserted, deleted
or replaced code point turns one into the other.

Near words share at least two thirds of their letters in place: cut the
shorter word into three parts, and the edit touches one of them. Words are
grouped by the two other parts, for each choice, and the words of a group are
compared as rows of padded code-point matrices: a pair is near exactly if its
common prefix and common suffix together reach the longer length less one.
A group of more than ``TILE`` words is cut into tiles, and each pair of tiles is a
group of its own, so no task holds more than two tiles of one group.

Defined results: a NULL or empty text has no words; repeated rows count each
time; a word without near words has no form and is its own root. Texts of any
length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of one group that are compared in one task.
TILE = 512
# Code points compared at once.
COMPARED = 1 << 21


def lower_ascii(text: Column) -> Column:
    """The text with A-Z alone in lower case."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def count_words(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all long and frequent enough words."""
    return (words.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _part_keys(words: DataFrame) -> DataFrame:
    """Each word under the keys of the pairs that it can belong to: ``shorter``,
    the length of a pair's shorter word, ``changed``, the part that the edit
    touches, and ``shared``, the two other parts."""
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    third, rest = F.floor(F.col("shorter") / 3).cast("int"), F.length("word")
    last = F.col("shorter") - third * 2
    parts = F.array(F.substring("word", rest - (F.col("shorter") - third) + 1, F.col("shorter") - third),
                    F.concat(F.substring("word", F.lit(1), third), F.substring("word", rest - last + 1, last)),
                    F.substring("word", F.lit(1), third * 2))
    return words.select("word", "n", shorter).where("shorter > 0").select("word", "n", "shorter", F.posexplode(parts).alias("changed", "shared"))


def _tiles(keyed: DataFrame, tile: int) -> DataFrame:
    """Lists of words to compare: whole groups, or pairs of tiles of a large one."""
    key = ["shorter", "changed", "shared"]
    sizes = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / tile).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    placed = (keyed.join(sizes, key).withColumn("tiles", tiles).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    return (placed.groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.struct("word", "n", "own")).alias("words")).where(F.size("words") > 1)
            .select("shorter", "changed", (F.col("low") != F.col("high")).alias("across"), "words"))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points two rows have in common before they differ."""
    differ = np.ones((len(left), left.shape[1] + 1), dtype=bool)
    np.not_equal(left, right, out=differ[:, :-1])
    return differ.argmax(axis=1)


def _near_pairs(words: list[str], group: np.ndarray, tile: np.ndarray, across: np.ndarray, shorter: int,
                changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words of the same group. All words have ``shorter`` or
    one more code points. A pair is reported for one choice of parts only."""
    width = shorter + 1
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    left = np.frombuffer("".join([word.ljust(width, "\0") for word in words]).encode("utf-32-le"), dtype="<u4").reshape(-1, width)
    right = np.frombuffer("".join([word.rjust(width, "\0") for word in words]).encode("utf-32-le"), dtype="<u4").reshape(-1, width)[:, ::-1]
    third = shorter // 3
    found: list[np.ndarray] = [np.zeros((2, 0), dtype=np.int64)]
    first, apart = np.arange(len(words) - 1), 1
    while len(first):
        first = first[group[first] == group[np.minimum(first + apart, len(words) - 1)]]
        first = first[first + apart < len(words)]
        second = first + apart
        wanted = (np.minimum(lengths[first], lengths[second]) == shorter) & (~across[first] | (tile[first] != tile[second]))
        one, two = first[wanted], second[wanted]
        for at in range(0, len(one), max(1, COMPARED // width)):
            a, b = one[at:at + max(1, COMPARED // width)], two[at:at + max(1, COMPARED // width)]
            longer = np.maximum(lengths[a], lengths[b])
            prefix, suffix = np.minimum(_common(left[a], left[b]), longer), np.minimum(_common(right[a], right[b]), longer)
            part = np.where(prefix >= 2 * third, 2, np.where(suffix >= shorter - third, 0, 1))
            near = (prefix + suffix >= longer - 1) & (prefix < longer) & (part == changed[a])
            found.append(np.stack([a[near], b[near]]))
        apart += 1
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every near pair of ``words`` (word,
    n), both ways round."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shorter = batch.column(0).to_numpy()
            for length in np.unique(shorter):
                rows = batch.filter(pa.array(shorter == length))
                lists = rows.column(3)
                sizes = np.diff(lists.offsets.to_numpy())
                inside = lists.flatten()
                texts, n = inside.field("word").to_pylist(), inside.field("n").to_numpy()
                spread = [np.repeat(rows.column(i).to_numpy(zero_copy_only=False), sizes) for i in (1, 2)]
                one, two = _near_pairs(texts, np.repeat(np.arange(len(sizes)), sizes), inside.field("own").to_numpy(), spread[1],
                                       int(length), spread[0])
                word, near = np.concatenate([one, two]), np.concatenate([two, one])
                if len(word):
                    column = inside.field("word")
                    yield pa.RecordBatch.from_arrays([column.take(pa.array(word)), column.take(pa.array(near)), pa.array(n[near])],
                                                     names=["word", "near", "near_n"])

    return _tiles(_part_keys(words), tile).mapInArrow(compare, "word string, near string, near_n bigint")


def with_forms(words: DataFrame, path: str, factor: int = 5, tile: int = TILE) -> DataFrame:
    """Add to ``words`` (word, n): ``n_near``, how many words are near;
    ``form``, the most frequent near word (ties: the first in code-point order)
    if it is at least ``factor`` times as frequent, and its count ``form_n``;
    ``root``, where the word's form, that one's form and so on end.

    Counts grow by ``factor`` at every step to a form, so following them takes
    few steps, and each round doubles the steps taken. Intermediate tables go
    below ``path``.
    """
    spark = words.sparkSession
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = near_words(words, tile).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                       F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * factor
    (words.join(best, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
             F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")

    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    done = 0
    while True:
        steps.write.parquet(f"{path}/roots-{done}")
        steps = spark.read.parquet(f"{path}/roots-{done}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not steps.join(further, "root", "left_semi").take(1):
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        done += 1
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row with the document's id and ``word`` for every run of Latin letters
    of every text, A-Z in lower case."""
    return docs.select(id_col, F.explode(F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(LETTERS), F.lit(0))).alias("word"))
