"""Deletion of repeated runs of lines, keeping the first copy of each.

A stretch of lines counts as a copy if it holds ``min_chars`` characters and
stands earlier in the corpus too: a short line such as a closing brace goes
only as part of a longer repeated run.

Only the shortest such stretches are compared: from each line on, and back from
each line. Any line of a longer repeated run lies in one of them inside the
run, so all of it goes. Prefix doubling names them: a line is named by its
hash, 2, 4, 8... lines by the names of their halves, and a stretch of any
length by the names of the longest such parts in turn. Equal names are equal
lines. Of these the stretch that comes first in the corpus stays and the later
copies go; overlapping copies merge. A run never crosses a document, so names
are built inside each row and only they are shuffled, once.

Defined results: documents are ordered by id, then by a hash of the text.
Equal rows (same id and text) count as one document and keep the same lines.
A NULL text stays NULL and has no lines. Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm.columns import let, sets_aside
from orelytics.sources.tables import read_table

# A stretch is coded by its first line, shifted by so many bits, and its last line.
_BITS = 31


def _shortest_stretches(lines: Column, min_chars: int, backwards: bool) -> Column:
    """Code and name of the shortest stretch from each line on that holds
    ``min_chars``. If the lines come ``backwards``, names differ, codes count
    from the other end, and only stretches that no first line gives are returned."""
    def double(levels: Column, _: Column) -> Column:
        # Once all stretches of a level are long enough, longer ones are of no use.
        runs, width = levels[0]["runs"], levels[0]["width"]
        count = F.when(F.exists(runs, lambda run: run["chars"] < min_chars), F.greatest(F.size(runs) - width, F.lit(0))).otherwise(0)
        longer = F.zip_with(F.slice(runs, 1, count), F.slice(runs, width + 1, count), lambda left, right: F.struct(
            F.xxhash64(left["name"], right["name"]).alias("name"), (left["chars"] + right["chars"]).alias("chars")))
        return F.concat(F.array(F.struct((width * 2).alias("width"), longer.alias("runs"))), levels)

    def extend(state: Column, level: Column) -> Column:
        part = F.get(level["runs"], state["last"])
        return F.when(state["chars"] + part["chars"] < min_chars, F.struct(
            (state["last"] + level["width"]).alias("last"), (state["chars"] + part["chars"]).alias("chars"),
            F.xxhash64(state["name"], part["name"]).alias("name"))).otherwise(state)

    def reach(levels: Column) -> Column:
        single = F.element_at(levels, -1)["runs"]

        def from_line(line: Column, i: Column) -> Column:
            def finish(state: Column) -> Column:
                end, last = F.get(single, state["last"]), F.size(single) - 1
                first, after = (last - state["last"], last - i) if backwards else (i, state["last"])
                # Still long enough without its last line, it isn't the shortest from its first line on.
                chars = state["chars"] + end["chars"] - (line["chars"] if backwards else 0)
                return F.struct((F.shiftleft(first.cast("long"), _BITS) + after).alias("code"),
                                F.xxhash64(state["name"], end["name"]).alias("name"), (chars >= min_chars).alias("compare"))

            start = F.struct(i.alias("last"), F.lit(0).cast("long").alias("chars"), F.lit(int(backwards)).cast("long").alias("name"))
            return F.aggregate(levels, start, extend, finish)

        return F.transform(single, from_line)

    single = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("name"), F.length(line).cast("long").alias("chars")))
    doublings = F.slice(F.array(*(F.lit(i) for i in range(1, 32))), 1, F.ceil(F.log2(F.size(lines))).cast("int"))
    return F.filter(F.aggregate(doublings, F.array(F.struct(F.lit(1).alias("width"), single.alias("runs"))), double, reach),
                    lambda run: run["compare"])


def _line_stretches(lines: Column, min_chars: int) -> Column:
    """Code and name of every stretch that must be compared."""
    return F.concat(_shortest_stretches(lines, min_chars, False), _shortest_stretches(F.reverse(lines), min_chars, True))


def _covered(copies: Column) -> Column:
    """The lines of the coded stretches. None lies inside another, so in order
    of their first lines each adds what follows the last line before."""
    def last(code: Column) -> Column:
        return code.bitwiseAND(F.lit((1 << _BITS) - 1))

    def added(code: Column, i: Column) -> Column:
        first = F.greatest(F.shiftright(code, _BITS), F.coalesce(last(F.get(copies, i - 1)) + 1, F.lit(0)))
        return F.when(first <= last(code), F.sequence(first, last(code))).otherwise(F.array().cast("array<bigint>"))

    return F.flatten(F.transform(copies, added))


@sets_aside("_id", "_key", "_text_key", "_firsts", "_left")
def remove_repeated_lines(docs: DataFrame, min_chars: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the text by what is left of it, and add ``n_lines`` and
    ``n_removed_lines``."""
    lines = F.split(F.col(text_col), "\n", -1)
    stretches = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_key"), lines.alias("_lines")).where(
        "_lines is not null")
    stretches = stretches.select("_id", "_key", F.explode(_line_stretches(F.col("_lines"), min_chars)).alias("_run"))
    firsts = (stretches.groupBy("_run.name").agg(F.min(F.struct("_id", "_key", "_run.code")).alias("_first"))
              .groupBy(F.col("_first._id").alias("_id"), F.col("_first._key").alias("_key"))
              .agg(F.collect_list("_first.code").alias("_firsts")))

    def left_over(lines: Column) -> Column:
        codes = F.transform(_line_stretches(lines, min_chars), lambda run: run["code"])
        copies = F.array_except(codes, F.coalesce("_firsts", F.array().cast("array<bigint>")))
        covered = let(F.array_sort(copies), _covered)
        kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), covered)
        return F.struct(F.size(lines).cast("long").alias("n_lines"), F.size(kept).cast("long").alias("n_kept"),
                        F.array_join(F.transform(kept, lambda i: F.get(lines, i.cast("int"))), "\n").alias("text"))

    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    joined = keyed.join(firsts, keyed[id_col].eqNullSafe(firsts["_id"]) & (keyed["_text_key"] == firsts["_key"]), "left")
    result = joined.withColumn("_left", F.when(F.col(text_col).isNotNull(), let(lines, left_over)))
    return result.select(
        *(F.col("_left.text").alias(name) if name == text_col else F.col(name) for name in docs.columns),
        F.coalesce("_left.n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.col("_left.n_lines") - F.col("_left.n_kept"), F.lit(0)).alias("n_removed_lines"))


def documents_left(docs: DataFrame) -> DataFrame:
    """The documents with repeated runs deleted, without those of which nothing is left."""
    found = remove_repeated_lines(docs).where("n_removed_lines = 0 or n_removed_lines < n_lines")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
