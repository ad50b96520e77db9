"""Rule-based quality filter that tries the most useful rules first.

Each rule is a condition that rejects a document. On a small sample, every
rule is timed and its rejections counted; rules then run in the order of
rejections per second, and a document that one rule rejects meets no later
one. The order changes the cost only, never the verdict.

Defined results: a NULL or empty text has no words and fails the base rule.
Repeated rows are judged each on its own. Other columns are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.llm.columns import BLANKS, let, sets_aside, split_words
from orelytics.sources.tables import read_table

SYMBOLS = "#*$%&|<>"



def _without(text: Column, characters: str) -> Column:
    """How many characters a text has besides the given ones."""
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more in the text.

    Each window is one number: the high bits of its hash and, in as few low
    bits as the text needs, its position. Sorted, equal windows are neighbours.
    """
    def count_covered(positions: Column) -> Column:
        following = F.concat(F.slice(positions, 2, F.size(positions)), F.array(F.element_at(positions, -1) + 3))
        return F.aggregate(F.zip_with(positions, following, lambda a, b: F.least(b - a, F.lit(3).cast("long"))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column, span: Column) -> Column:
        following = F.slice(windows, 2, F.size(windows))
        pairs = F.filter(F.zip_with(F.slice(windows, 1, F.size(following)), following, lambda a, b: F.when(
            (a - F.pmod(a, span)) == (b - F.pmod(b, span)), F.array(F.pmod(a, span), F.pmod(b, span)))), lambda pair: pair.isNotNull())
        return let(F.sort_array(F.array_distinct(F.flatten(pairs))),
                   lambda positions: F.when(F.size(positions) > 0, count_covered(positions)).otherwise(0))

    def windows_of(hashes: Column) -> Column:
        count = F.size(hashes) - 2
        triples = F.zip_with(F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, 2, count), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                             F.slice(hashes, 3, count), lambda pair, c: F.xxhash64(pair["a"], pair["b"], c))
        span = F.pow(F.lit(2), F.ceil(F.log2(count + 1))).cast("long")
        return let(triples, lambda found: F.when(F.size(F.array_distinct(found)) == count, 0).otherwise(
            let(span, lambda span: let(F.array_sort(F.transform(found, lambda h, i: h - F.pmod(h, span) + i)),
                                       lambda windows: repeated(windows, span)))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(F.transform(words, lambda word: F.xxhash64(word)), windows_of)).cast("long")


@sets_aside("_words")
def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = let(split_words(text), lambda words: F.struct(F.size(words).cast("long").alias("n"), _repeated_words(words).alias("repeated")))
    return (docs.withColumns({
        "_words": words, "word_chars": _without(text, BLANKS).cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")})
        .withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.repeated")}).drop("_words"))


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Conditions under which a document is rejected, by name."""
    return {
        "many symbols": F.col("n_symbols") > 0.2 * F.col("n_words"),
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.size(F.split(F.col(text_col), "\n")),
        "odd word length": ~F.col("word_chars").between(2.5 * F.col("n_words"), 16 * F.col("n_words")),
        "mostly capitals": F.regexp_count(F.col(text_col), F.lit("\\p{Lu}")) > 0.5 * F.col("word_chars"),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 2000) -> list[str]:
    """Names of the rules by rejections per second on ``sample_rows`` documents."""
    sample = docs.limit(sample_rows).cache()
    sample.count()
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=worth.get, reverse=True)


def apply_rules(docs: DataFrame, rules: dict[str, Column], order: list[str], out_col: str = "rejected_by") -> DataFrame:
    """Add the name of the first rule that rejects the document, or NULL."""
    cascade = F.lit(None).cast("string")
    for name in reversed(order):
        cascade = F.when(rules[name], name).otherwise(cascade)
    return docs.withColumn(out_col, cascade)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the rules keep it."""
    docs = with_statistics(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    docs = docs.withColumn("base_failed", base)
    rules = default_rules()
    judged = apply_rules(docs, {**rules, "base": F.col("base_failed")}, ["base", *order_rules(docs, rules)])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")
