"""Column profiling: completeness, value distribution and dependency.

Each profile is one aggregate pass (or one unpivot plus grouped counts), so
its cost is a scan and a shuffle of distinct values, never of raw rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.session import run_dir

# Rows that are tried first when column sets are searched. They can only rule
# sets out, so their number changes the run time and never the result.
TRIED_ROWS = 50_000


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are known; NULL if either is constant."""
    x, y = F.when(y.isNotNull(), x.cast("double")), F.when(x.isNotNull(), y.cast("double"))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def profile_columns(df: DataFrame, columns: list[str], order_key: str, top: int = 5) -> DataFrame:
    """Per column: non-null distinct count, NULL share, the ``top`` commonest
    values as text (ties to the smaller value) and the Pearson correlation
    with ``order_key`` (NULL when undefined).

    Two passes over ``df``: one aggregate for the correlations and one
    unpivot counted per (column, value), NULLs included. The distinct counts,
    NULL shares and top values all read that one counted relation, so its
    shuffle runs once and is reused."""
    corr = df.agg(*[_correlation(F.col(c), F.col(order_key)).alias(f"r_{c}") for c in columns])
    corr = corr.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"r_{c}").alias("order_corr")) for c in columns]))
        .alias("s")).select("s.*")
    longform = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns]))
        .alias("v")).select("v.*")
    counts = longform.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    stats = counts.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        (F.sum(F.when(F.col("value").isNull(), F.col("freq")).otherwise(0)) / F.sum("freq")).alias("null_frac"))
    # NULL values sort last and are dropped after the top-n filter, so both
    # branches read the same counted relation.
    w = W.partitionBy("column_name").orderBy(F.col("value").isNull(), F.col("freq").desc(), F.col("value").asc())
    tops = (counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= top)
            .where(F.col("value").isNotNull())
            .groupBy("column_name")
            .agg(F.sort_array(F.collect_list(F.struct("rn", F.col("value").cast("string").alias("v")))).alias("t"))
            .select("column_name", F.transform("t", lambda x: x["v"]).alias("top_values")))
    return (corr.join(stats, "column_name", "left").join(tops, "column_name", "left")
            .withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0)))
            .select("column_name", "distinct_values", "null_frac", "top_values", "order_corr"))


def dependency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct non-null (a, b) pairs and the share of rows whose ``a``
    occurs with exactly one distinct ``b``; rows with a NULL in either are
    left out."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    per_a = pairs.groupBy(a).agg(F.count(F.lit(1)).alias("bs"), F.sum("n").alias("rows"))
    return per_a.agg(F.coalesce(F.sum("bs"), F.lit(0)).alias("distinct_pairs"),
                     (F.sum(F.when(F.col("bs") == 1, F.col("rows")).otherwise(0)) / F.sum("rows")).alias("dependency"))


def exact_percentiles(values: DataFrame, key: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation for each ``key``, in columns
    named by ``fractions``, beside ``filled`` (non-null values), ``min_value`` and
    ``max_value``.

    Distinct values are counted and range-partitioned, and only the partitions
    that hold a wanted rank are ranked inside. No task holds more than its share of
    a key's values, however many of them are distinct.
    """
    spark = values.sparkSession
    path = run_dir(spark, "value-counts")
    (values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
     .repartitionByRange(key, value).withColumn("part", F.spark_partition_id()).write.parquet(path))
    counts = spark.read.parquet(path)
    parts = counts.groupBy(key, "part").agg(F.sum("n").alias("held"))  # one row per key and partition
    before = W.partitionBy(key).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    totals = counts.groupBy(key).agg(F.sum("n").alias("filled"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    ranks = totals.select(key, F.explode(F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(share) * (F.col("filled") - 1)).alias("rank"))
                                                   for name, share in fractions.items()])).alias("want")).select(key, "want.*")
    ranks = ranks.select(key, "name", "rank", F.explode(F.array_distinct(F.array(F.floor("rank"), F.ceil("rank")))).alias("at"))
    wanted = ranks.join(parts, key).where((F.col("at") >= F.col("before")) & (F.col("at") < F.col("before") + F.col("held")))

    inside = W.partitionBy(key, "part").orderBy(value).rowsBetween(W.unboundedPreceding, 0)
    ranked = (counts.join(wanted.select(key, "part", "before").distinct(), [key, "part"])
              .withColumn("upto", F.col("before") + F.sum("n").over(inside)).select(key, "part", value, "n", "upto"))
    found = (wanted.join(ranked, [key, "part"]).where((F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("n")))
             .groupBy(key, "name").agg((F.min(value) + (F.max(value) - F.min(value)) * (F.max("rank") - F.floor(F.max("rank")))).alias("found")))
    wide = found.groupBy(key).pivot("name", list(fractions)).agg(F.first("found"))
    return totals.join(wide, key)


def _disputed(target: str) -> Column:
    """Whether the rows of a group differ in ``target``. NULL is a value."""
    mixed = (F.min(target) != F.max(target)) | ((F.count(target) > 0) & (F.count(target) < F.count(F.lit(1))))
    return F.coalesce(mixed, F.lit(False))


def _ruled_out(few_rows: DataFrame, target: str, candidates: list[str], sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """The column sets in which some of ``few_rows`` agree while they differ in the
    target, with the number of such rows. Every row is held once per set."""
    keyed = few_rows.select(F.col(target).alias("_target"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("set"), *[(F.col(c) if c in columns else F.lit(None).cast(few_rows.schema[c].dataType)).alias(c) for c in candidates])
        for i, columns in enumerate(sets)])).alias("key")).select("_target", "key.*")
    groups = keyed.groupBy("set", *candidates).agg(F.count(F.lit(1)).alias("_rows"), _disputed("_target").alias("_disputed"))
    return {sets[row[0]]: row[1] for row in groups.where("_disputed").groupBy("set").agg(F.sum("_rows")).collect()}


def _combinations(df: DataFrame, target: str, columns: tuple[str, ...]) -> tuple[int, int, int]:
    """Distinct combinations of values in ``columns``, all rows, and the rows whose
    combination occurs with different targets."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"), _disputed(target).alias("_disputed"))
    return tuple(groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0)),
                            F.coalesce(F.sum(F.when(F.col("_disputed"), F.col("_rows"))), F.lit(0))).first())


def determining_sets(df: DataFrame, target: str, candidates: list[str]) -> list[tuple[tuple[str, ...], int]]:
    """All minimal sets of ``candidates`` that determine ``target``: no two rows
    agree in the whole set and differ in the target. Each comes with its
    number of distinct combinations.

    Two rows are enough to rule out a set and all sets within it, so most sets are
    ruled out without a look at every row:

    * :data:`TRIED_ROWS` rows are tried for all sets.
    * Of the column that comes nearest to determining the target, only rows whose
      value occurs with different targets can rule out a set that holds it. If they
      are few, they are tried for all those sets.
    * If all other columns together don't determine the target, no set without that
      column does.

    The sets left are checked on all rows, small ones first and one at a time, so
    that a task holds the combinations of one set. One that contains a set already
    found is never checked.
    """
    candidates = sorted(candidates)
    df = df.select(target, *candidates)
    sets = [columns for size in range(1, len(candidates) + 1) for columns in combinations(candidates, size)]
    # Spread over tasks, as every tried row is held once for each set.
    tried = _ruled_out(df.limit(TRIED_ROWS).repartition(len(candidates)), target, candidates, sets)
    nearest = min(candidates, key=lambda c: tried.get((c,), 0))
    left = [columns for columns in sets if columns not in tried]

    holding = [columns for columns in left if nearest in columns]
    _, rows, disputed = _combinations(df, target, (nearest,))
    if not rows:
        return []
    if 0 < disputed * len(holding) < rows:
        values = df.groupBy(nearest).agg(_disputed(target).alias("_disputed")).where("_disputed").select(F.col(nearest).alias("_value"))
        if disputed <= TRIED_ROWS:
            values = F.broadcast(values)
        few_rows = df.join(values, F.col(nearest).eqNullSafe(F.col("_value")), "left_semi")
        broken = _ruled_out(few_rows, target, candidates, holding)
        left = [columns for columns in left if columns not in broken]

    others = tuple(c for c in candidates if c != nearest)
    if others in left and _combinations(df, target, others)[2]:
        left = [columns for columns in left if nearest in columns]

    found: list[tuple[tuple[str, ...], int]] = []
    for columns in left:
        if not any(set(smaller) <= set(columns) for smaller, _ in found):
            count, _, disputed = _combinations(df, target, columns)
            if not disputed:
                found.append((columns, count))
    return found
