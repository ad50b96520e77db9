"""Window results that stay distributed when one key holds many rows.

Spark evaluates each window partition inside one task, and an unpartitioned
window moves every row into a single task. The operators here return what
those windows return while bounding each task's share of rows:

* :func:`with_position` numbers rows in a total order. The order is a
  range-partitioned sort; each task numbers its own sorted rows and adds the
  number of rows held by earlier partitions.
* :func:`rolling_rows` evaluates frames that reach a fixed number of rows back
  (``ROWS BETWEEN n PRECEDING AND CURRENT ROW``, ``lag``). Its partitions are a
  key *and* a time bucket; each bucket is given the last rows of the buckets
  before it, so frames crossing a bucket boundary see the same rows.
* :func:`rank_share` gives ``percent_rank`` of rows within a key from counts per
  distinct ordering value, so only the distinct values of a key are ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from orelytics.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33


def ntile_of(position, count, buckets: int) -> Column:
    """Bucket of a 1-based position among ``count`` rows, as ``ntile``
    assigns it: sizes differ by at most one, larger buckets first."""
    size = F.floor(count / buckets)
    rem = count % buckets
    big = rem * (size + 1)
    return (F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
            .otherwise(rem + F.floor((position - big - 1) / size) + 1)).cast("int")


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  count_name: str | None = None) -> DataFrame:
    """Add the 1-based position of every row in ``order`` (a total order, so
    end it with a unique column), equal to ``row_number()`` over an
    unpartitioned window.

    The sorted, numbered rows are checkpointed to the session's checkpoint
    folder, so the numbering cannot change between its two uses (partition
    sizes and the rows themselves) when a task is rerun. Offsets hold one row
    per partition of the sort and are broadcast, so the rows keep their sorted
    order and read back in position order without a second sort.
    ``count_name`` adds the total row count as a column as well.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.select("*", F.shiftright("_mid", _ROW_BITS).alias("_part"),
                               F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_local"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(W.partitionBy()).alias("_total"))
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    if count_name:
        out = out.withColumn(count_name, F.col("_total"))
    return out.drop("_mid", "_part", "_local", "_offset", "_total")


def rolling_rows(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Sequence[Column],
                 preceding: int, columns: dict[str, Callable[[WindowSpec], Column]]) -> DataFrame:
    """Add window columns whose frames reach at most ``preceding`` rows back
    within ``key`` in ascending ``order`` (a total order of non-null columns).

    ``bucket`` are expressions that never decrease along ``order`` (a day, an
    hour); the windows run per key and bucket. ``columns`` maps each new
    column to a function of the window spec, e.g.
    ``lambda w: F.avg("x").over(w.rowsBetween(-7, 0))`` or
    ``lambda w: F.lag("x").over(w)``.

    The last ``preceding`` rows before a bucket lie in the ``preceding``
    non-empty buckets before it, among each one's last ``preceding`` rows, so a
    window over buckets (bounded by the calendar, not by rows) gathers them.
    """
    key, order = list(key), list(order)
    cols = df.columns
    bnames = [f"_b{i}" for i in range(len(bucket))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(bucket, bnames)])
    part = key + bnames
    payload = F.struct(*[F.col(c) for c in order + [c for c in cols if c not in order]])

    latest_first = W.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tails = (rows.withColumn("_r", F.row_number().over(latest_first)).where(F.col("_r") <= preceding)
             .groupBy(*part).agg(F.collect_list(payload).alias("_tail")))
    earlier = W.partitionBy(*key).orderBy(*bnames).rowsBetween(-preceding, -1)
    gathered = F.sort_array(F.flatten(F.collect_list("_tail").over(earlier)))
    carry = (tails.select(*part, gathered.alias("_all"))
             .select(*part, F.slice("_all", F.greatest(F.size("_all") - preceding + 1, F.lit(1)),
                                    preceding).alias("_carry"))
             .where(F.size("_carry") > 0)
             .select(*part, F.explode("_carry").alias("_row"))
             .select(*[F.col(f"_row.{c}").alias(c) for c in cols], *bnames, F.lit(True).alias("_is_carry")))

    both = rows.withColumn("_is_carry", F.lit(False)).unionByName(carry)
    w = W.partitionBy(*part).orderBy(*order)
    out = both.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    return out.where(~F.col("_is_carry")).drop("_is_carry", *bnames)


def rank_share(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "pct_rank") -> DataFrame:
    """``percent_rank()`` over ``key`` ordered ascending by ``order`` (NULLs
    first, as Spark orders them): ``(rank - 1) / (rows of the key - 1)``, 0
    for a single row. One window row per distinct ordering value, so a key's
    row count does not matter; rows meet their value NULL-safely."""
    key, order = list(key), list(order)
    values = df.groupBy(*key, *order).agg(F.count(F.lit(1)).alias("_c"))
    before = W.partitionBy(*key).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    values = values.select(*key, *order, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
                           F.sum("_c").over(W.partitionBy(*key)).alias("_n"))
    share = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_before") / (F.col("_n") - 1))
    values = values.select(*[F.col(c).alias(f"_v_{c}") for c in key + order], share.alias(name))
    cond = [df[c].eqNullSafe(values[f"_v_{c}"]) for c in key + order]
    return df.join(values, cond).drop(*[f"_v_{c}" for c in key + order])
