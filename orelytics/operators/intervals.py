"""Stretches of time per key: joining, splitting, and looking back.

A key (a machine, say) may hold a large share of all rows, so no window here
runs over a whole key. Rows are worked on per key and day first; what is left
to order per key grows with the calendar alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

MICROSECONDS_PER_MINUTE = 60_000_000


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from one timestamp to another, fractions included."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.timestamp_diff("MICROSECOND", start, end) / MICROSECONDS_PER_MINUTE


def split_at_midnight(rows: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """One row per calendar day on which a stretch has time, cut to that day.
    Stretches that don't end after they start, or lack an end, give no row."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end)).cast("date")
    days = rows.where(F.col(end) > F.col(start)).withColumn(day, F.explode(F.sequence(F.col(start).cast("date"), last)))
    return (days.withColumn(start, F.greatest(F.col(start), F.col(day).cast("timestamp_ntz")))
            .withColumn(end, F.least(F.col(end), F.date_add(day, 1).cast("timestamp_ntz"))))


def join_stretches(rows: DataFrame, key: list[str], start: str, end: str, combine: dict[str, Callable[[str], Column]],
                   gap_minutes: int = 0) -> DataFrame:
    """Join the stretches of a key that overlap, touch, or follow each other
    within ``gap_minutes``: ``key``, ``start``, ``end`` and each column of
    ``combine`` put together by its aggregate."""
    order = W.partitionBy(*key).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(W.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col(start) > F.timestamp_add("MINUTE", F.lit(gap_minutes), reached))
    numbered = (rows.withColumn("_apart", apart.cast("int"))
                .withColumn("_stretch", F.sum("_apart").over(order.rowsBetween(W.unboundedPreceding, 0))))
    return (numbered.groupBy(*key, "_stretch")
            .agg(F.min(start).alias(start), F.max(end).alias(end), *[how(name).alias(name) for name, how in combine.items()])
            .drop("_stretch"))


def join_long_stretches(rows: DataFrame, key: list[str], start: str, end: str, combine: dict[str, Callable[[str], Column]],
                        gap_minutes: int) -> DataFrame:
    """:func:`join_stretches` for stretches of any length: those that start on
    one day are joined first, and a day leaves few of them. The aggregates of
    ``combine`` must be able to work on their own results (sums, sets)."""
    daily = join_stretches(rows.withColumn("_day", F.col(start).cast("date")), [*key, "_day"], start, end, combine, gap_minutes)
    return join_stretches(daily.drop("_day"), key, start, end, combine, gap_minutes)


def latest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, marked_at: str, window_minutes: int) -> DataFrame:
    """Add to ``rows`` the latest ``marked_at`` of ``marks`` with the same
    ``key`` that lies before ``at``, by at most ``window_minutes``; NULL if there is
    none.

    Time is cut into slots as long as the window. The mark looked for lies in
    a row's own slot, or it is the last one of the slot before; so rows and
    marks meet per key and slot, and no pairs are formed.
    """
    def slot(column: str) -> Column:
        return F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)) / window_minutes)

    own = marks.select(key, F.col(marked_at).alias("_mark"), slot(marked_at).alias("_slot")).distinct()
    carried = own.groupBy(key, "_slot").agg(F.max("_mark").alias("_mark")).select(key, "_mark", (F.col("_slot") + 1).alias("_slot"))
    both = (rows.withColumn("_slot", slot(at)).withColumn("_time", F.col(at)).withColumn("_row", F.lit(True))
            .unionByName(own.unionByName(carried).withColumn("_time", F.col("_mark")).withColumn("_row", F.lit(False)), allowMissingColumns=True))
    # Rows come before marks of the same time, which are not earlier.
    earlier = W.partitionBy(key, "_slot").orderBy("_time", F.col("_row").desc()).rowsBetween(W.unboundedPreceding, -1)
    found = both.withColumn(marked_at, F.max("_mark").over(earlier)).where("_row")
    near = F.col(marked_at) >= F.timestamp_add("MINUTE", F.lit(-window_minutes), F.col(at))
    return found.withColumn(marked_at, F.when(near, F.col(marked_at))).drop("_slot", "_time", "_row", "_mark")
