"""Table changes on immutable Parquet tables.

Each operator takes DataFrames and returns the new table state (plus side
outputs such as the changed rows); callers write the state to a new path.
All assignments of one update see the old row, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelytics.operators.windows import with_position


def is_true(pred: Column) -> Column:
    """TRUE only for TRUE; a NULL predicate counts as not matched."""
    return pred.eqNullSafe(F.lit(True))


def update_where(df: DataFrame, pred: Column, assignments: dict[str, Column],
                 keep_old: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``UPDATE df SET col = expr WHERE pred`` -> (new state, changed rows).

    The changed rows carry the new values and ``old_<col>`` for each name in
    ``keep_old``.
    """
    hit = is_true(pred)
    marked = df.withColumn("_hit", hit)
    for c in keep_old or []:
        marked = marked.withColumn(f"old_{c}", F.col(c))
    new_values = {c: F.when(F.col("_hit"), expr).otherwise(F.col(c)) for c, expr in assignments.items()}
    marked = marked.withColumns(new_values)
    state = marked.select(*df.columns)
    changed = marked.where(F.col("_hit")).drop("_hit")
    return state, changed


def delete_where(df: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE FROM df WHERE pred`` -> (kept rows, deleted rows); rows whose
    predicate is NULL stay."""
    hit = is_true(pred)
    return df.where(~hit), df.where(hit)


def assert_unique(df: DataFrame, key: list[str], what: str = "source") -> None:
    """Raise when a key occurs twice (a merge target row would match twice)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} key {dict(zip(key, dup[0][:len(key)]))} occurs more than once")


def upsert(target: DataFrame, rows: DataFrame, key: list[str], update_cols: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO UPDATE SET update_cols``.

    A row whose key exists changes only ``update_cols``; a new key is
    inserted whole; target rows without a match stay. Running the same batch
    again changes nothing.
    """
    assert_unique(rows, key, "batch")
    cols = target.columns
    t = target.select(*[F.col(c).alias(c if c in key else f"_t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    b = rows.select(*[F.col(c).alias(c if c in key else f"_b_{c}") for c in cols]).withColumn("_b", F.lit(True))
    j = t.join(b, key, "full")
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_b").isNotNull(), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
    return j.select(*out)


def merge_dimension(target: DataFrame, source: DataFrame, key: str, id_col: str,
                    update_cols: list[str]) -> DataFrame:
    """``MERGE`` into a small dimension on ``key``.

    Matched rows take the source's ``update_cols`` (NULLs included). New keys
    are inserted with ``id = max(target id) + position of the row in the
    whole source ordered by key``; matched rows use up positions too, so new
    ids can have gaps. A source key occurring twice raises.

    Positions come from a distributed sort of the source
    (:func:`orelytics.operators.windows.with_position`), so a large batch is
    not numbered in one task.
    """
    assert_unique(source, [key], "source")
    cols = target.columns
    max_id = F.coalesce(target.agg(F.max(id_col)).scalar(), F.lit(0))
    numbered = with_position(source, [F.col(key)], "_pos")
    t = target.select(*[F.col(c).alias(c if c == key else f"_t_{c}") for c in cols]).withColumn("_t", F.lit(True))
    s = numbered.select(key, "_pos", *[F.col(c).alias(f"_s_{c}") for c in source.columns if c != key]) \
        .withColumn("_s", F.lit(True))
    j = t.join(s, key, "full")
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(c))
        elif c == id_col:
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}"))
                       .otherwise((max_id + F.col("_pos")).cast(target.schema[c].dataType))
                       .alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            src = F.col(f"_s_{c}") if c in source.columns else F.lit(None)
            out.append(F.when(F.col("_t").isNotNull(), F.col(f"_t_{c}")).otherwise(src).alias(c))
    return j.select(*out)


def signed_legs(transfers: DataFrame, source: str, dest: str, amount: str, key: str, keep: list[str] | None = None) -> DataFrame:
    """Each transfer as two legs: minus from the source, plus to the
    destination. Columns in ``keep`` stay beside them."""
    return transfers.select(*(keep or []), F.explode(F.array(
        F.struct(F.col(source).alias(key), (-F.col(amount)).alias("delta")),
        F.struct(F.col(dest).alias(key), F.col(amount).alias("delta")))).alias("leg")).select(*(keep or []), "leg.*")


def apply_transfers(balances: DataFrame, transfers: DataFrame, key: str, balance: str,
                    source: str = "from_id", dest: str = "to_id", amount: str = "amount") -> tuple[DataFrame, bool]:
    """Apply a batch of transfers; refuse the whole batch if any resulting
    balance is negative. Returns (new balances, applied)."""
    deltas = signed_legs(transfers, source, dest, amount, key).groupBy(key).agg(F.sum("delta").alias("_d"))
    new = (balances.join(deltas, key, "left")
           .withColumn(balance, (F.col(balance) + F.coalesce("_d", F.lit(0))).cast(balances.schema[balance].dataType))
           .drop("_d"))
    negative = new.where(F.col(balance) < 0).limit(1).count() > 0
    return (balances, False) if negative else (new, True)
