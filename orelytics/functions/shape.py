"""Project a DataFrame onto a declared output schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_schema(columns: str) -> list[tuple[str, str]]:
    """Split ``"a int, b decimal(12,2), c array<string>"`` into name/type pairs."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(columns + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            item = columns[start:i].strip()
            if item:
                name, dtype = item.split(None, 1)
                fields.append((name, dtype.strip()))
            start = i + 1
    return fields


def shape(df: DataFrame, columns: str) -> DataFrame:
    """Select the declared columns in order, each cast to its declared type."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in split_schema(columns)])
