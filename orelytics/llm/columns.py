"""Small helpers for expressions over arrays, and for users' columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The separators between words, for functions that take a set of characters.
BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside another function's lambda would be computed
    again for every element; bound to a lambda variable it is not.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Words of a text: runs of characters other than :data:`BLANKS`."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def sets_aside(*temporary: str) -> Callable:
    """Decorator for an operator that uses columns named ``temporary`` for itself.
    Columns of the table that have these names go under others meanwhile and
    come back as they were."""

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            free = "_" * (1 + max(map(len, docs.columns), default=0))
            aside = {name: free + name for name in temporary if name in docs.columns}
            if not aside:
                return operator(docs, *args, **kwargs)
            return operator(docs.withColumnsRenamed(aside), *args, **kwargs).withColumnsRenamed({new: name for name, new in aside.items()})
        return run

    return decorate
