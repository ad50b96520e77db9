"""Text columns worked on in small pieces of Arrow batches.

A batch from Spark can hold many megabytes of text. The operators here never
turn more than about :data:`~orelytics.llm.splitting.CHUNK_CHARS` bytes of it
(or one longer text) into Python objects at once, and hand every piece back to
Spark as a batch of its own, so a task's memory doesn't grow with its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orelytics.llm.splitting import CHUNK_CHARS


def text_pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows of about :data:`CHUNK_CHARS` bytes of text, and their
    texts (a NULL text is an empty one)."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = upto[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(upto, before + CHUNK_CHARS, side="right")))
            piece = batch.slice(first, after - first)
            yield piece, [text or "" for text in piece.column(column).to_pylist()]
            first = after


def with_text_columns(docs: DataFrame, text_col: str, added: StructType,
                      start: Callable[[], Callable[[pa.RecordBatch, list[str]], list[pa.Array]]]) -> DataFrame:
    """Add columns computed from a text column; all others stay as they are,
    and one that has the name of an added column is replaced.

    ``start`` runs once per task and gives the function that turns rows and
    their texts into the added columns' arrays.
    """
    names = docs.columns
    at = names.index(text_col)
    kept = [i for i, name in enumerate(names) if name not in added.names]
    schema = StructType([docs.schema.fields[i] for i in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for piece, texts in text_pieces(batches, at):
            yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *compute(piece, texts)], names=schema.names)

    return docs.mapInArrow(run, schema)
