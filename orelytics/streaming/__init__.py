"""Structured Streaming versions of the incremental jobs.

Both jobs read arriving Parquet files with a schema, process each
micro-batch with ``foreachBatch`` and write that batch's partial result to
its own folder ``batch_id=<n>``, overwriting it if the batch is replayed
after a failure. The checkpoint records which files each batch consumed, so
a restarted query neither loses nor double-counts rows. Readers merge the
partial results (latest version per key, or sums per key), which keeps the
streaming state store empty even though late rows may update any key.

``compact_partials`` folds the committed batches into one merged partial now
and then, so reads do not grow with the number of micro-batches; readers take
the newest compaction and only the batches after it.
"""
