"""Mining reports, views, table functions, audits and load jobs.

Each public job is a function of ``(spark, base_dir, **parameters)`` that
returns a DataFrame; ``base_dir`` holds one ``<table>.parquet`` per table.
"""
