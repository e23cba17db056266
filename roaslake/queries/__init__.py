"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It contains no logic beyond choosing
inputs, an as-of time and parameters; see ``dataset`` for these. Queries that write data use a new
directory under ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with independent DuckDB reference queries for the tests.
"""
