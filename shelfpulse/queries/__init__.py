"""Predefined queries over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish output write to a
new directory under ``spark.checkpoint.dir``. Each ``*_SQL`` constant is the DuckDB equivalent of
the query above it; the tests check that their results match.
"""
