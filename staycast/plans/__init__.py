"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries write intermediate output to a new directory under ``spark.checkpoint.dir``. Where a
result can be expressed in SQL, the matching ``*_sql`` module provides an independent DuckDB
reference implementation that the tests compare against.
"""
