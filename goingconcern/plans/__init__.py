"""Predefined queries over a directory of source tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``<module>_sql`` with independent DuckDB reference queries that the tests compare against.
"""
