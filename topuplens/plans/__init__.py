"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`topuplens.sources.tables`. A query that runs a job
creates its store in a new directory under ``spark.checkpoint.dir``, which is kept for the lifetime
of the application.

Each module ``X`` has a companion ``X_sql`` with equivalent DuckDB SQL. The tests compare their
results.
"""
