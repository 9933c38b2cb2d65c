"""Predefined analytical queries over a data directory.

Each query is a function that takes ``(spark, data_dir)``, reads full tables from ``<data_dir>/<name>.parquet``
and returns a DataFrame. Any files it writes go to a new subdirectory of the shared checkpoint directory.
A query's companion ``*_SQL`` constant holds the equivalent DuckDB SQL, and the tests compare their results.
"""
