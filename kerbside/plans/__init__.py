"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that persist data also take ``output``, the store directory. If it is omitted, outputs
are written to shared scratch space and kept for the lifetime of the Spark application.

The ``*_sql`` modules contain equivalent DuckDB queries, used as references in the tests.
"""
