"""Jobs and steps exposed as ``(spark, sf_dir)`` queries, where ``sf_dir`` is a directory of Parquet tables.

Queries never modify their input. They write job output to a new path under the cluster's checkpoint
directory and return the result as flat rows. Each module has a companion ``_sql`` module with equivalent
DuckDB queries, where expressible in SQL, that the tests use as a reference.
"""
