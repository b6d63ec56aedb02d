"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` module next to each job module holds the equivalent
DuckDB queries, which the tests use as a reference.
"""
