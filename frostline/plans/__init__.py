"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under the shared directory.
A job module's companion ``<module>_sql`` holds equivalent DuckDB queries that the tests use as a reference.
"""
