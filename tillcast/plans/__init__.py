"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write files also take `output_dir`, which defaults to a new scratch directory.
The `*_sql` modules define equivalent SQL queries, which the tests run in DuckDB.
"""
