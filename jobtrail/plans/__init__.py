"""Runnable reports and jobs. Each takes a SparkSession and input directory and returns a DataFrame.

Plans that accept ``output_dir`` also write their tables there. Most have an accompanying ``.sql``
file with an equivalent DuckDB query, which the tests use as a reference implementation.
"""
