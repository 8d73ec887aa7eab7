"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write files also take an ``output_dir``. Each ``x_sql`` module holds DuckDB SQL reference
implementations of the jobs in ``x``, which the tests compare them against.
"""
