"""Batch jobs and reports.

Each job or report is a function that takes ``(spark, data_dir)`` and runs over a directory of input tables. Each
package's ``sql`` module provides equivalent DuckDB queries, and the tests compare the results of the two.
"""
