"""Predefined queries. Each takes a SparkSession and a directory of Parquet input tables and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference implementation in the matching `*_sql` module, and
the tests compare the two.
"""
