"""Predefined jobs. Each takes a SparkSession and a directory of Parquet tables, and returns its result.

The ``*_sql`` modules hold simple DuckDB SQL reference implementations of the same jobs. The tests compare the two.
"""
