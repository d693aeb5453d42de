"""Predefined queries on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries bind the operators to table names and to the months in `campaign`. Each module has a
matching `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
