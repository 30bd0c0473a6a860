"""Named queries over a directory of stored tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a batch or streaming job write its output to a temporary directory and return the stored result.
Each query module ``NAME`` has a companion ``NAME_sql`` with independent reference implementations in DuckDB SQL.
"""
