"""Ready-made queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

A query that writes works on a copy in the shared scratch folder; the given folder is only read. Beside most queries
stands a constant, `<NAME>_SQL`, that states the same result in plain DuckDB SQL. The tests compare the two.
"""
