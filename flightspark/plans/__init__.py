"""Predefined queries. Each takes a SparkSession and a data folder with one `<table>.parquet` per input table.
A store can be used instead of the folder if it contains the tables that the query reads.

Queries that run a job write to `out`, which defaults to a new folder in the cluster's shared folder,
and never modify the data folder. Each `*_sql` module provides the equivalent queries in DuckDB SQL.
"""
