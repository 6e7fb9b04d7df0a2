"""Predefined queries over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables or models
use a new warehouse under the cluster's shared directory. Each module has a matching `*_sql.py` with
an independent reference implementation in DuckDB SQL, which the tests compare results against.
"""
