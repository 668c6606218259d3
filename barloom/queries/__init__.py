"""Predefined queries that run each job against a data directory.

Each query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains one
``<table>.parquet`` per input table. Queries write to a new scratch directory, so inputs are never
modified. Each module has a companion ``*_sql`` module with an independent reference implementation in
DuckDB SQL, and the tests compare their results.
"""
