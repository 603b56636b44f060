"""Queries that run each operator and job with default settings, as functions of `(spark, data_dir)`.

`data_dir` is read-only and contains one `<table>.parquet` per entry in `schemas.TABLES`. Jobs write
to a new store in the session's checkpoint directory. If a result can be expressed in SQL, the function
is followed by a DuckDB reference query that the tests compare its output against.
"""
