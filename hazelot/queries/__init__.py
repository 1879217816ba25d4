"""Predefined queries over a dataset folder containing one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new workspace
in the cluster's shared folder and return the job's stored output. Constants ending in ``_SQL`` hold the
equivalent DuckDB SQL for the adjacent query, and the tests compare the two results.
"""
