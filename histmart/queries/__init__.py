"""Predefined queries over a folder of sales warehouse tables stored as ``NAME.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. The folder is never
modified: a query that runs a job attaches the tables to a new store in the cluster's shared folder
and returns what the job published there. Dates and run timestamps are optional arguments.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL for the tests.
"""
