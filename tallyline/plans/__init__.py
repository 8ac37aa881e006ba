"""Named plans that each build a result from a Spark session and a data directory.

The data directory holds the input tables as ``<name>.parquet``. Plans that run a job write to a
new directory under ``spark.checkpoint.dir``; to set the output path, call the job directly or use
the CLI. Each ``*_sql`` module provides DuckDB reference queries for the corresponding plan module,
written for clarity rather than scale. The tests compare the Spark and DuckDB results.
"""
