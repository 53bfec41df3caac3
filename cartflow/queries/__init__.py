"""All analyses and jobs, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is read-only and holds the input tables as ``<name>.parquet``. A query that runs
a job uses an isolated sandbox and returns the output the job wrote there.
"""
