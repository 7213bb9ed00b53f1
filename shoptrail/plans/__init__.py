"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that write tables use a new
directory under the session's checkpoint directory. The ``sql`` directory holds plain SQL reference
implementations of the exact queries, which the tests compare against.
"""
