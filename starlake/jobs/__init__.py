"""Ready-made jobs over a folder of input Parquet tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw ledgers and source tables
as ``<name>.parquet``, and returns a DataFrame. Jobs that keep state (writes, incremental runs,
streams) work in a fresh folder under the session's checkpoint dir.
"""
