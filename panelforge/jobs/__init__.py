"""Runnable jobs: each reads a folder of raw feeds and returns a result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
tables as ``<name>.parquet``.  Jobs that write (clean tables, factor stores)
write under a fresh folder of the session's shared work root.
"""
