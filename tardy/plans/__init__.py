"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
