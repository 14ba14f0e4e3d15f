"""Runnable jobs over the film tables.

Each job takes ``(spark, data_dir)``, reads the parquet tables it needs from
``data_dir`` and returns a lazy DataFrame; sink jobs write first and return the
table read back.  The DataFrame-level steps they compose are public too.
"""
