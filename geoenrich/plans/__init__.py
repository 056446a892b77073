"""End-to-end jobs and ready-made reports.

Every function named after a report takes ``(spark, data_dir)``, reads the project's
tables from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.
"""
