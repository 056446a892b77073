"""Readers and writers: Parquet tables, CSV files and folders, JDBC, chunk files, the results
table and the lookup error log."""
