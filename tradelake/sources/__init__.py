"""Readers and writers for directories, workbooks, delimited files, Parquet tables and JSON records."""
