"""Readers: the log from Parquet or a database, the request list, exported datasets."""
