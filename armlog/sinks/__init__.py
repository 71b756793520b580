"""Writers: wide CSV and partitioned Parquet datasets, the context history."""
