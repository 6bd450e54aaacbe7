"""Writers: Parquet folders, partitioned layouts, snapshot chains and catalog tables."""
