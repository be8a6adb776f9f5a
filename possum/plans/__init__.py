"""Jobs: the Parquet warehouse, its loads and upserts, and report plans."""
