"""Storage readers and writers for the raw layer, Parquet tables and scratch space."""
