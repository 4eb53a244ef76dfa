"""Storage layer: scratch space, versioned Parquet tables and their catalog entries."""
