"""Storage layer: scratch space and Parquet tables with atomic commits."""
