"""Data sources: Parquet tables with explicit schemas, CSV files, databases, the catalog and file listings."""
