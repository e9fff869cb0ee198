"""Trip data: raw file ingestion, transformation, data quality checks, and reports joined to zones and drivers."""
