"""Order data sources: Parquet tables, CSV exports and the underlying file storage."""
