"""Data ingestion and storage: feed schemas, readers, raw-layer landing and stored tables."""
