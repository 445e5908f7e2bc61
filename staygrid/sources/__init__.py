"""Raw table readers, CSV ingestion and table storage."""
