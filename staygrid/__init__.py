"""Short-term rental analytics on Spark: from raw exports to one row per listing and day."""

__version__ = "0.1.0"
