"""Structured Streaming jobs: change-log sync, topic ingestion, incremental
maintenance of the data products, and scheduled refresh."""
