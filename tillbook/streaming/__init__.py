"""Streaming ingestion and live views over the feeds."""
