"""Structured Streaming ingestion and refinement of the message logs."""
