"""Structured Streaming jobs for ingestion and the tables maintained alongside it."""
