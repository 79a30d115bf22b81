"""Structured Streaming jobs: enrichment, upsert, freshness and file ingestion as data lands."""
