"""Warehouse pipelines: feed ingestion, mart maintenance, and queries over the feeds and the mart."""
