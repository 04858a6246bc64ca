"""Incremental processing with Structured Streaming. Each call processes the available data and then returns."""
