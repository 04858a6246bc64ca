"""Data sources and sinks: landing files, stored tables, extracts and scratch space."""
