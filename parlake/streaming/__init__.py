"""Structured Streaming versions of the loads: landed rows are read as a stream of files."""
