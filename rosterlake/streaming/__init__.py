"""Structured Streaming jobs for file ingestion and incremental updates from the landing table.

Files can be loaded weeks late, so these jobs use no watermarks and never drop late data.
"""
