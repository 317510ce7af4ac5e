"""Incremental loads of arriving log files with Structured Streaming."""
