"""Readers for the raw feeds: typed feed tables, raw JSON lines and raw CSV lines."""
