"""Sinks: dated Parquet tables, quality-event NDJSON and relational tables."""
