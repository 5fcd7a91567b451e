"""Structured Streaming jobs: continuous silver ingest, running rule counts and
de-duplicated quality alerts, each restartable from a checkpoint."""
