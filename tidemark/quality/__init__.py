"""Data-quality rules evaluated as Spark aggregations, and their event reports."""
