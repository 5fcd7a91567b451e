"""Scans: generic format reads, named tables, snapshots, CSV feeds and JDBC."""

from tidemark.sources.scan import scan
from tidemark.sources.tables import read_table

__all__ = ["scan", "read_table"]
