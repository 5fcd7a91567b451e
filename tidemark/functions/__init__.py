"""Column expressions shared by the jobs: keys, label cleaning and strict parsing."""

from tidemark.functions.keys import technical_key
from tidemark.functions.labels import strip_enum_prefix
from tidemark.functions.parsing import iso_date, plain_decimal, truncate_to_int, is_iso_date

__all__ = ["technical_key", "strip_enum_prefix", "iso_date", "plain_decimal", "truncate_to_int", "is_iso_date"]
