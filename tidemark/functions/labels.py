"""Label cleaning for enumeration-style text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def enum_prefix_pattern(prefixes) -> str:
    alternatives = "|".join(re.escape(p) for p in prefixes)
    return f"(?s)^({alternatives})\\..+"


def strip_enum_prefix(column, prefixes=("ITEM_TYPE", "TRANSACTION_TYPE")) -> Column:
    """A value starting with one of ``prefixes`` and a dot, followed by at least one
    character, becomes the text after its last dot; every other value (NULL
    included) is left unchanged.  Matching is case-sensitive and anchored at
    the very start."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(enum_prefix_pattern(prefixes)), F.substring_index(col, ".", -1)).otherwise(col)
