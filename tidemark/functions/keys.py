"""Technical hash keys built from business columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(part: Column, kind: T.DataType | None) -> Column:
    # Doubles print in scientific notation and timestamps depend on the session
    # zone, so both are rendered in a fixed form before hashing.
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return part.cast(T.DecimalType(38, 10)).cast("string")
    if isinstance(kind, T.TimestampType):
        return F.date_format(part, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return part.cast("string")


def technical_key(parts, types=None, separator: str = "^", null_placeholder: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``separator``.

    A part that is NULL or only spaces is left out with its separator, so
    ``(NULL, 'Y')`` and ``('Y', NULL)`` share a key and an all-blank key is the
    MD5 of the empty string.  Other text is hashed untrimmed.  With
    ``null_placeholder`` set, a missing part is replaced by that text instead,
    which keeps positions apart.
    """
    types = types or [None] * len(parts)
    texts = []
    for part, kind in zip(parts, types):
        col = F.col(part) if isinstance(part, str) else part
        text = _text(col, kind)
        kept = F.when(F.trim(text) != "", text)
        if null_placeholder is not None:
            kept = F.coalesce(kept, F.lit(null_placeholder))
        texts.append(kept)
    return F.md5(F.concat_ws(separator, *texts))
