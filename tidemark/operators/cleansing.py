"""Row-level cleansing operators.  None of them shuffles: each is one projection
or filter that Catalyst fuses with the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import iso_date, plain_decimal, strip_enum_prefix, technical_key, truncate_to_int


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) per column with its default.

    An unknown column is an error; an empty mapping returns ``df`` unchanged.
    """
    if not defaults:
        return df
    unknown = [c for c in defaults if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot fill unknown columns: {unknown}")
    kinds = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        if name in defaults:
            col = F.col(name)
            if kinds[name] in ("double", "float"):
                col = F.when(~F.isnan(col), col)
            exprs.append(F.coalesce(col, F.lit(defaults[name]).cast(kinds[name])).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def keep_valid_ids(df: DataFrame, id_column: str = "listing_id") -> DataFrame:
    """Keep rows whose id is strictly positive; NULL, zero and negative ids drop."""
    return df.where(F.col(id_column) > 0)


def clean_labels(df: DataFrame, columns, prefixes=("ITEM_TYPE", "TRANSACTION_TYPE")) -> DataFrame:
    """Strip enumeration prefixes in ``columns`` (a name or a list of names)."""
    names = [columns] if isinstance(columns, str) else list(columns)
    unknown = [c for c in names if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot clean unknown columns: {unknown}")
    return df.select(*[strip_enum_prefix(c, prefixes).alias(c) if c in names else F.col(c) for c in df.columns])


def add_audit_columns(df: DataFrame, columns: Mapping[str, str | Column | None]) -> DataFrame:
    """Add or replace columns in order; each expression may use the ones before it.

    Values are SQL expression strings or Columns; ``None`` is skipped.
    """
    out = df
    for name, expression in columns.items():
        if expression is None:
            continue
        col = F.expr(expression) if isinstance(expression, str) else expression
        out = out.withColumn(name, col)
    return out


def add_technical_keys(df: DataFrame, keys: Mapping[str, Sequence[str]], first: bool = True) -> DataFrame:
    """Add one technical hash key column per entry of ``keys`` in a single projection,
    placed before the other columns when ``first`` is set."""
    if not keys:
        return df
    kinds = {f.name: f.dataType for f in df.schema.fields}
    new = [technical_key(parts, [kinds[p] for p in parts]).alias(name) for name, parts in keys.items()]
    rest = [F.col(c) for c in df.columns if c not in keys]
    return df.select(*(new + rest if first else rest + new))


def preprocess(df: DataFrame, technical_keys=None, filter_on: str | None = None, audit_columns=None) -> DataFrame:
    """Audit columns, then technical keys, then an optional SQL filter."""
    out = add_audit_columns(df, audit_columns or {})
    out = add_technical_keys(out, technical_keys or {})
    if filter_on:
        out = out.where(filter_on)
    return out


def select_and_filter(df: DataFrame, columns=None, filter_on: str | None = None) -> DataFrame:
    """Projection then filter, as a scan declares them.

    ``columns`` is ``{"type": "include", "list": [sql, ...]}`` or
    ``{"type": "exclude", "list": name_or_names}``.  The filter follows the
    projection, so it sees projected aliases, yet it may also name an input
    column the projection dropped (Spark resolves it from the input row).  A
    NULL predicate drops the row.
    """
    out = df
    if columns:
        kind = columns.get("type")
        items = columns.get("list")
        items = [items] if isinstance(items, str) else list(items or [])
        if kind == "include":
            out = out.selectExpr(*items)
        elif kind == "exclude":
            out = out.drop(*items)
        else:
            raise ValueError(f"unknown projection type: {kind!r}")
    if filter_on:
        out = out.where(F.expr(filter_on))
    return out


def conform_types(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast silver listing columns to their gold types.

    Dates count only as exact yyyy-MM-dd of a real day, ``area`` only as a plain
    decimal number; everything else becomes NULL, and no row is dropped.  With
    ``strict`` the first non-NULL value that does not convert raises instead.
    """
    converted = {
        "start_date": iso_date("start_date"),
        "change_date": iso_date("change_date"),
        "price": F.col("price").try_cast("decimal(14,2)"),
        "area": plain_decimal("area", 10, 2),
        "site_area": F.col("site_area").try_cast("decimal(12,2)"),
        "floor": truncate_to_int("floor"),
        "terrace_area": F.col("terrace_area").try_cast("decimal(10,2)"),
    }
    exprs = []
    for name in df.columns:
        if name not in converted:
            exprs.append(F.col(name))
            continue
        value = converted[name]
        if strict:
            message = F.concat(F.lit(f"cannot convert {name}: "), F.col(name).cast("string"))
            value = F.when(F.col(name).isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
        exprs.append(value.alias(name))
    return df.select(*exprs)
