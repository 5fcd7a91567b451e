"""Rule definitions.

A rule is named by its expectation type and applies to no column (a table
rule), one column, or several.  Row rules reduce to two row predicates, which
rows are evaluated and which of those are unexpected, so any number of them
can share one aggregation over the table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import ISO_DATE_PATTERN


@dataclass(frozen=True)
class Rule:
    """One rule application: ``expectation_type`` on ``column`` (None for table rules)."""

    expectation_type: str
    column: str | None = None
    kwargs: Mapping[str, object] = field(default_factory=dict)
    mostly: float | None = None
    check: str = "check"
    rule_id: int | None = None
    # For custom rules: a SQL predicate or a function of the table returning a Column.
    predicate: str | Callable[[DataFrame], Column] | None = None

    @property
    def share(self) -> float:
        """The share of evaluated rows that must pass: ``mostly``, also if given with the parameters, else all."""
        given = self.mostly if self.mostly is not None else self.kwargs.get("mostly")
        return 1.0 if given is None else float(given)

    @property
    def key(self) -> str:
        """Identity of the rule application within a suite."""
        params = json.dumps(dict(self.kwargs), sort_keys=True, default=str)
        predicate = self.predicate if isinstance(self.predicate, str) else repr(self.predicate)
        rid = "" if self.rule_id is None else str(self.rule_id)
        return f"{rid}|{self.check}|{self.expectation_type}|{self.column or ''}|{params}|{predicate or ''}|{self.mostly}"


def rules_for_columns(expectation_type: str, columns: Sequence[str] | str | None, check: str, **kwargs) -> list[Rule]:
    """One rule per column of a list, as a check applies a rule to each column separately."""
    if columns is None:
        return [Rule(expectation_type, None, kwargs, check=check)]
    names = [columns] if isinstance(columns, str) else list(columns)
    return [Rule(expectation_type, c, kwargs, check=check) for c in names]


def enough_pass(evaluated: Column, unexpected: Column, share: Column) -> Column:
    """Whether the share of evaluated rows that pass reaches ``share``; nothing evaluated passes."""
    return (evaluated == 0) | ((evaluated - unexpected) / evaluated >= share)


def to_the_end(regex: str) -> str:
    """``regex`` with a closing '$' that accepts nothing after it, not even a line break."""
    return re.sub(r"(?<!\\)\$$", r"\\z", str(regex))


@dataclass(frozen=True)
class RowTest:
    """Row predicates of a row rule; ``samples`` tells whether offending values are listed."""

    evaluated: Column
    unexpected: Column
    samples: bool = True


STRFTIME_TOKENS = {"%Y": "[0-9]{4}", "%m": "[0-9]{2}", "%d": "[0-9]{2}", "%H": "[0-9]{2}", "%M": "[0-9]{2}", "%S": "[0-9]{2}"}
STRFTIME_JAVA = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss"}


def strftime_match(col: Column, fmt: str) -> Column:
    """True when text has exactly the shape of the strftime format ``fmt`` and names
    a real date-time."""
    if fmt == "%Y-%m-%d":
        shape = ISO_DATE_PATTERN
    else:
        parts = re.split(r"(%[A-Za-z])", fmt)
        pieces = []
        for p in parts:
            if p in STRFTIME_TOKENS:
                pieces.append(STRFTIME_TOKENS[p])
            elif p.startswith("%") and len(p) == 2:
                raise ValueError(f"unsupported strftime token {p} in {fmt!r}")
            else:
                pieces.append(re.escape(p))
        shape = "^" + "".join(pieces) + "$"
    java = fmt
    for token, pattern in STRFTIME_JAVA.items():
        java = java.replace(token, pattern)
    length = sum(4 if p == "%Y" else 2 if p in STRFTIME_TOKENS else len(p) for p in re.split(r"(%[A-Za-z])", fmt))
    return (F.length(col) == length) & col.rlike(shape) & F.try_to_timestamp(col, F.lit(java)).isNotNull()


def is_json_object(col: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(col)).startswith("OBJECT"), F.lit(False))


#: Structure name -> pattern of the JSON types that fit it; NULL always does.
JSON_TYPES = {"number": r"BIGINT|DOUBLE|DECIMAL.*", "string": "STRING", "strings": r"ARRAY<(STRING|VOID)>"}


def has_json_structure(col: Column, structure: Mapping[str, str]) -> Column:
    """True for one JSON object whose fields, where present, have the types that
    ``structure`` names (number, string or strings); other fields are free."""
    value = F.try_parse_json(col)
    # The parser ignores what follows the first value; inside a list and an object nothing may.
    listed = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    alone = alone & F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull()
    fits = is_json_object(col) & alone
    for field_name, kind in structure.items():
        found = F.schema_of_variant(F.try_variant_get(value, f"$.{field_name}", "variant"))
        fits = fits & (found.isNull() | found.rlike(rf"^(VOID|{JSON_TYPES[kind]})\z"))
    return fits


SEVERAL_COLUMNS = {
    "expect_column_pair_values_to_be_equal",
    "expect_column_pair_values_A_to_be_greater_than_B",
    "expect_column_pair_values_to_be_in_set",
    "expect_multicolumn_sum_to_equal",
    "expect_select_column_values_to_be_unique_within_record",
}


def several_columns_test(name: str, kw: Mapping[str, object]) -> RowTest:
    """Predicates of a rule over several columns: ``column_A`` and ``column_B``, or
    ``column_list``.  Rows with a NULL in a tested column aren't evaluated."""
    names = list(kw["column_list"]) if "column_list" in kw else [kw["column_A"], kw["column_B"]]
    columns = [F.col(c) for c in names]
    if name == "expect_column_pair_values_to_be_equal":
        bad = columns[0] != columns[1]
    elif name == "expect_column_pair_values_A_to_be_greater_than_B":
        bad = columns[0] < columns[1] if kw.get("or_equal") else columns[0] <= columns[1]
    elif name == "expect_column_pair_values_to_be_in_set":
        bad = F.lit(True)
        for a, b in kw["value_pairs_set"]:
            bad = bad & ~((columns[0] == F.lit(a)) & (columns[1] == F.lit(b)))
    elif name == "expect_multicolumn_sum_to_equal":
        # The total is a number, or the name of the column that holds it.
        total = kw["sum_total"]
        bad = sum(columns[1:], columns[0]) != (F.col(total) if isinstance(total, str) else F.lit(total))
        columns = [*columns, F.col(total)] if isinstance(total, str) else columns
    else:
        bad = F.size(F.array_distinct(F.array(*columns))) < len(columns)
    evaluated = F.lit(True)
    for c in columns:
        evaluated = evaluated & c.isNotNull()
    return RowTest(evaluated, bad, samples=False)


def _bounds(col: Column, kwargs: Mapping[str, object]) -> Column:
    """True when ``col`` lies outside the rule's bounds (a missing bound is open)."""
    lo, hi = kwargs.get("min_value"), kwargs.get("max_value")
    strict_lo, strict_hi = bool(kwargs.get("strict_min")), bool(kwargs.get("strict_max"))
    outside = F.lit(False)
    if lo is not None:
        outside = outside | ((col <= F.lit(lo)) if strict_lo else (col < F.lit(lo)))
    if hi is not None:
        outside = outside | ((col >= F.lit(hi)) if strict_hi else (col > F.lit(hi)))
    return outside


def row_test(rule: Rule, df: DataFrame) -> RowTest | None:
    """The row predicates of ``rule``, or None when it is not a row rule."""
    name, kw = rule.expectation_type, rule.kwargs
    if rule.predicate is not None:
        pred = F.expr(rule.predicate) if isinstance(rule.predicate, str) else rule.predicate(df)
        target = F.col(rule.column) if rule.column else None
        evaluated = pred.isNotNull() if target is None else (target.isNotNull() & pred.isNotNull())
        return RowTest(evaluated, ~pred, samples=target is not None)
    if name in SEVERAL_COLUMNS:
        return several_columns_test(name, kw)
    if rule.column is None:
        return None
    c = F.col(rule.column)
    present = c.isNotNull()
    if name == "expect_column_values_to_not_be_null":
        return RowTest(F.lit(True), c.isNull(), samples=False)
    if name == "expect_column_values_to_be_null":
        return RowTest(F.lit(True), c.isNotNull())
    if name == "expect_column_values_to_match_regex":
        return RowTest(present, ~c.cast("string").rlike(to_the_end(kw["regex"])))
    if name == "expect_column_values_to_not_match_regex":
        return RowTest(present, c.cast("string").rlike(to_the_end(kw["regex"])))
    if name == "expect_column_values_to_match_regex_list":
        tests = [c.cast("string").rlike(to_the_end(r)) for r in kw["regex_list"]]
        combined = tests[0]
        for t in tests[1:]:
            combined = (combined & t) if kw.get("match_on", "any") == "all" else (combined | t)
        return RowTest(present, ~combined)
    if name == "expect_column_values_to_not_match_regex_list":
        combined = F.lit(False)
        for r in kw["regex_list"]:
            combined = combined | c.cast("string").rlike(to_the_end(r))
        return RowTest(present, combined)
    if name == "expect_column_values_to_be_between":
        return RowTest(present, _bounds(c, kw))
    if name == "expect_column_values_to_be_in_set":
        return RowTest(present, ~c.isin(list(kw["value_set"])))
    if name == "expect_column_values_to_not_be_in_set":
        return RowTest(present, c.isin(list(kw["value_set"])))
    if name == "expect_column_value_lengths_to_be_between":
        return RowTest(present, _bounds(F.length(c.cast("string")), kw))
    if name == "expect_column_value_lengths_to_equal":
        return RowTest(present, F.length(c.cast("string")) != F.lit(kw["value"]))
    if name == "expect_column_values_to_match_strftime_format":
        return RowTest(present, ~strftime_match(c.cast("string"), str(kw["strftime_format"])))
    if name == "expect_column_values_to_be_json_parseable":
        return RowTest(present, F.try_parse_json(c.cast("string")).isNull())
    if name == "expect_column_values_to_be_json_object":
        return RowTest(present, ~is_json_object(c.cast("string")))
    if name == "expect_column_values_to_be_json_with_structure":
        return RowTest(present, ~has_json_structure(c.cast("string"), kw["structure"]))
    if name == "expect_column_values_to_be_dateutil_parseable":
        return RowTest(present, F.try_to_timestamp(c.cast("string")).isNull())
    return None


ROW_RULES = SEVERAL_COLUMNS | {
    "expect_column_values_to_be_json_with_structure",
    "expect_column_values_to_not_be_null",
    "expect_column_values_to_be_null",
    "expect_column_values_to_match_regex",
    "expect_column_values_to_not_match_regex",
    "expect_column_values_to_match_regex_list",
    "expect_column_values_to_not_match_regex_list",
    "expect_column_values_to_be_between",
    "expect_column_values_to_be_in_set",
    "expect_column_values_to_not_be_in_set",
    "expect_column_value_lengths_to_be_between",
    "expect_column_value_lengths_to_equal",
    "expect_column_values_to_match_strftime_format",
    "expect_column_values_to_be_json_parseable",
    "expect_column_values_to_be_json_object",
    "expect_column_values_to_be_dateutil_parseable",
}
UNIQUE_RULES = {"expect_column_values_to_be_unique", "expect_compound_columns_to_be_unique"}
TABLE_RULES = {
    "expect_table_row_count_to_be_between",
    "expect_table_row_count_to_equal",
    "expect_table_column_count_to_equal",
    "expect_table_column_count_to_be_between",
    "expect_table_columns_to_match_ordered_list",
    "expect_table_columns_to_match_set",
    "expect_column_to_exist",
    "expect_column_values_to_be_of_type",
    "expect_column_values_to_be_in_type_list",
}

def known_rules() -> set[str]:
    from tidemark.quality.aggregates import AGGREGATE_RULES

    return ROW_RULES | UNIQUE_RULES | TABLE_RULES | AGGREGATE_RULES


def parse_kwargs(text: str | None) -> dict:
    """Rule parameters from a JSON object text; NULL or empty means none."""
    if text is None or not str(text).strip():
        return {}
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError(f"rule parameters must be a JSON object: {text!r}")
    return value


def validate_rule(rule: Rule) -> None:
    if rule.predicate is None and rule.expectation_type not in known_rules():
        raise ValueError(f"unknown rule: {rule.expectation_type}")
