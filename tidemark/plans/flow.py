"""Declarative dataflow: named scans, checks, SQL and function steps, and writes.

A flow is a plain mapping::

    {
      "inputs":  [{"name", "uri", "format", "options", "schema", "columns", "filter_on"}],
      "checks":  [{"name", "input" (a name, or {alias: name} with "sql"), "dataset",
                   "rules": [Rule, ...], "raise_on_failure", "events_root"}],
      "steps":   [{"name", "sql" | "function", "inputs", "parameters", "cache"}],
      "outputs": [{"name", "input", "uri", "format", "partition_by", "mode", "files_per_partition", "columns"}],
    }

Steps may refer only to names defined before them, so they can branch (two
steps reading one relation) and merge (one step reading several).  Every
step only extends a lazy plan; the writes are the actions, and Catalyst plans
each output as a whole.  A check runs as soon as its input name exists, so a
check may name a scanned relation or a step result.  Checks report without
blocking unless ``raise_on_failure`` is set.  Errors propagate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.quality.suite import evaluated, raise_on_failure, rule_events
from tidemark.sinks.events import write_events
from tidemark.sinks.parquet import write_partitioned
from tidemark.sources.scan import scan


def sql_step(spark: SparkSession, sql: str, inputs: Mapping[str, DataFrame] | None = None, cache: bool = False) -> DataFrame:
    """Run ``sql`` over relations visible under their aliases for this step only.

    The aliases are registered as temporary views while the query is
    analysed, then removed (a view of the same name that existed before is
    put back), so no view outlives the step.
    """
    inputs = dict(inputs or {})
    saved = {}
    for alias in inputs:
        if spark.catalog.tableExists(alias):
            try:
                saved[alias] = spark.table(alias)
            except Exception:
                saved[alias] = None
    try:
        for alias, df in inputs.items():
            df.createOrReplaceTempView(alias)
        result = spark.sql(sql)
    finally:
        for alias in inputs:
            spark.catalog.dropTempView(alias)
        for alias, df in saved.items():
            if df is not None:
                df.createOrReplaceTempView(alias)
    return result.persist() if cache else result


def function_step(spark: SparkSession, function: Callable, inputs=None, parameters: Mapping | None = None) -> DataFrame:
    """Apply a table function with parameters to no, one or several relations.

    No relation: ``function(spark, **parameters)``; one DataFrame:
    ``function(df, **parameters)``; a mapping: ``function(**frames, **parameters)``.
    """
    params = dict(parameters or {})
    if inputs is None:
        return function(spark, **params)
    if isinstance(inputs, DataFrame):
        return function(inputs, **params)
    return function(**dict(inputs), **params)


def _resolve(relations: Mapping[str, DataFrame], spec):
    if spec is None:
        return None
    if isinstance(spec, str):
        return {spec: relations[spec]}
    if isinstance(spec, Mapping):
        return {alias: relations[name] for alias, name in spec.items()}
    return {name: relations[name] for name in spec}


def _check_inputs(check: Mapping) -> list[str]:
    spec = check["input"]
    return [spec] if isinstance(spec, str) else list(spec.values())


def _run_check(spark: SparkSession, check: Mapping, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate a check on one relation, or on several: with ``input`` a mapping
    of aliases and ``sql`` a query over them (for instance joined counts to
    reconcile), the rules apply to the query's result."""
    spec = check["input"]
    if isinstance(spec, str):
        df = relations[spec]
        dataset = check.get("dataset", spec)
    else:
        df = sql_step(spark, check["sql"], {alias: relations[name] for alias, name in spec.items()})
        dataset = check.get("dataset", check["name"])
    events = evaluated(rule_events(df, check["rules"], dataset))
    if check.get("events_root"):
        write_events(events, check["events_root"])
    if check.get("raise_on_failure"):
        raise_on_failure(events)
    return events


def run_flow(spark: SparkSession, flow: Mapping) -> dict[str, DataFrame]:
    """Run a flow and return its named relations (check events under ``check:<name>``).

    Cached steps are released when the outputs are written, or the flow fails; the
    returned relations stay usable and are computed again when read."""
    cached: list[DataFrame] = []
    try:
        return _run_steps(spark, flow, cached)
    finally:
        for df in cached:
            df.unpersist()


def _run_steps(spark: SparkSession, flow: Mapping, cached: list[DataFrame]) -> dict[str, DataFrame]:
    relations: dict[str, DataFrame] = {}
    pending_checks = list(flow.get("checks", []))

    def run_ready_checks():
        for check in list(pending_checks):
            if all(name in relations for name in _check_inputs(check)):
                relations[f"check:{check['name']}"] = _run_check(spark, check, relations)
                pending_checks.remove(check)

    for source in flow.get("inputs", []):
        relations[source["name"]] = scan(
            spark,
            source.get("uri"),
            source.get("format", "csv"),
            source.get("options"),
            source.get("schema"),
            source.get("columns"),
            source.get("filter_on"),
        )
    run_ready_checks()
    for step in flow.get("steps", []):
        inputs = _resolve(relations, step.get("inputs"))
        if "sql" in step:
            result = sql_step(spark, step["sql"], inputs)
        else:
            single = inputs is not None and isinstance(step.get("inputs"), str)
            args = next(iter(inputs.values())) if single else inputs
            result = function_step(spark, step["function"], args, step.get("parameters"))
        if step.get("cache"):
            cached.append(result.persist())
        relations[step["name"]] = result
        run_ready_checks()
    if pending_checks:
        missing = sorted({n for c in pending_checks for n in _check_inputs(c) if n not in relations})
        raise KeyError(f"checks name unknown relations: {missing}")
    for output in flow.get("outputs", []):
        df = relations[output["input"]]
        fmt = output.get("format", "parquet")
        if fmt == "parquet" and output.get("partition_by"):
            write_partitioned(
                df,
                output["uri"],
                output["partition_by"],
                output.get("mode", "overwrite"),
                output.get("dynamic", True),
                output.get("files_per_partition"),
                output.get("columns"),
            )
        else:
            out = df.select(*output["columns"]) if output.get("columns") else df
            out.write.mode(output.get("mode", "overwrite")).format(fmt).options(**output.get("options", {})).save(
                output["uri"]
            )
    return relations
