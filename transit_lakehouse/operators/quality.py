"""Data quality: pipeline event-log metrics, rule evaluation and constraint audits."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from transit_lakehouse.functions.timefmt import ts_hour_start

EXPECTATIONS_TYPE = "array<struct<name:string,dataset:string,passed_records:bigint,failed_records:bigint>>"


def _path(details: str, path: str) -> Column:
    return F.get_json_object(F.col(details), path)


def with_metrics(event_log: DataFrame) -> DataFrame:
    """Events whose details carry ``flow_progress.metrics``."""
    return event_log.where(_path("details", "$.flow_progress.metrics").isNotNull())


def flow_metrics(event_log: DataFrame) -> DataFrame:
    """Output rows and dropped records of progress events that have metrics (repeats kept)."""
    return with_metrics(event_log).select(
        "id", "timestamp", F.col("origin.flow_name").alias("flow_name"),
        _path("details", "$.flow_progress.metrics.num_output_rows").cast("bigint").alias("num_output_rows"),
        _path("details", "$.flow_progress.data_quality.dropped_records").cast("bigint").alias("dropped_records"),
    )


def quality_report(event_log: DataFrame, newest_first: bool = True) -> DataFrame:
    """One row per expectation result of each progress event with metrics."""
    exps = F.from_json(_path("details", "$.flow_progress.data_quality.expectations"), EXPECTATIONS_TYPE)
    out = (
        with_metrics(event_log)
        .select("id", "timestamp", F.explode(exps).alias("e"))
        .select("id", "timestamp", "e.dataset", "e.name", "e.failed_records", "e.passed_records")
    )
    return out.orderBy(F.col("timestamp").desc()) if newest_first else out


def distinct_events(event_log: DataFrame) -> DataFrame:
    """One row per event id (repeated events are identical copies)."""
    return event_log.dropDuplicates(["id"])


def flow_run_status(event_log: DataFrame) -> DataFrame:
    """Final status, event count and output rows per (update, flow) of progress events."""
    ev = distinct_events(event_log).where(F.col("event_type") == "flow_progress").select(
        F.col("origin.update_id").alias("update_id"), F.col("origin.flow_name").alias("flow_name"),
        "timestamp", "id",
        _path("details", "$.flow_progress.status").alias("status"),
        _path("details", "$.flow_progress.metrics.num_output_rows").cast("bigint").alias("rows"),
    )
    return ev.groupBy("update_id", "flow_name").agg(
        F.max(F.struct("timestamp", "id", "status"))["status"].alias("final_status"),
        F.count("*").alias("events"),
        F.sum("rows").alias("output_rows"),
    )


def expectation_trend(event_log: DataFrame) -> DataFrame:
    """Pass and fail counts per dataset, rule and UTC hour over distinct events."""
    rep = quality_report(distinct_events(event_log), newest_first=False)
    g = rep.groupBy("dataset", "name", ts_hour_start("timestamp").alias("hour_start")).agg(
        F.count("*").alias("events"), F.sum("passed_records").alias("passed_records"),
        F.sum("failed_records").alias("failed_records"))
    total = F.col("passed_records") + F.col("failed_records")
    return g.withColumn("fail_rate", F.when(total != 0, F.col("failed_records") / total))


def expectation_metrics(df: DataFrame, dataset: str, rules: Mapping[str, Column],
                        drop: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Evaluate named boolean rules; a NULL result counts as failed.

    Returns ``(kept rows, metrics, event)``: rows passing every rule in ``drop``;
    one row per rule with ``dataset, name, passed_records, failed_records``; and a
    one-row ``details`` JSON document in the event-log shape
    (``flow_progress.metrics.num_output_rows`` and ``data_quality``). All counts
    come from a single aggregate pass over ``df``.
    """
    keep = F.lit(True)
    for n in drop:
        keep = keep & F.coalesce(rules[n], F.lit(False))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(keep).alias("_kept")]
    for name, rule in rules.items():
        ok = F.coalesce(rule, F.lit(False))
        aggs += [F.count_if(ok).alias(f"{name}__p"), F.count_if(~ok).alias(f"{name}__f")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(n).alias("name"), F.lit(dataset).alias("dataset"),
                 F.col(f"{n}__p").alias("passed_records"), F.col(f"{n}__f").alias("failed_records"))
        for n in rules
    ])
    metrics = wide.select(F.explode(entries).alias("m")).select(
        "m.dataset", "m.name", "m.passed_records", "m.failed_records")
    event = wide.select(F.to_json(F.struct(F.struct(
        F.struct(F.col("_kept").alias("num_output_rows")).alias("metrics"),
        F.struct((F.col("_rows") - F.col("_kept")).alias("dropped_records"), entries.alias("expectations"))
        .alias("data_quality"),
    ).alias("flow_progress"))).alias("details"))
    return df.where(keep), metrics, event


# ---------------------------------------------------------------- constraints

def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL plus rows whose key value occurs more than once (one-row ``violations``)."""
    per_key = table.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint").alias("violations"))


def not_null_violations(table: DataFrame, column: str) -> DataFrame:
    return table.agg(F.count_if(F.col(column).isNull()).alias("violations"))


def foreign_key_violations(table: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no parent key (left anti join)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = table.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count("*").alias("violations"))


def check_violations(table: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; NULL never violates."""
    return table.agg(F.count_if(~F.coalesce(condition, F.lit(True))).alias("violations"))


def audit_constraints(tables: Mapping[str, DataFrame], constraints: Sequence[Mapping]) -> DataFrame:
    """Violations per constraint.

    Each constraint is a mapping with ``table``, ``name``, ``kind`` (``primary_key``,
    ``not_null``, ``foreign_key`` or ``check``) and ``column``; foreign keys add
    ``ref_table`` and ``ref_column``, checks give ``condition`` (a Column).
    """
    parts = []
    for c in constraints:
        t = tables[c["table"]]
        kind = c["kind"]
        if kind == "primary_key":
            v = primary_key_violations(t, c["column"])
        elif kind == "not_null":
            v = not_null_violations(t, c["column"])
        elif kind == "foreign_key":
            v = foreign_key_violations(t, c["column"], tables[c["ref_table"]], c["ref_column"])
        elif kind == "check":
            v = check_violations(t, c["condition"])
        else:
            raise ValueError(f"unknown constraint kind {kind!r}")
        parts.append(v.select(F.lit(c["table"]).alias("table_name"), F.lit(c["name"]).alias("constraint_name"),
                              F.lit(kind).alias("kind"), F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_sql_literal(text: str) -> str:
    """A SQL string literal that keeps quotes and backslashes intact."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def load_documentation_config(text: str) -> list[dict]:
    """Flatten a documentation config (catalogs > schemas > tables) to one dict per table."""
    cfg = json.loads(text)
    out = []
    for cat in cfg.get("catalogs", []):
        for sch in cat.get("schemas", []):
            for tbl in sch.get("tables", []):
                out.append({"catalog": cat.get("catalog_name"), "schema": sch.get("schema_name"),
                            "schema_comment": sch.get("schema_comment"), **tbl})
    return out
