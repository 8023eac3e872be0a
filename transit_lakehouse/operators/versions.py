"""Table versions as an append-only change table.

A change table holds the data columns plus ``_version``, ``_commit_time``,
``_operation`` and ``_change_type`` (``insert``, ``delete``,
``update_preimage``, ``update_postimage``). Reading a version replays the
changes up to it with multiset semantics (rows need no unique key). Writers
append the changes these functions return; one writer at a time is assumed, as
nothing here isolates concurrent commits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

META = ["_version", "_commit_time", "_operation", "_change_type"]
_ADDS = ("insert", "update_postimage")
_REMOVES = ("delete", "update_preimage")


def data_columns(changes: DataFrame) -> list[str]:
    return [c for c in changes.columns if c not in META]


def tag(df: DataFrame, version: int, operation: str, change_type: str = "insert") -> DataFrame:
    """Rows of a commit: the data plus the four change-table columns."""
    return df.select(
        "*", F.lit(version).cast("int").alias("_version"), F.current_timestamp().alias("_commit_time"),
        F.lit(operation).alias("_operation"), F.lit(change_type).alias("_change_type"))


def latest_version(changes: DataFrame) -> int:
    """The newest committed version (-1 for an empty table). Reads one scalar."""
    v = changes.agg(F.max("_version")).first()[0]
    return -1 if v is None else int(v)


def table_as_of(changes: DataFrame, version: int) -> DataFrame:
    """The table's rows as of ``version``: rows added minus rows removed, as multisets."""
    cols = data_columns(changes)
    upto = changes.where(F.col("_version") <= version)
    added = upto.where(F.col("_change_type").isin(*_ADDS)).select(*cols)
    removed = upto.where(F.col("_change_type").isin(*_REMOVES)).select(*cols)
    # Versions made of inserts only need no multiset difference (a one-row probe decides).
    if upto.where(F.col("_change_type").isin(*_REMOVES)).select("_version").limit(1).count() == 0:
        return added
    return added.exceptAll(removed)


def update_where(changes: DataFrame, predicate: Column, assignments: Mapping[str, Column],
                 version: int | None = None) -> DataFrame:
    """Pre- and post-images of the next version; rows with a false or NULL predicate are untouched."""
    current_version = latest_version(changes)
    version = current_version + 1 if version is None else version
    matched = table_as_of(changes, current_version).where(F.coalesce(predicate, F.lit(False)))
    pre = tag(matched, version, "UPDATE", "update_preimage")
    post = tag(matched.withColumns(dict(assignments)), version, "UPDATE", "update_postimage")
    return pre.unionByName(post)


def restore_version(changes: DataFrame, version: int, new_version: int | None = None) -> DataFrame:
    """Changes that bring back the state of ``version`` as a new version; history is kept.

    Only changes made after ``version`` are read: what they removed and did not add
    again returns, and what they added and did not remove again goes.
    """
    current_version = latest_version(changes)
    new_version = current_version + 1 if new_version is None else new_version
    later, cols = changes.where(F.col("_version") > version), data_columns(changes)
    added = later.where(F.col("_change_type").isin(*_ADDS)).select(*cols)
    removed = later.where(F.col("_change_type").isin(*_REMOVES)).select(*cols)
    ins = tag(removed.exceptAll(added), new_version, "RESTORE", "insert")
    dels = tag(added.exceptAll(removed), new_version, "RESTORE", "delete")
    return ins.unionByName(dels)


def version_history(changes: DataFrame) -> DataFrame:
    """Per version, newest first: commit time, operation, rows as of it and rows it changed.

    ``changed`` counts rows inserted, updated (post-images) or put back.
    """
    per = changes.groupBy("_version").agg(
        F.max("_commit_time").alias("timestamp"),
        F.first("_operation").alias("operation"),
        F.count_if(F.col("_change_type").isin(*_ADDS)).alias("changed"),
        (F.count_if(F.col("_change_type").isin(*_ADDS)) - F.count_if(F.col("_change_type").isin(*_REMOVES)))
        .alias("_delta"),
    )
    w = Window.orderBy("_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        F.col("_version").alias("version"), "timestamp", "operation",
        F.sum("_delta").over(w).alias("rows"), "changed",
    ).orderBy(F.col("version").desc())


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row-level differences between two states of a keyed table.

    ``insert`` (key only after), ``delete`` (key only before), and for changed
    keys ``update_preimage`` / ``update_postimage``; NULL equals NULL.
    """
    keys = list(keys)
    values = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full_outer")
    in_b, in_a = F.col("_in_b").isNotNull(), F.col("_in_a").isNotNull()
    changed = in_a & in_b & ~F.col("_b").eqNullSafe(F.col("_a"))
    rows = F.when(in_a & ~in_b, F.array(F.struct(F.lit("insert").alias("t"), F.col("_a").alias("v")))) \
        .when(in_b & ~in_a, F.array(F.struct(F.lit("delete").alias("t"), F.col("_b").alias("v")))) \
        .when(changed, F.array(F.struct(F.lit("update_preimage").alias("t"), F.col("_b").alias("v")),
                               F.struct(F.lit("update_postimage").alias("t"), F.col("_a").alias("v"))))
    out = j.select(*keys, F.explode(rows).alias("_c"))
    return out.select(*keys, F.col("_c.t").alias("change_type"), *[F.col(f"_c.v.{c}").alias(c) for c in values])
