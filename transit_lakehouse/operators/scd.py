"""Slowly changing dimensions over silver rows.

Type 2 history gives every version of a key a validity interval
``[start_at, end_at)``; ``end_at`` is NULL for the current version. The result
depends only on the set of ``(key, sequence)`` observations, never on arrival
order, so batch, streaming and replayed runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from transit_lakehouse.operators.reports import pick_one


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def next_in_sequence(df: DataFrame, keys: Sequence[str], sequence_by: str, name: str,
                     bucket: Column | None = None, distinct: bool = False,
                     following: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the next greater ``sequence_by`` of the same key (NULL for the last).

    With ``bucket`` (an expression of the sequence, e.g. its day) the window runs
    per ``(key, bucket)`` so one long-lived key is spread over many tasks; the last
    row of each bucket takes the first value of the key's next bucket, found with
    a window over the one-row-per-bucket summary. With ``distinct`` only one row
    of each ``(key, sequence)`` is kept, inside the same window partitioning, so
    the wide rows are shuffled once. If ``df`` holds only some of the buckets, pass
    ``following``: the keys, ``_seq_bucket`` and ``_seq_next_first``, the first value
    after that bucket.
    """
    b = df.withColumn("_seq_bucket", bucket if bucket is not None else F.lit(0))
    narrow = b.select(*keys, "_seq_bucket", sequence_by)
    w = Window.partitionBy(*keys, "_seq_bucket").orderBy(sequence_by)
    if distinct:
        b = b.withColumn("_seq_prev", F.lag(sequence_by).over(w))
        b = b.where(F.col("_seq_prev").isNull() | (F.col("_seq_prev") != F.col(sequence_by))).drop("_seq_prev")
    inner = b.withColumn(name, F.lead(sequence_by).over(w))
    if bucket is None:
        return inner.drop("_seq_bucket")
    if following is None:
        # Bucket firsts need only the key columns (repeats do not change a minimum).
        firsts = narrow.groupBy(*keys, "_seq_bucket").agg(F.min(sequence_by).alias("_seq_first"))
        wb = Window.partitionBy(*keys).orderBy("_seq_bucket")
        following = firsts.select(*keys, "_seq_bucket", F.lead("_seq_first").over(wb).alias("_seq_next_first"))
    joined = inner.join(following, [*keys, "_seq_bucket"], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_seq_next_first"))).drop(
        "_seq_bucket", "_seq_next_first")


def scd2_history(changes: DataFrame, keys="id", sequence_by: str = "ingest_time",
                 track: Sequence[str] | None = None, bucket: Column | None = None,
                 following: DataFrame | None = None) -> DataFrame:
    """Every version of each key with ``start_at`` and ``end_at``.

    One version per distinct ``(key, sequence)``: rows repeated within one
    sequence value collapse to one of them. Without ``track`` every sequence
    value opens a version; with ``track`` a version opens only when one of the
    tracked columns changes (NULL equals NULL). ``bucket`` and ``following`` are those
    of :func:`next_in_sequence`.
    """
    keys = _as_list(keys)
    if not track:
        hist = next_in_sequence(changes, keys, sequence_by, "end_at", bucket, distinct=True, following=following)
        return hist.withColumn("start_at", F.col(sequence_by)).select(*changes.columns, "start_at", "end_at")
    one = changes.dropDuplicates([*keys, sequence_by])
    w = Window.partitionBy(*keys).orderBy(sequence_by)
    same = F.lit(True)
    for c in track:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    opened = one.withColumn("_open", F.coalesce(~same, F.lit(True)) | F.lag(sequence_by).over(w).isNull())
    one = opened.where("_open").drop("_open")
    hist = next_in_sequence(one, keys, sequence_by, "end_at", bucket, following=following)
    return hist.withColumn("start_at", F.col(sequence_by)).select(*one.columns, "start_at", "end_at")


def scd1_latest(changes: DataFrame, keys="id", sequence_by: str = "ingest_time") -> DataFrame:
    """The latest row per key (type 1)."""
    return pick_one(changes, _as_list(keys), [sequence_by], latest=True)


def scd2_intervals(history: DataFrame, ids, key: str = "id", sequence_by: str = "ingest_time") -> DataFrame:
    """Timeline of chosen keys, matched as text: sequence, key, start_at, end_at."""
    return history.where(F.col(key).isin([str(i) for i in ids])).select(sequence_by, key, "start_at", "end_at")
