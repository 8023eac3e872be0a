"""Gold aggregates over silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.functions.timefmt import hour_start

GOLD_DDL = "stop_id string, current_status string, total bigint"


def status_counts(silver: DataFrame) -> DataFrame:
    """Rows per ``(current_status, stop_id)`` as ``total``; NULL keys form groups of their own.

    Counts reports, not vehicles. Only two narrow columns are read, so on stored
    silver the Parquet scan prunes every nested struct.
    """
    return silver.groupBy("current_status", "stop_id").agg(F.count(F.lit(1)).alias("total"))


def status_counts_hourly(silver: DataFrame) -> DataFrame:
    """Gold counts split by the UTC hour of the report time (rows with a report time only)."""
    return (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour_start"), "current_status", "stop_id")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def row_count(df: DataFrame) -> DataFrame:
    """Global row count as a one-row table with column ``count``."""
    return df.agg(F.count(F.lit(1)).alias("count"))
