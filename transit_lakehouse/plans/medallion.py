"""Batch medallion flow: landed files to bronze, silver and gold tables, safe to rerun.

Each task reads only the previous task's stored table and overwrites its own,
so running the flow again over the same landing folder changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.operators import gold
from transit_lakehouse.plans import inputs
from transit_lakehouse.sources.files import ingest_raw_feed
from transit_lakehouse.sources.tables import insert_declared, read_table, write_table


def bronze_task(spark: SparkSession, landing: str, root: str) -> None:
    write_table(ingest_raw_feed(spark, landing), f"{root}/bronze")


def silver_task(spark: SparkSession, root: str) -> None:
    silver = inputs.with_ingest_date(inputs.silver(read_table(spark, f"{root}/bronze")))
    write_table(silver, f"{root}/silver", partition_by=["ingest_date"])


def gold_task(spark: SparkSession, root: str) -> None:
    insert_declared(gold.status_counts(read_table(spark, f"{root}/silver")), f"{root}/gold", gold.GOLD_DDL)


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    parts = [read_table(spark, f"{root}/{t}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in ("bronze", "silver", "gold")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def batch_medallion(spark: SparkSession, landing: str, root: str, runs: int = 1) -> DataFrame:
    """Run bronze, silver and gold ``runs`` times; return each table's row count."""
    for _ in range(runs):
        bronze_task(spark, landing, root)
        silver_task(spark, root)
        gold_task(spark, root)
    return table_sizes(spark, root)
