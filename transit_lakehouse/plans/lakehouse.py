"""All layers of the lakehouse as named tables, built together and published as one set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.operators import gold
from transit_lakehouse.plans import inputs
from transit_lakehouse.session import new_work_dir
from transit_lakehouse.sources.files import ingest_raw_feed, load_csv_tables
from transit_lakehouse.sources.tables import insert_declared, read_table, register_table, write_table


def lakehouse_build(spark: SparkSession, landing: str, root: str, timetable: str, database: str) -> DataFrame:
    """Build bronze, silver, gold and timetable tables and publish them by name in ``database``.

    ``landing`` holds feed response files and ``timetable`` headed CSV files. Every run writes all
    tables into a new folder below ``root`` and moves the names there only when the last one is
    written, so a rerun replaces rows and a run that fails leaves the earlier tables in place.
    Folders of earlier runs stay until you delete them. Returns the profile of the tables.
    """
    run = new_work_dir(spark, "run", root)
    paths = {f"{layer}_train_data": f"{run}/{layer}_train_data" for layer in ("bronze", "silver", "gold")}
    bronze, silver, gold_path = paths.values()
    write_table(ingest_raw_feed(spark, landing), bronze)
    write_table(inputs.silver(read_table(spark, bronze)), silver)
    insert_declared(gold.status_counts(read_table(spark, silver)), gold_path, gold.GOLD_DDL)
    paths |= {name: f"{run}/timetable/{name}" for name in load_csv_tables(spark, timetable, root=f"{run}/timetable")}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_database'")
    for name, path in paths.items():
        register_table(spark, f"{database}.{name}", path)
    return table_profile(spark, database, list(paths))


def table_profile(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of each named table: the table's rows and those where the column isn't NULL."""
    profile = None
    for name in names:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(F.count("*").alias("rows"), F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.count(F.when(F.col(f"`{c}`").isNotNull(), 1)).alias("filled"))
            for c in table.columns)).alias("columns"))
        part = counts.select(F.lit(name).alias("table_name"), "rows", F.explode("columns").alias("c")).select(
            "table_name", "c.column_name", "rows", "c.filled")
        profile = part if profile is None else profile.unionByName(part)
    return profile
