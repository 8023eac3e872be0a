"""Static timetable jobs: load CSV files into tables, audit their keys, publish documented tables, pathways."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.operators import graph, quality
from transit_lakehouse.session import checkpointed
from transit_lakehouse.sources.files import load_csv_tables
from transit_lakehouse.sources.tables import register_table, unregister_table, write_table

# Documentation of the published timetable tables: comments and primary keys.
DOCUMENTATION_CONFIG = json.dumps({
    "catalogs": [{
        "catalog_name": "spark_catalog",
        "schemas": [{
            "schema_name": "transit_static",
            "schema_comment": "Static timetable tables of the rail network",
            "tables": [
                {"table_name": "levels", "table_comment": "Levels of stations, as in the static 'levels.txt' file",
                 "column_comments": {"level_id": "Id of the level", "level_index": "Numeric index of the level",
                                     "level_name": "Name of the level, e.g. \"Platform\" or 'Concourse'"},
                 "table_constraints": ["CONSTRAINT levels_pk PRIMARY KEY(level_id)"]},
                {"table_name": "pathways", "table_comment": "Walkways between stops, as in 'pathways.txt'",
                 "column_comments": {"pathway_id": "Id of the pathway", "from_stop_id": "Stop it starts at",
                                     "to_stop_id": "Stop it ends at", "pathway_mode": "Kind of pathway (1-7)",
                                     "is_bidirectional": "1 when it can be walked both ways",
                                     "traversal_time": "Seconds needed to walk it"},
                 "table_constraints": ["CONSTRAINT pathway_pk PRIMARY KEY(pathway_id)"]},
            ],
        }],
    }],
})


def timetable_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: name, data rows and header columns."""
    parts = [df.agg(F.count(F.lit(1)).alias("data_rows")).select(
        F.lit(name).alias("table_name"), "data_rows", F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in sorted(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def static_timetable_load(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Load every CSV file of ``csv_dir`` into its own table below ``root`` (replaced on rerun)."""
    return timetable_summary(load_csv_tables(spark, csv_dir, root=root))


def parse_constraint(text: str) -> tuple[str, str]:
    """``CONSTRAINT name PRIMARY KEY(col)`` to ``(name, col)``."""
    import re

    m = re.match(r"\s*CONSTRAINT\s+(\w+)\s+PRIMARY\s+KEY\s*\(\s*(\w+)\s*\)", text, re.I)
    if not m:
        raise ValueError(f"unsupported constraint {text!r}")
    return m.group(1), m.group(2)


def publish_documented(spark: SparkSession, tables: dict[str, DataFrame], config_text: str,
                       database: str, root: str) -> DataFrame:
    """Audit configured tables against their primary keys; publish passing ones with comments.

    A published table is written at ``root/<table>`` and registered as
    ``database.table`` with its table and column comments (quotes kept intact). A table that
    fails is taken out of the catalog, so no earlier version stays published.
    Returns one row per constraint with its violations and whether its table was published.
    """
    entries = quality.load_documentation_config(config_text)
    constraints = []
    for t in entries:
        for c in t.get("table_constraints", []):
            name, col = parse_constraint(c)
            constraints.append({"table": t["table_name"], "name": name, "kind": "primary_key", "column": col})
    audit = checkpointed(quality.audit_constraints(tables, constraints))
    failing = {r.table_name for r in audit.where(F.col("violations") > 0).select("table_name").distinct().collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_database'")
    for t in entries:
        name = t["table_name"]
        if name in failing:
            unregister_table(spark, f"{database}.{name}")
            continue
        path = f"{root}/{name}"
        write_table(tables[name], path)
        full = f"{database}.{name}"
        register_table(spark, full, path)
        if t.get("table_comment"):
            spark.sql(f"COMMENT ON TABLE {full} IS {quality.comment_sql_literal(t['table_comment'])}")
        for col, text in t.get("column_comments", {}).items():
            spark.sql(f"ALTER TABLE {full} ALTER COLUMN {col} COMMENT {quality.comment_sql_literal(text)}")
    return audit.select("table_name", "constraint_name", "violations",
                        (~F.col("table_name").isin(*sorted(failing))).alias("published") if failing
                        else F.lit(True).alias("published"))


def timetable_constraints() -> list[dict]:
    """Key, not-null, foreign-key and check rules of the stops, levels and pathways tables."""
    mode = F.col("pathway_mode")
    return [
        {"table": "levels", "name": "levels_pk", "kind": "primary_key", "column": "level_id"},
        {"table": "pathways", "name": "pathway_pk", "kind": "primary_key", "column": "pathway_id"},
        {"table": "pathways", "name": "pathway_traversal_time_not_null", "kind": "not_null",
         "column": "traversal_time"},
        {"table": "pathways", "name": "pathway_from_stop_fk", "kind": "foreign_key", "column": "from_stop_id",
         "ref_table": "stops", "ref_column": "stop_id"},
        {"table": "pathways", "name": "pathway_to_stop_fk", "kind": "foreign_key", "column": "to_stop_id",
         "ref_table": "stops", "ref_column": "stop_id"},
        {"table": "pathways", "name": "pathway_mode_check", "kind": "check", "column": "pathway_mode",
         "condition": F.when(mode.isNull(), F.lit(True)).otherwise(
             mode.rlike("^[+]?[0-9]+$") & mode.try_cast("int").between(1, 7))},
    ]


def audit_timetable(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.audit_constraints(tables, timetable_constraints())


def pathway_station_complexes(pathways: DataFrame) -> DataFrame:
    """Stops grouped into complexes connected by pathways (either direction)."""
    return graph.connected_components(pathways, "from_stop_id", "to_stop_id")


def pathway_walk_times(pathways: DataFrame) -> DataFrame:
    """Shortest walking time between every ordered pair of stops joined by pathways."""
    p = pathways.select("from_stop_id", "to_stop_id", F.col("traversal_time").try_cast("bigint").alias("w"),
                        "is_bidirectional")
    forward = p.select(F.col("from_stop_id").alias("s"), F.col("to_stop_id").alias("d"), "w")
    backward = p.where(F.col("is_bidirectional") == "1").select(
        F.col("to_stop_id").alias("s"), F.col("from_stop_id").alias("d"), "w")
    return graph.shortest_paths(forward.union(backward), "s", "d", "w")
