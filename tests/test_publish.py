"""Publishing documented tables: one that fails its audit leaves the catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from transit_lakehouse.operators import quality
from transit_lakehouse.plans import static_jobs


def test_a_failing_table_does_not_stay_published(spark, tmp_path):
    config = quality.load_documentation_config(static_jobs.DOCUMENTATION_CONFIG)
    tables = {}
    for t in config:
        keys = [static_jobs.parse_constraint(c)[1] for c in t.get("table_constraints", [])]
        names = list(dict.fromkeys([*keys, *t.get("column_comments", {})]))
        tables[t["table_name"]] = spark.range(1).select(*(F.lit("a").alias(n) for n in names))

    def publish(run):
        return static_jobs.publish_documented(spark, tables, static_jobs.DOCUMENTATION_CONFIG, "published_of_test",
                                              str(tmp_path / run))

    assert all(r.published for r in publish("1").collect())
    assert all(spark.catalog.tableExists(f"published_of_test.{name}") for name in tables)
    broken = next(t["table_name"] for t in config if t.get("table_constraints"))
    tables[broken] = tables[broken].union(tables[broken])  # its key is no longer unique
    assert {r.table_name for r in publish("2").collect() if not r.published} == {broken}
    assert {n for n in tables if not spark.catalog.tableExists(f"published_of_test.{n}")} == {broken}
