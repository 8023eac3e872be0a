"""Physical plans keep the properties large inputs need: pruned scans, pushed filters, partial aggregation."""

from __future__ import annotations

import contextlib
import io
import os
import re

from transit_lakehouse.operators import feed, gold, reports
from transit_lakehouse.plans import feed_jobs, inputs
from transit_lakehouse.session import new_work_dir
from transit_lakehouse.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _stored_silver(spark, data_dir):
    path = new_work_dir(spark, "plan_silver") + "/silver"
    return feed_jobs.build_silver(spark, inputs.feed_polls(spark, data_dir), path)


def test_gold_reads_two_columns_of_stored_silver(spark, sf001):
    plan = _plan(gold.status_counts(_stored_silver(spark, sf001)))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "current_status" in read and "stop_id" in read
    assert "entity" not in read and "position" not in read


def test_id_filter_reaches_the_scan_as_text(spark, sf001):
    plan = _plan(feed.filter_ids(_stored_silver(spark, sf001), ["1", "2", "10"]))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "In(id" in pushed


def test_dedup_combines_before_the_shuffle(spark, sf001):
    plan = _plan(reports.dedup_reports(inputs.vehicle_reports(spark, sf001)))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange")


def test_trip_summary_counts_reports_before_its_distinct_counts(spark):
    rows = spark.createDataFrame([], "trip_id string, id string, route_id string, timestamp long, stop_id string, current_status long")
    plan = _plan(reports.trip_summary(rows.repartition(2))).split("\n\n")[0]
    assert plan.rindex("HashAggregate") > plan.rindex("Expand")


def test_hot_key_windows_are_bucketed(spark, sf001):
    visits = reports.stop_visits(reports.dedup_reports(inputs.vehicle_reports(spark, sf001)))
    plan = _plan(reports.headway_per_stop(visits))
    # The per-stop window runs over (stop, hour bucket) rows, not over all visits of a stop.
    assert re.search(r"\[stop_id#\d+, _b#\d+L?\]", plan)


def test_single_split_input_is_spread_before_decoding(spark, sf001):
    plan = _plan(feed_jobs.status_counts(spark, sf001))
    assert "RoundRobinPartitioning" in plan
    assert "MapInArrow" in plan


def test_stored_silver_is_partitioned_by_poll_day(spark, sf001):
    silver = _stored_silver(spark, sf001)
    days = {r.ingest_date for r in silver.select("ingest_date").distinct().collect()}
    path = silver.inputFiles()[0]
    assert any(f"ingest_date={d}" in path for d in days)
    plan = _plan(read_table(spark, os.path.dirname(os.path.dirname(path))).where("ingest_date = '2000-01-01'"))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
