"""Flat-feed and event-log jobs against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import duck_rows, norm, rows_of
from transit_lakehouse.plans import event_jobs, report_jobs, report_sql

CASES = [
    ("report_dedup", report_jobs.report_dedup, report_sql.REPORT_DEDUP_SQL),
    ("dwell_hotspots", report_jobs.dwell_hotspots, report_sql.DWELL_HOTSPOTS_SQL),
    ("map_wait_layer", report_jobs.map_wait_layer, report_sql.MAP_WAIT_LAYER_SQL),
    ("stop_visit_dwell", report_jobs.stop_visit_dwell, report_sql.STOP_VISIT_DWELL_SQL),
    ("headway_per_stop", report_jobs.headway_per_stop, report_sql.HEADWAY_PER_STOP_SQL),
    ("segment_run_times", report_jobs.segment_run_times, report_sql.SEGMENT_RUN_TIMES_SQL),
    ("dwell_anomalies", report_jobs.dwell_anomalies, report_sql.DWELL_ANOMALIES_SQL),
    ("busiest_stops_topk", report_jobs.busiest_stops_topk, report_sql.BUSIEST_STOPS_TOPK_SQL),
    ("trip_summary", report_jobs.trip_summary, report_sql.TRIP_SUMMARY_SQL),
    ("vehicle_latest_position", report_jobs.vehicle_latest_position, report_sql.VEHICLE_LATEST_POSITION_SQL),
    ("stale_vehicle_reports", report_jobs.stale_vehicle_reports, report_sql.STALE_VEHICLE_REPORTS_SQL),
    ("gps_fault_quarantine", report_jobs.gps_fault_quarantine, report_sql.GPS_FAULT_QUARANTINE_SQL),
    ("stop_occupancy_profile", report_jobs.stop_occupancy_profile, report_sql.STOP_OCCUPANCY_PROFILE_SQL),
    ("distinct_trains_per_stop_hour", report_jobs.distinct_trains_per_stop_hour,
     report_sql.DISTINCT_TRAINS_PER_STOP_HOUR_SQL),
    ("change_feed", report_jobs.change_feed, report_sql.CHANGE_FEED_SQL),
    ("hex_dwell_hotspots", report_jobs.hex_dwell_hotspots, report_sql.HEX_DWELL_HOTSPOTS_SQL),
    ("flow_metrics", event_jobs.flow_metrics, report_sql.FLOW_METRICS_SQL),
    ("event_log_quality_report", event_jobs.event_log_quality_report, report_sql.EVENT_LOG_QUALITY_REPORT_SQL),
    ("flow_run_status", event_jobs.flow_run_status, report_sql.FLOW_RUN_STATUS_SQL),
    ("expectation_trend", event_jobs.expectation_trend, report_sql.EXPECTATION_TREND_SQL),
]

TABLES = ["vehicle_reports", "event_log"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, job, sql, scale):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    got = job(spark, data_dir)
    cols, want = duck_rows(sql, data_dir, TABLES)
    assert got.columns == cols
    assert rows_of(got) == want


def test_hex_cells_match_sql_up_to_edges(spark, sf01):
    got = {(norm(r.latitude), norm(r.longitude)): (r.hex_q, r.hex_r) for r in report_jobs.hex_cells(spark, sf01).collect()}
    _, want = duck_rows(report_sql.HEX_CELLS_SQL, sf01, TABLES)
    assert len(got) == len(want)
    same = sum(1 for lat, lon, q, r in want if got[(lat, lon)] == (q, r))
    assert same == len(want)
