"""Station calls and station activity against plain Python."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.conftest import data_root
from transit_lakehouse.plans import calls

SCALES = ["sf0.01", "odd"]


def _visits(folder):
    """(trip, date, stop, arrived, departed) of every run of reports at one stop."""
    kept = {}
    for r in pq.read_table(os.path.join(folder, "vehicle_reports.parquet")).to_pylist():
        key, order = (r["timestamp"], r["trip_id"]), (r["ingest_time"], r["id"])
        if key not in kept or order < kept[key][0]:
            kept[key] = order, r
    trips = collections.defaultdict(list)
    for _, r in kept.values():
        if None not in (r["trip_id"], r["timestamp"], r["stop_id"], r["current_status"]):
            trips[r["trip_id"], r["start_date"]].append((r["timestamp"], r["stop_id"], r["current_status"]))
    for trip, reports in trips.items():
        last = None
        for at, stop, status in sorted(reports):
            if last and (status != 1 or stop != last[0]):
                yield *trip, *last
                last = None
            if status == 1:
                last = stop, last[1] if last else at, at
        if last:
            yield *trip, *last


@pytest.mark.parametrize("scale", SCALES)
def test_call_history(spark, scale):
    folder = os.path.join(data_root(), scale)
    routes, listed = collections.defaultdict(set), collections.defaultdict(lambda: collections.defaultdict(list))
    for r in pq.read_table(os.path.join(folder, "vehicle_reports.parquet")).to_pylist():
        routes[r["trip_id"], r["start_date"]].add(r["route_id"])
    for row, e in brute.entities(folder):
        trip = e.get("trip_update", {}).get("trip", {})
        routes[trip.get("trip_id"), trip.get("start_date")].add(trip.get("route_id"))
        for call in e.get("trip_update", {}).get("stop_time_update", []):
            if "trip_id" in trip and "stop_id" in call:
                listed[trip["trip_id"], trip.get("start_date"), call["stop_id"]][row["timestamp"]].append(call)

    def least(values):
        return min((v for v in values if v is not None), default=None)

    want = {}
    for key, polls in listed.items():
        latest, times = polls[max(polls)], []
        for event in ("arrival", "departure"):
            pairs = [(brute.as_int(c.get(event, {}).get("time")), brute.as_int(c.get(event, {}).get("delay"))) for c in latest]
            times.append((least(t - d if t is not None and d is not None else None for t, d in pairs), least(t for t, _ in pairs)))
        want[key] = [times[0][0], times[1][0], times[0][1], times[1][1],
                     any(c.get("schedule_relationship") == "SKIPPED" for c in latest), None, None]
    for trip, date, stop, arrived, departed in _visits(folder):
        row = want.setdefault((trip, date, stop), [None] * 7)
        row[5:] = least([row[5], arrived]), max(row[6] or departed, departed)
    rows = {(*key, least(routes[key[:2]]), *row, row[5] - row[0] if None not in (row[5], row[0]) else None) for key, row in want.items()}
    got = calls.call_history(spark, folder).collect()
    assert len(got) == len(rows) > 0 and {tuple(r) for r in got} == rows


def test_station_scorecard_counts_every_visit_once(spark, tmp_path):
    visits = spark.createDataFrame([("t1", "p1", 10), ("t1", "p2", 20), ("t2", "p1", 60), ("t2", "x", 5)], "trip_id string, stop_id string, dwell_s long")
    stops = spark.createDataFrame([("p1", "S", None), ("p1", "S", None), ("p2", "S", "9"), ("S", None, "07"), ("S", None, None)],
                                  "stop_id string, parent_station string, stop_code string")
    stations = spark.createDataFrame([("07", "Zoo", None), ("07", "Älm  Road", "URBAN"), ("7", "Other", "RURAL"), (None, "None", None)],
                                     "stop_code string, generalname string, urbanity string")
    for _ in range(2):
        got = calls.station_scorecard(visits, stops, stations, str(tmp_path), "scorecard_test")
    want = [("S", "Zoo", "URBAN", 2, 3, 2, 30.0), ("x", None, None, 1, 1, 1, 5.0)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in spark.table("scorecard_test").collect()) == want
