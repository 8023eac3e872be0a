"""Deduplicated silver, announced loads, missed changes and travel times against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from tests import brute
from tests.conftest import data_root
from transit_lakehouse.plans import calls, feed_jobs, forecast_scores, inputs, passengers, static_jobs
from transit_lakehouse.sources.files import load_csv_tables

SCALES = ["sf0.01", "odd"]
LOADS = ["EMPTY", "MANY_SEATS_AVAILABLE", "FEW_SEATS_AVAILABLE", "STANDING_ROOM_ONLY", "CRUSHED_STANDING_ROOM_ONLY", "FULL"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _entities_of_each_poll_once(scale):
    chosen = {}
    for row, e in brute.entities(_dir(scale)):
        if chosen.setdefault((row["source"], row["timestamp"]), id(row)) == id(row):
            yield row, e


@pytest.mark.parametrize("scale", SCALES)
def test_silver_dedup(spark, scale):
    want = collections.Counter((row["source"], row["timestamp"], e["id"], e.get("vehicle", {}).get("stop_id"))
                               for row, e in _entities_of_each_poll_once(scale))
    got = feed_jobs.silver_dedup(spark, _dir(scale))
    assert got.columns[:3] == ["source", "ingest_time", "id"] and len(got.columns) == 14
    assert collections.Counter(map(tuple, got.select("source", "ingest_time", "id", "stop_id").collect())) == want
    once, all_rows = set(map(tuple, got.drop("source").distinct().collect())), feed_jobs.silver_decode_job(spark, _dir(scale))
    assert once == set(map(tuple, all_rows.distinct().collect())) and all_rows.count() > got.count()


@pytest.mark.parametrize("scale", SCALES)
def test_predicted_load_accuracy(spark, scale):
    reported, announced = collections.defaultdict(list), collections.defaultdict(list)

    def add(loads, poll, trip, stop, carriages):
        for c in carriages:
            if c.get("occupancy_status") in LOADS and stop and "trip_id" in trip:
                loads[trip["trip_id"], trip.get("start_date"), stop, c["position_in_consist"]].append(
                    (poll, LOADS.index(c["occupancy_status"])))

    for row, e in brute.entities(_dir(scale)):
        v, update = e.get("vehicle", {}), e.get("trip_update", {})
        if v.get("current_status") == "STOPPED_AT":
            add(reported, row["timestamp"], v.get("trip", {}), v.get("stop_id"), v.get("[transit_realtime.consist]", []))
        for s in update.get("stop_time_update", []):
            add(announced, row["timestamp"], update.get("trip", {}), s.get("stop_id"),
                s.get("[transit_realtime.carriage_seq_predictive_occupancy]", []))
    want = set()
    for key, seen in reported.items():
        before = [a for a in announced[key] if a[0] < min(seen)[0]]
        if before:
            (at, level), actual = max(before), max(seen)[1]
            want.add((*key, at, LOADS[level], LOADS[actual], level - actual))
    got = passengers.predicted_load_accuracy(spark, _dir(scale)).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_missed_connections(spark, scale, tmp_path):
    folder, rows = brute.timetable(_dir(scale), tmp_path)
    tables = load_csv_tables(spark, folder, root=str(tmp_path / "tables"))
    history = calls.call_history(spark, _dir(scale))
    walks = static_jobs.pathway_walk_times(tables["pathways"])
    walk = {(r.from_stop_id, r.to_stop_id): r.walk_s for r in walks.collect()}
    station, at = brute.stations(rows["stops.txt"]), collections.defaultdict(list)
    for c in history.collect():
        if c.skipped is False and None not in (c.route_id, c.planned_arrival, c.planned_departure, c.arrived, c.departed):
            at[station(c.stop_id)].append(c)
    waits = collections.defaultdict(list)
    for place, served in at.items():
        for a in served:
            for b in served:
                least = walk.get((a.stop_id, b.stop_id), 0)
                if a.route_id != b.route_id and least <= b.planned_departure - a.planned_arrival <= 900:
                    wait = b.departed - a.arrived
                    waits[place, a.route_id, b.route_id].append(None if wait < least else wait)
    want = {}
    for key, found in waits.items():
        met = [w for w in found if w is not None]
        want[key] = len(found), len(found) - len(met), pytest.approx(sum(met) / len(met)) if met else None
    got = passengers.missed_connections(history, tables["stops"], walks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0


def test_a_change_needs_the_walk_between_platforms(spark):
    call = "stop_id string, route_id string, skipped boolean, planned_arrival long, planned_departure long, arrived long, departed long"
    history = spark.createDataFrame([
        ("p1", "A", False, 1000, 1030, 1100, 1130), ("p2", "B", False, 1100, 1120, 1110, 1150), ("p2", "C", False, 1100, 1119, 1150, 1300),
        ("p2", "D", False, 1880, 1900, 1900, 1220), ("p2", "E", False, 1880, 1901, 1900, 1920), ("p2", "F", True, 1100, 1200, 1200, 1300)], call)
    stops = spark.createDataFrame([("p1", "S"), ("p2", "S")], "stop_id string, parent_station string")
    walks = spark.createDataFrame([("p1", "p2", 120)], "from_stop_id string, to_stop_id string, walk_s long")
    got = passengers.missed_connections(history, stops, walks).where("from_route = 'A'").collect()
    assert sorted(map(tuple, got)) == [("S", "A", "B", 1, 1, None), ("S", "A", "D", 1, 0, 120.0)]


def _earliest(rides, origin, now):
    """Earliest arrival per station, by riding every train again until nothing improves."""
    best, changed = {origin: now}, True
    while changed:
        changed = False
        for ride in rides:
            aboard = False
            for place, arrives, departs in ride:
                if aboard and arrives is not None and arrives < best.get(place, arrives + 1):
                    best[place], changed = arrives, True
                aboard = aboard or departs is not None and place in best and best[place] <= departs
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_station_travel_times(spark, scale, tmp_path):
    folder, rows = brute.timetable(_dir(scale), tmp_path)
    station, newest, rides = brute.stations(rows["stops.txt"]), {}, []
    for row, e in brute.entities(_dir(scale)):
        if "trip_update" in e:
            newest[row["source"]] = max(newest.get(row["source"], ""), row["timestamp"])
    for row, e in _entities_of_each_poll_once(scale):
        update = e.get("trip_update", {})
        if newest.get(row["source"]) == row["timestamp"] and update.get("trip", {}).get("schedule_relationship") != "CANCELED":
            rides.append([(station(s["stop_id"]), *(brute.as_int(s.get(k, {}).get("time")) for k in ("arrival", "departure")))
                          for s in update.get("stop_time_update", []) if s.get("schedule_relationship") != "SKIPPED" and "stop_id" in s])
    now = int(dt.datetime.fromisoformat(max(newest.values()) + "+00:00").timestamp())
    want = {(origin, place, at, at - now) for origin in {p for ride in rides for p, *_ in ride}
            for place, at in _earliest(rides, origin, now).items() if place != origin}
    tables = load_csv_tables(spark, folder, root=str(tmp_path / "tables"))
    polls = spark.read.parquet(f"{_dir(scale)}/feed_polls.parquet")
    got = passengers.station_travel_times(polls, tables["stops"]).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("feed_polls", "vehicle_reports"):
        inputs.table(spark, _dir("sf0.001"), name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    stops = spark.createDataFrame([], "stop_id string, parent_station string")
    walks = spark.createDataFrame([], "from_stop_id string, to_stop_id string, walk_s long")
    for job in (feed_jobs.silver_decode_job, feed_jobs.silver_dedup, passengers.predicted_load_accuracy,
                forecast_scores.arrival_delay_forecast_eval, forecast_scores.crowding_forecast_eval):
        assert job(spark, str(tmp_path)).isEmpty()
    assert passengers.missed_connections(calls.call_history(spark, str(tmp_path)), stops, walks).isEmpty()
    assert passengers.station_travel_times(inputs.feed_polls(spark, str(tmp_path)), stops).isEmpty()
