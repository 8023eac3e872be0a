"""Reliability, reconciliation, trip paths, departures, delay alarms, station properties and the published lakehouse, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from transit_lakehouse.plans import departures, feed_jobs, lakehouse, report_jobs, station_jobs
from transit_lakehouse.sources.files import load_csv_tables, read_geojson, station_attributes
from transit_lakehouse.streaming import jobs as streams

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _epoch(text):
    return int(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())


def _updates(scale):
    """(poll, trip, stop time updates) of every trip update."""
    for row, e in brute.entities(_dir(scale)):
        if "trip_update" in e:
            yield row, e["trip_update"].get("trip", {}), e["trip_update"].get("stop_time_update", [])


def _delay(call):
    return brute.as_int(call.get("arrival", {}).get("delay"))


@pytest.mark.parametrize("scale", SCALES)
def test_service_reliability(spark, scale):
    polls, calls = collections.defaultdict(list), collections.defaultdict(list)
    routes = collections.defaultdict(set)
    for row, trip, stops in _updates(scale):
        if "trip_id" not in trip:
            continue
        key = trip["trip_id"], trip.get("start_date")
        polls[key].append((row["timestamp"], trip.get("schedule_relationship") == "CANCELED"))
        routes[key] |= {trip["route_id"]} if "route_id" in trip else set()
        for s in stops:
            if "stop_id" in s:
                delay = _delay(s)
                calls[key, s["stop_id"]].append((row["timestamp"], s.get("schedule_relationship") == "SKIPPED",
                                                 -math.inf if delay is None else delay))
    want = collections.defaultdict(lambda: [0] * 6)
    for key, seen in polls.items():
        out = want[min(routes[key], default=None), key[1]]
        cancelled = max(seen)[1]
        out[0], out[1], out[2] = out[0] + 1, out[1] + cancelled, out[2] + any(c for _, c in seen)
        for (trip, _), listed in calls.items():
            if trip == key and not cancelled:
                _, skipped, delay = max(listed)
                out[3], out[4], out[5] = out[3] + 1, out[4] + skipped, out[5] + (not skipped and delay > 180)
    got = {(r[0], r[1]): list(r[2:]) for r in feed_jobs.service_reliability(spark, _dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_flat_feed_reconciliation(spark, scale):
    sides = [collections.defaultdict(lambda: (set(), set())) for _ in range(2)]
    flat = [(r["id"], r["timestamp"], r["stop_id"], r["latitude"], r["longitude"])
            for r in pq.read_table(f"{_dir(scale)}/vehicle_reports.parquet").to_pylist()]
    silver = [(r[1], r[10], r[8], r[5], r[6]) for r in brute.silver_rows(_dir(scale))]
    for side, rows in zip(sides, (flat, silver)):
        for id_, at, stop, lat, lon in rows:
            if at is not None:
                stops, places = side[id_, at]
                stops |= {stop} - {None}
                places |= {(lat, lon)} if lat is not None and lon is not None else set()
    want = collections.defaultdict(lambda: [0] * 5)
    for key in sides[0].keys() | sides[1].keys():
        out, here = want[key[1] // 3600 * 3600], [key in side for side in sides]
        out[0 if here == [True, False] else 1 if here == [False, True] else 2] += 1
        if all(here):
            for k, (a, b) in enumerate(zip(sides[0][key], sides[1][key]), 3):
                out[k] += bool(a and b and not a & b)
    got = {int(r.at): list(r[2:]) for r in feed_jobs.flat_feed_reconciliation(spark, _dir(scale)).select(
        F.unix_seconds("hour_start").alias("at"), "*").collect()}
    assert got == dict(want)


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("scale", SCALES)
def test_trip_paths(spark, scale):
    first = {}
    for r in pq.read_table(f"{_dir(scale)}/vehicle_reports.parquet").to_pylist():
        lat, lon, at = r["latitude"], r["longitude"], r["timestamp"]
        if (r["trip_id"] is None or lat is None or lon is None or (lat, lon) == (0, 0) or abs(lat) > 90 or abs(lon) > 180
                or at is None or at > _epoch(r["ingest_time"]) + 60):
            continue
        order = r["ingest_time"], r["id"], lat, lon
        first[r["trip_id"], at] = min(first.get((r["trip_id"], at), order), order)
    trips = collections.defaultdict(list)
    for (trip, at), (_, _, lat, lon) in sorted(first.items()):
        trips[trip].append((at, (lat, lon)))
    want = {}
    for trip, seen in trips.items():
        line = [p for k, (_, p) in enumerate(seen) if not k or p != seen[k - 1][1]]
        if len(line) > 1:
            want[trip] = len(line), seen[0][0], seen[-1][0], line
    rows = report_jobs.trip_path_layer(spark, _dir(scale)).collect()
    assert len(rows) == len(want)
    for r in rows:
        points, started, ended, line = want[r.trip_id]
        assert (r.points, r.started, r.ended) == (points, started, ended)
        assert r.length_m == pytest.approx(sum(map(_metres, line, line[1:])))
        drawn = [tuple(map(float, p.split())) for p in r.path_wkt[len("LINESTRING("):-1].split(", ")]
        assert drawn == [(lon, lat) for lat, lon in line]


@pytest.mark.parametrize("scale", SCALES)
def test_departure_board(spark, scale, tmp_path, monkeypatch):
    folder, rows = brute.timetable(_dir(scale), tmp_path)
    newest = {}
    for row, trip, stops in _updates(scale):
        newest[row["source"]] = max(newest.get(row["source"], ""), row["timestamp"])

    def name(file, key, value, column):
        return min((r[column] for r in rows[file] if r[key] == value and r[column]), default=None) if value else None

    want, seen = collections.Counter(), {}
    for row, e in brute.entities(_dir(scale)):
        key = row["source"], row["timestamp"]
        if newest.get(key[0]) != key[1] or "trip_update" not in e or seen.setdefault(key, id(row)) != id(row):
            continue
        trip = e["trip_update"].get("trip", {})
        for s in e["trip_update"].get("stop_time_update", []):
            leaves = brute.as_int(s.get("departure", {}).get("time"))
            if (trip.get("schedule_relationship") == "CANCELED" or s.get("schedule_relationship") == "SKIPPED"
                    or leaves is None or leaves < _epoch(key[1])):
                continue
            stop = s.get("stop_id")
            station = name("stops.txt", "stop_id", stop, "parent_station") or stop
            want[key[0], station, name("stops.txt", "stop_id", station, "stop_name"),
                 name("stops.txt", "stop_id", stop, "platform_code"),
                 name("routes.txt", "route_id", trip.get("route_id"), "route_long_name"),
                 trip.get("trip_id"), stop, leaves, brute.as_int(s["departure"].get("delay"))] += 1
    polls = spark.read.parquet(f"{_dir(scale)}/feed_polls.parquet")
    tables = load_csv_tables(spark, folder, root=str(tmp_path / "tables"))
    got = departures.departure_board(polls, tables["stops"], tables["routes"])
    assert collections.Counter(map(tuple, got.collect())) == want and want


def test_departure_search_decodes_only_the_newest_polls(spark, monkeypatch):
    polls = spark.read.parquet(f"{_dir('sf0.01')}/feed_polls.parquet").where("source LIKE 'rt/tripupdates/%'")
    decoded = []
    whole = departures.inputs.entities
    monkeypatch.setattr(departures.inputs, "entities", lambda df, **k: decoded.append(df.count()) or whole(df, **k))
    assert departures.newest_trip_updates(polls).select("source").distinct().count() == polls.select("source").distinct().count()
    assert sum(decoded) < polls.count() / 5


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_delay_alarms_in_any_order(spark, tmp_path, order):
    want = collections.defaultdict(dict)
    for row, trip, stops in _updates("sf0.01"):
        delays = [d for s in stops if s.get("schedule_relationship") != "SKIPPED" and (d := _delay(s)) is not None]
        if "trip_id" in trip and delays and max(delays) > 180:
            polls = want[trip["trip_id"], trip.get("start_date")]
            polls[row["timestamp"]] = max(polls.get(row["timestamp"], 0), *delays)
    polls = spark.read.parquet(f"{_dir('sf0.01')}/feed_polls.parquet")
    part, bronze, root = F.pmod(F.xxhash64("timestamp"), F.lit(3)), str(tmp_path / "bronze"), str(tmp_path / "alarms")
    for k in (*order, order[0]):  # the first part arrives again, as a repeat
        polls.where(part == k).select("data", "source", "timestamp").write.mode("append").parquet(bronze)
        got = streams.delay_alarm_stream(spark, bronze, root)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == {
        k: (min(p), max(p), len(p), max(p.values())) for k, p in want.items()}


def test_station_properties_of_any_name_and_type(spark, tmp_path):
    features = [{"owner": "a", "Owner": 1, "timestamp": "t", "x": 1.0, "n": {"a": [1]}, "id": 9007199254740993},
                {"owner": "A", "Owner": None, "x": 1, "id": 9007199254740992, "b": True, "": ""}, {"x": "1", "b": False, "objectid": 7}, None]
    path = str(tmp_path / "stations.geojson")
    with open(path, "w") as out:
        json.dump({"type": "FeatureCollection", "features": [{"type": "Feature", "properties": p, "geometry": None} for p in features]}, out)
    got = {r[0]: tuple(r[1:]) for r in station_jobs.station_properties(spark, path, str(tmp_path / "tables")).collect()}
    assert got == {"owner": (2, 2, 2), "Owner": (2, 1, 1), "timestamp": (1, 1, 1), "x": (3, 3, 2), "n": (1, 1, 1),
                   "id": (2, 2, 2), "b": (2, 2, 2), "": (1, 1, 1), "objectid": (1, 1, 1)}
    flat = spark.read.parquet(str(tmp_path / "tables/stations_flat"))
    assert {"Owner", "owner_2", "timestamp", "timestamp_2", "x", "objectid", "generalname"} <= set(flat.columns)
    assert flat.count() == 4 and {r.x for r in flat.collect()} == {"1", None}
    assert {(r.Owner, r.owner_2, r.timestamp_2, r.id) for r in station_attributes(read_geojson(spark, path)).collect()} == {
        (1, "a", "t", 9007199254740993), (None, "A", None, 9007199254740992), (None, None, None, None)}


def test_lakehouse_is_published_as_one_set(spark, tmp_path, monkeypatch):
    timetable = tmp_path / "timetable"
    timetable.mkdir()
    folder, rows = brute.timetable(_dir("sf0.01"), timetable)
    polls = [r for r in brute.polls(_dir("sf0.01")) if r["data"]][:12]
    for k, r in enumerate(polls):
        target = tmp_path / "landing" / r["source"]
        target.mkdir(parents=True, exist_ok=True)
        (target / f"{r['timestamp'].replace('-', '').replace(':', '')}Z-{k}.pb").write_bytes(r["data"])
    args = spark, str(tmp_path / "landing"), str(tmp_path / "tables"), folder, "published_of_test"
    profiles = [sorted(map(tuple, lakehouse.lakehouse_build(*args).collect())) for _ in range(2)]
    counts = {(t, c): (n, filled) for t, c, n, filled in profiles[0]}
    assert profiles[0] == profiles[1] and counts["bronze_train_data", "data"] == (12, 12)
    stops = rows["stops.txt"]
    assert counts["stops", "parent_station"] == (len(stops), sum(r["parent_station"] is not None for r in stops))

    def fails(*_, **__):
        raise OSError("made up for the test")

    before = spark.table("published_of_test.silver_train_data").inputFiles()
    monkeypatch.setattr(lakehouse, "load_csv_tables", fails)
    with pytest.raises(OSError):
        lakehouse.lakehouse_build(*args)
    assert spark.table("published_of_test.silver_train_data").inputFiles() == before
