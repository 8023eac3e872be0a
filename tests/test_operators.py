"""Operators on small rows built here, with odd rows (NULL keys, ties, repeats) on purpose."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Row, functions as F

from transit_lakehouse.functions.hexgrid import edge_length, with_hex_cell, with_hex_centroid
from transit_lakehouse.operators import reports, scd, stations, versions
from transit_lakehouse.operators.asof import asof_join


def test_pick_one_groups_null_keys_and_breaks_ties(spark):
    rows = [("t2", "9", None, 5), ("t1", "3", None, 5), ("t1", "2", None, 5), ("t3", "1", "a", 7),
            ("t3", "1", "a", 7), (None, "1", "a", 8)]
    df = spark.createDataFrame(rows, "ingest_time string, id string, trip_id string, timestamp long")
    got = sorted(reports.dedup_reports(df).collect(), key=lambda r: (r.timestamp, str(r.trip_id)))
    assert [(r.ingest_time, r.id, r.trip_id, r.timestamp) for r in got] == [
        ("t1", "2", None, 5), ("t3", "1", "a", 7), (None, "1", "a", 8)]


def test_stop_visits_runs(spark):
    # One trip stops at A, moves, stops at A again (a new visit), then at B; NULL rows are ignored.
    rows = [("T", 0, "A", 1), ("T", 10, "A", 1), ("T", 20, "A", 2), ("T", 30, "A", 1), ("T", 40, "B", 1),
            ("T", 50, "B", 1), ("T", 60, None, 1), ("U", 5, "A", 1)]
    df = spark.createDataFrame(rows, "trip_id string, timestamp long, stop_id string, current_status long")
    got = sorted(tuple(r) for r in reports.stop_visits(df).collect())
    assert got == [("T", "A", 0, 10, 10, 2), ("T", "A", 30, 30, 0, 1), ("T", "B", 40, 50, 10, 2),
                   ("U", "A", 5, 5, 0, 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 20000)), min_size=1, max_size=40))
def test_consecutive_gaps_match_sorted_differences(spark, rows):
    df = spark.createDataFrame(rows, "stop_id string, arrived long")
    got = {r.stop_id: (r.n, r.gap_sum, r.gap_min, r.gap_max)
           for r in reports.consecutive_gaps(df, "stop_id", "arrived", bucket_seconds=3600).collect()}
    want = {}
    for s in {k for k, _ in rows}:
        xs = sorted(v for k, v in rows if k == s)
        gaps = [b - a for a, b in zip(xs, xs[1:])]
        want[s] = (len(xs), sum(gaps), min(gaps) if gaps else None, max(gaps) if gaps else None)
    assert got == want


def _scd_brute(rows):
    versions_ = sorted({(k, t) for k, t, _ in rows})
    out = set()
    for i, (k, t) in enumerate(versions_):
        nxt = versions_[i + 1][1] if i + 1 < len(versions_) and versions_[i + 1][0] == k else None
        out.add((k, t, nxt))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "01"]), st.sampled_from(
    ["2024-03-04T00:00:00", "2024-03-04T23:59:59", "2024-03-05T00:00:01", "2024-03-06T12:00:00"]),
    st.integers(0, 3)), min_size=1, max_size=20), st.randoms())
def test_scd2_history_ignores_arrival_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "id string, ingest_time string, v int")
    for bucket in (None, F.substring("ingest_time", 1, 10)):
        got = {(r.id, r.start_at, r.end_at) for r in scd.scd2_history(df, "id", "ingest_time", bucket=bucket)
               .select("id", "start_at", "end_at").collect()}
        assert got == _scd_brute(rows)


def test_scd2_track_collapses_unchanged_runs(spark):
    rows = [("1", "a", 1), ("1", "b", 1), ("1", "c", 2), ("1", "d", None), ("1", "e", None), ("2", "a", 5)]
    df = spark.createDataFrame(rows, "id string, ingest_time string, v int")
    got = sorted(tuple(r) for r in scd.scd2_history(df, "id", "ingest_time", track=["v"])
                 .select("id", "start_at", "end_at").collect())
    assert got == [("1", "a", "c"), ("1", "c", "d"), ("1", "d", None), ("2", "a", None)]


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    left = [("k%d" % rnd.randint(0, 3), rnd.randint(0, 50), i) for i in range(60)]
    right = [("k%d" % rnd.randint(0, 4), rnd.randint(0, 50), rnd.randint(0, 9)) for _ in range(80)]
    ldf = spark.createDataFrame(left, "k string, t long, lid int")
    rdf = spark.createDataFrame(right, "k string, rt long, val int")
    got = {r.lid: (r.rt, r.val) for r in asof_join(ldf, rdf, ["k"], "t", "rt", ["rt", "val"]).collect()}
    for k, t, lid in left:
        cands = [(rt, val) for rk, rt, val in right if rk == k and rt <= t]
        want = max(cands) if cands else (None, None)
        assert got[lid] == want


def test_change_table_replays_versions(spark):
    base = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b"), ("01", "c")], "id string, level string")
    changes = versions.tag(base, 0, "WRITE")
    upd = versions.update_where(changes, F.col("id").isin("1", "2"), {"level": F.lit("z")})
    changes = changes.unionByName(upd)
    assert sorted(tuple(r) for r in versions.table_as_of(changes, 1).collect()) == [
        ("01", "c"), ("1", "z"), ("2", "z"), ("2", "z")]
    changes = changes.unionByName(versions.restore_version(changes, 0))
    assert sorted(tuple(r) for r in versions.table_as_of(changes, 2).collect()) == sorted(
        tuple(r) for r in base.collect())
    hist = {r.version: (r.operation, r.rows, r.changed) for r in versions.version_history(changes).collect()}
    assert hist == {0: ("WRITE", 4, 4), 1: ("UPDATE", 4, 3), 2: ("RESTORE", 4, 3)}


def test_change_feed_kinds(spark):
    before = spark.createDataFrame([("1", "x", None), ("2", "y", 1), ("3", "z", 2)], "id string, a string, b long")
    after = spark.createDataFrame([("1", "x", None), ("2", "y", 2), ("4", "w", 3)], "id string, a string, b long")
    got = sorted(tuple(r) for r in versions.change_feed(before, after, ["id"]).collect())
    assert got == [("2", "update_postimage", "y", 2), ("2", "update_preimage", "y", 1), ("3", "delete", "z", 2),
                   ("4", "insert", "w", 3)]


def test_hex_centre_falls_in_its_own_cell_and_near_its_points(spark):
    rnd = random.Random(11)
    pts = [(-33.85 + rnd.uniform(-0.5, 0.5), 151.0 + rnd.uniform(-0.5, 0.5)) for _ in range(300)]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    cells = with_hex_centroid(with_hex_cell(df))
    recell = with_hex_cell(cells.select("hex_q", "hex_r", F.col("center_lat").alias("latitude"),
                                        F.col("center_lon").alias("longitude")).withColumnsRenamed(
        {"hex_q": "q0", "hex_r": "r0"}))
    assert recell.where((F.col("q0") != F.col("hex_q")) | (F.col("r0") != F.col("hex_r"))).count() == 0
    a = edge_length(11)
    c0 = math.cos(math.radians(-33.85))
    for r in cells.collect():
        dx = 6371007.18 * c0 * math.radians(r.longitude - r.center_lon)
        dy = 6371007.18 / c0 * (math.sin(math.radians(r.latitude)) - math.sin(math.radians(r.center_lat)))
        assert math.hypot(dx, dy) <= a * (1 + 1e-9)
    assert cells.select("hex_id").distinct().count() == cells.select("hex_q", "hex_r").distinct().count()


def test_nearest_station_is_exact(spark):
    rnd = random.Random(5)
    st_rows = [Row(objectid=i, generalname=f"S{i}", point_lat=-34 + rnd.uniform(0, 1),
                   point_lon=150 + rnd.uniform(0, 1)) for i in range(40)]
    # Places near stations, one far away in another hemisphere, and one on a station.
    places = [(-34 + rnd.uniform(0, 1), 150 + rnd.uniform(0, 1)) for _ in range(50)] + [(10.0, -20.0)]
    places.append((st_rows[3].point_lat, st_rows[3].point_lon))
    sdf = spark.createDataFrame(st_rows)
    pdf = spark.createDataFrame([*places, places[0], (None, 150.0), (None, None)], "latitude double, longitude double")
    rows = stations.nearest_station(pdf, sdf).collect()
    assert len(rows) == len(places) + 3
    got = {(r.latitude, r.longitude): (r.objectid, r.distance_m) for r in rows}
    assert got[None, 150.0] == got[None, None] == (None, None)
    for lat, lon in places:
        best = min((_hav(lat, lon, s.point_lat, s.point_lon), s.objectid) for s in st_rows)
        assert got[(lat, lon)][0] == best[1]
        assert abs(got[(lat, lon)][1] - best[0]) < 1e-6


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_rail_filter_is_case_sensitive(spark):
    names = ["CENTRAL STATION", "X LIGHT RAIL STOP", "Y skitube", "Z SKITUBE", "CHRISTOPHER", None, "é STATION "]
    df = spark.createDataFrame([(n,) for n in names], "generalname string")
    got = [r.generalname for r in stations.filter_rail_stations(df).collect()]
    assert sorted(got) == sorted(["CENTRAL STATION", "Z SKITUBE", "é STATION "])


def test_scd1_stream_sink_keeps_latest_and_survives_replay(spark, tmp_path):
    from transit_lakehouse.streaming.jobs import Scd1Sink

    sink = Scd1Sink(str(tmp_path / "scd1"))
    b0 = spark.createDataFrame([("1", "t1", "a"), ("2", "t1", "b")], "id string, ingest_time string, v string")
    b1 = spark.createDataFrame([("1", "t0", "late"), ("2", "t3", "c"), ("3", "t2", None)],
                               "id string, ingest_time string, v string")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)
    got = sorted((r.id, r.ingest_time, r.v) for r in spark.read.parquet(str(tmp_path / "scd1" / "latest")).collect())
    assert got == [("1", "t1", "a"), ("2", "t3", "c"), ("3", "t2", None)]
