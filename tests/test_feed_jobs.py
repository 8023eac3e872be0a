"""Feed jobs against plain-Python decoding of the same landed responses."""

from __future__ import annotations

import collections
import os
import re

import pytest

from tests import brute
from tests.compare import norm, rows_of
from tests.conftest import data_root
from transit_lakehouse.plans import feed_jobs
from transit_lakehouse.sources.tables import append_evolving

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _sorted(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_silver_decode_job(spark, scale):
    got = feed_jobs.silver_decode_job(spark, _dir(scale))
    assert rows_of(got) == _sorted(brute.silver_rows(_dir(scale)))


@pytest.mark.parametrize("scale", SCALES)
def test_gold_counts_every_silver_row(spark, scale):
    silver = brute.silver_rows(_dir(scale))
    want = collections.Counter((r[9], r[8]) for r in silver)
    got = {(r.current_status, r.stop_id): r.total for r in feed_jobs.gold_status_job(spark, _dir(scale)).collect()}
    assert got == dict(want)
    assert sum(got.values()) == len(silver)


def test_flagship_matches_gold(spark):
    d = _dir("sf0.01")
    assert rows_of(feed_jobs.status_counts(spark, d)) == rows_of(feed_jobs.gold_status_job(spark, d))


@pytest.mark.parametrize("scale", SCALES)
def test_watch_ids_compare_as_text(spark, scale):
    want = [(r[0], r[1], r[8], r[9], r[11]) for r in brute.silver_rows(_dir(scale)) if r[1] in ("1", "2", "10")]
    assert rows_of(feed_jobs.watch_ids(spark, _dir(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_blob_classes(spark, scale):
    want = collections.Counter((r["source"], brute.decode(r["data"])[0]) for r in brute.polls(_dir(scale)))
    got = {(r.source, r["class"]): r.polls for r in feed_jobs.bronze_blob_validation(spark, _dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_trip_update_stops(spark, scale):
    want = []
    for row, e in brute.entities(_dir(scale)):
        tu = e.get("trip_update")
        if tu is None:
            continue
        trip = tu.get("trip", {})
        stops = [(s.get("stop_id"), brute.as_int((s.get("arrival") or {}).get("time")),
                  (s.get("arrival") or {}).get("delay"), brute.as_int((s.get("departure") or {}).get("time")),
                  (s.get("departure") or {}).get("delay")) for s in tu.get("stop_time_update", [])]
        want.append((row["timestamp"], e["id"], trip.get("trip_id"), trip.get("start_time"), trip.get("start_date"),
                     trip.get("route_id"), stops or None))
    assert rows_of(feed_jobs.trip_update_stops(spark, _dir(scale))) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_texts(spark, scale):
    want = []
    for row, e in brute.entities(_dir(scale)):
        a = e.get("alert")
        if a is None:
            continue

        def first(ts):
            tr = (ts or {}).get("translation") or []
            return tr[0]["text"] if tr else None

        period = (a.get("active_period") or [{}])[0]
        want.append((row["timestamp"], e["id"], first(a.get("header_text")), first(a.get("description_text")),
                     a.get("cause"), a.get("effect"), a.get("severity_level"), len(a.get("informed_entity", [])),
                     brute.as_int(period.get("start")), brute.as_int(period.get("end"))))
    assert rows_of(feed_jobs.alert_texts(spark, _dir(scale))) == _sorted(want)


def test_decode_with_defaults_fills_status_of_present_vehicles(spark):
    d = _dir("odd")
    want = collections.Counter(e["vehicle"].get("current_status", "IN_TRANSIT_TO") if "vehicle" in e else None
                               for _, e in brute.entities(d))
    assert {r.current_status: r.reports for r in feed_jobs.decode_with_defaults(spark, d).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_scd2_history_intervals(spark, scale):
    versions = sorted({(r[1], r[0]) for r in brute.silver_rows(_dir(scale))})
    want = []
    for i, (eid, t) in enumerate(versions):
        nxt = versions[i + 1][1] if i + 1 < len(versions) and versions[i + 1][0] == eid else None
        want.append((eid, t, nxt))
    got = rows_of(feed_jobs.silver_scd2_job(spark, _dir(scale)))
    assert got == _sorted(want)


def test_scd1_latest(spark):
    d = _dir("sf0.01")
    latest = {}
    for r in brute.silver_rows(d):
        latest[r[1]] = max(latest.get(r[1], ""), r[0])
    got = {r.id: r.ingest_time for r in feed_jobs.scd1_latest(spark, d).collect()}
    assert got == latest


def test_update_restore_history(spark):
    d = _dir("sf0.01")
    silver = brute.silver_rows(d)
    n = len(silver)
    watched = sum(1 for r in silver if r[1] in ("1", "2", "10"))
    got = sorted(tuple(r) for r in feed_jobs.silver_update_restore(spark, d).collect())
    assert got == [(0, "WRITE", n, n), (1, "WRITE", 2 * n, n), (2, "UPDATE", 2 * n, 2 * watched),
                   (3, "RESTORE", 2 * n, 2 * watched)]


def test_schema_evolution_counts(spark):
    d = _dir("sf0.01")
    silver = brute.silver_rows(d)
    got = {r.batch: (r.rows, r.rows_with_stop_id) for r in feed_jobs.silver_schema_evolution(spark, d).collect()}
    assert got == {"unpacked": (len(silver), 0), "silver": (len(silver), sum(1 for r in silver if r[8]))}


def test_expectation_metrics_add_up(spark):
    d = _dir("odd")
    rows = brute.silver_rows(d)
    passed = {"valid_id": sum(bool(re.fullmatch("0|[1-9][0-9]*", r[1])) for r in rows),
              "has_position": sum(r[5] is not None and r[6] is not None for r in rows),
              "known_status": sum(r[9] is not None for r in rows)}
    got = feed_jobs.expectation_metrics(spark, d).collect()
    assert {r.name: (r.passed_records, r.failed_records) for r in got} == {
        name: (n, len(rows) - n) for name, n in passed.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_cancelled_trips_bundle(spark, scale):
    want = []
    for row, e in brute.entities(_dir(scale)):
        b = e.get("[transit_realtime.update]")
        for pos, trip in enumerate((b or {}).get("cancelled_trip", []), start=1):
            want.append((row["timestamp"], row["source"], e["id"], b["GTFSStaticBundle"], b["update_sequence"], pos,
                         trip))
    assert rows_of(feed_jobs.cancelled_trips_bundle(spark, _dir(scale))) == _sorted(want)


def test_carriage_consist(spark):
    d = _dir("sf0.01")
    fields = ["position_in_consist", "name", "occupancy_status", "quiet_carriage", "toilet", "luggage_rack"]
    want = [(row["timestamp"], e["id"], e["vehicle"].get("trip", {}).get("trip_id"), *(c.get(f) for f in fields))
            for row, e in brute.entities(d) for c in e.get("vehicle", {}).get("[transit_realtime.consist]", [])]
    assert want and rows_of(feed_jobs.carriage_consist(spark, d)) == _sorted(want)


def test_predicted_carriage_load_and_vehicle_attributes(spark):
    d = _dir("sf0.01")
    loads, attrs = [], []
    for row, e in brute.entities(d):
        tu = e.get("trip_update")
        for s in (tu or {}).get("stop_time_update", []):
            for c in s.get("[transit_realtime.carriage_seq_predictive_occupancy]", []):
                loads.append((row["timestamp"], e["id"], tu.get("trip", {}).get("trip_id"),
                              brute.as_int(s.get("stop_sequence")), s.get("stop_id"), c["position_in_consist"],
                              c.get("name"), c.get("occupancy_status"), s.get("departure_occupancy_status")))
        v = e.get("vehicle")
        if v is not None:
            vd = v.get("vehicle") or {}
            ext = vd.get("[transit_realtime.tfnsw_vehicle_descriptor]") or {}
            attrs.append((row["timestamp"], e["id"], vd.get("id"), vd.get("label"), ext.get("air_conditioned"),
                          ext.get("wheelchair_accessible"), ext.get("vehicle_model"), ext.get("performing_prior_trip"),
                          ext.get("special_vehicle_attributes"),
                          (v.get("position") or {}).get("[transit_realtime.track_direction]")))
    assert rows_of(feed_jobs.predicted_carriage_load(spark, d)) == _sorted(loads)
    assert rows_of(feed_jobs.vehicle_attributes(spark, d)) == _sorted(attrs)


def test_flat_feed_takes_the_vehicle_trip_whole(spark):
    d = _dir("odd")
    want = []
    for row, e in brute.entities(d):
        v = e.get("vehicle") or {}
        trip = v.get("trip") if "trip" in v else (e.get("trip_update") or {}).get("trip", {})
        trip = trip or {}
        pos = v.get("position") or {}
        want.append((row["timestamp"], e["id"], e.get("is_deleted"), trip.get("trip_id"),
                     trip.get("schedule_relationship"), trip.get("start_time"), trip.get("start_date"),
                     trip.get("route_id"), v.get("stop_id"), brute.as_float32(pos.get("latitude")),
                     brute.as_float32(pos.get("longitude")), brute.as_float32(pos.get("bearing")),
                     v.get("current_status"), brute.as_int(v.get("timestamp")), v.get("congestion_level"),
                     v.get("occupancy_status")))
    assert rows_of(feed_jobs.flat_feed_append(spark, d)) == _sorted(want)


def test_hourly_counts_sum_to_gold_and_intervals_come_from_history(spark):
    d = _dir("sf0.01")
    silver = brute.silver_rows(d)
    with_ts = collections.Counter((r[9], r[8]) for r in silver if r[10] is not None)
    hourly = collections.Counter()
    for r in feed_jobs.status_counts_hourly(spark, d).collect():
        hourly[(r.current_status, r.stop_id)] += r.total
        assert r.hour_start.minute == 0 and r.hour_start.second == 0
    assert hourly == with_ts
    hist = {(r.id, r.start_at, r.end_at) for r in feed_jobs.silver_scd2_job(spark, d).collect()}
    got = feed_jobs.scd2_intervals(spark, d).collect()
    assert {(r.id, r.start_at, r.end_at) for r in got} == {h for h in hist if h[0] in ("1", "2", "10")}
    assert all(r.ingest_time == r.start_at for r in got)


def test_reruns_at_one_location_replace_silver_and_gold_and_append_flat_rows(spark, tmp_path):
    d, place = _dir("odd"), str(tmp_path / "tables")
    for _ in range(2):
        silver = feed_jobs.silver_decode_job(spark, d, place, "silver_of_test")
        gold = feed_jobs.gold_status_job(spark, d, place, "gold_of_test")
    assert spark.table("silver_of_test").count() == silver.count()
    assert rows_of(spark.table("gold_of_test").select(gold.columns)) == rows_of(gold)

    flat = str(tmp_path / "flat")
    once = feed_jobs.flat_feed_append(spark, d, flat, "flat_of_test").count()
    append_evolving(spark.createDataFrame([("x", 1)], "id string, platform int"), flat)
    feed_jobs.flat_feed_append(spark, d, flat, "flat_of_test")
    table = spark.table("flat_of_test")
    assert table.count() == 2 * once + 1 and table.where("platform = 1").count() == 1
