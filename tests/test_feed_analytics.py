"""Feed analytics that join decoded feeds with the flat feed, against plain-Python answers."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq

from tests import brute
from tests.compare import duck_rows, norm
from tests.conftest import data_root
from transit_lakehouse.plans import feed_jobs, report_jobs, report_sql

D = "sf0.01"


def _dir():
    return os.path.join(data_root(), D)


def _epoch(s):
    return int(dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())


def _visits():
    _, rows = duck_rows(report_sql.STOP_VISIT_DWELL_SQL, _dir(), ["vehicle_reports"])
    return rows


def test_alert_affected_trains(spark):
    latest = {}
    for row, e in brute.entities(_dir()):
        a = e.get("alert")
        if a is None:
            continue
        if e["id"] not in latest or row["timestamp"] > latest[e["id"]][0]:
            latest[e["id"]] = (row["timestamp"], a)
    reports = pq.read_table(os.path.join(_dir(), "vehicle_reports.parquet")).to_pylist()
    want = {}
    for aid, (_, a) in latest.items():
        stops = {ie.get("stop_id") for ie in a.get("informed_entity", [])} - {None}
        period = (a.get("active_period") or [{}])[0]
        start, end = brute.as_int(period.get("start")), brute.as_int(period.get("end"))
        hits = [r for r in reports if r["stop_id"] in stops and r["timestamp"] is not None
                and start is not None and end is not None and start <= r["timestamp"] < end]
        want[aid] = (len(stops), len(hits), len({r["id"] for r in hits}))
    got = {r.alert_id: (r.informed_stops, r.reports, r.trains)
           for r in feed_jobs.alert_affected_trains(spark, _dir()).collect()}
    assert got == want


def test_prediction_accuracy(spark):
    preds = collections.defaultdict(list)
    for row, e in brute.entities(_dir()):
        tu = e.get("trip_update")
        if tu is None:
            continue
        trip = tu.get("trip", {}).get("trip_id")
        for s in tu.get("stop_time_update", []):
            t = (s.get("arrival") or {}).get("time")
            if trip is not None and s.get("stop_id") is not None and t is not None:
                preds[(trip, s["stop_id"])].append((row["timestamp"], int(t)))
    want = set()
    for trip, stop, arrived, *_ in _visits():
        cands = [p for p in preds.get((trip, stop), []) if _epoch(p[0]) <= arrived]
        if cands:
            at, t = max(cands)
            want.add((trip, stop, arrived, at, t, t - arrived))
    got = {tuple(r) for r in feed_jobs.prediction_accuracy(spark, _dir()).collect()}
    assert got == want


def test_feed_freshness(spark):
    want = {}
    for row in brute.polls(_dir()):
        if not row["source"].startswith("rt/vehiclepos/"):
            continue
        status, msg = brute.decode(row["data"])
        if status != "ok":
            continue
        ts = [int(e["vehicle"]["timestamp"]) for e in msg.get("entity", [])
              if "timestamp" in (e.get("vehicle") or {})]
        poll = _epoch(row["timestamp"])
        want[(row["source"], row["timestamp"])] = (
            brute.as_int(msg["header"].get("timestamp")), len(msg.get("entity", [])),
            poll - min(ts) if ts else None, poll - max(ts) if ts else None)
    got = {(r.source, r.ingest_time): (r.header_time, r.entities, r.max_report_age, r.min_report_age)
           for r in feed_jobs.feed_freshness(spark, _dir()).collect()}
    assert got == want


def test_trip_delay_by_stop(spark):
    latest = {}
    for row, e in brute.entities(_dir()):
        tu = e.get("trip_update")
        if tu is None:
            continue
        trip = tu.get("trip", {})
        for s in tu.get("stop_time_update", []):
            if trip.get("trip_id") is None or s.get("stop_id") is None:
                continue
            if s.get("schedule_relationship") == "SKIPPED":
                continue
            key = (trip.get("trip_id"), trip.get("start_date"), s["stop_id"])
            delay = (s.get("arrival") or {}).get("delay")
            if key not in latest or row["timestamp"] >= latest[key][0]:
                latest[key] = (row["timestamp"], delay)
    per_stop = collections.defaultdict(list)
    for (_, _, stop), (_, delay) in latest.items():
        per_stop[stop].append(delay)
    want = {}
    for stop, ds in per_stop.items():
        vals = [d for d in ds if d is not None]
        want[stop] = (len(ds), norm(sum(vals) / len(vals)) if vals else None, max(vals) if vals else None)
    got = {r.stop_id: (r.trips, norm(r.avg_arrival_delay), r.max_arrival_delay)
           for r in feed_jobs.trip_delay_by_stop(spark, _dir()).collect()}
    assert got == want


def test_alerts_by_route(spark):
    acc = collections.defaultdict(lambda: [set(), None, None])
    for row, e in brute.entities(_dir()):
        a = e.get("alert")
        if a is None:
            continue
        for ie in a.get("informed_entity", []):
            if ie.get("route_id") is None:
                continue
            g = acc[(ie["route_id"], a.get("cause"), a.get("effect"))]
            g[0].add(e["id"])
            g[1] = row["timestamp"] if g[1] is None else min(g[1], row["timestamp"])
            g[2] = row["timestamp"] if g[2] is None else max(g[2], row["timestamp"])
    want = {k: (len(v[0]), v[1], v[2]) for k, v in acc.items()}
    got = {(r.route_id, r.cause, r.effect): (r.alerts, r.first_seen, r.last_seen)
           for r in feed_jobs.alerts_by_route(spark, _dir()).collect()}
    assert got == want


def test_dwell_percentiles_within_rank_error(spark):
    per_stop = collections.defaultdict(list)
    for _, stop, _, _, dwell, _ in _visits():
        per_stop[stop].append(dwell)
    for r in report_jobs.stop_dwell_percentiles(spark, _dir()).collect():
        xs = sorted(per_stop[r.stop_id])
        assert r.visits == len(xs)
        e = max(1, 0.01 * len(xs))
        for p, got in ((0.5, r.p50_s), (0.9, r.p90_s)):
            rank = math.ceil(p * len(xs))
            lo = xs.index(got) + 1
            hi = len(xs) - xs[::-1].index(got)
            assert lo <= rank + e and hi >= rank - e


def test_dwell_by_hour_within_rank_error(spark):
    groups = collections.defaultdict(list)
    for _, stop, arrived, _, dwell, _ in _visits():
        groups[(stop, (arrived % 86400) // 3600)].append(dwell)
    got = report_jobs.stop_dwell_by_hour(spark, _dir()).collect()
    assert {(r.stop_id, r.hour_of_day) for r in got} == set(groups)
    for r in got:
        xs = sorted(groups[(r.stop_id, r.hour_of_day)])
        assert r.visits == len(xs) and abs(r.avg_dwell_s - sum(xs) / len(xs)) < 1e-9
        e = max(1, 0.01 * len(xs))
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s)):
            rank = math.ceil(p * len(xs))
            assert xs.index(v) + 1 <= rank + e and len(xs) - xs[::-1].index(v) >= rank - e


def test_trip_delay_propagation(spark):
    preds = collections.defaultdict(list)
    for row, e in brute.entities(_dir()):
        tu = e.get("trip_update")
        if tu is None:
            continue
        trip = tu.get("trip", {}).get("trip_id")
        for s in tu.get("stop_time_update", []):
            a = s.get("arrival") or {}
            if trip is not None and s.get("stop_id") is not None and "time" in a and "delay" in a:
                preds[(trip, s["stop_id"])].append((_epoch(row["timestamp"]), int(a["time"]), int(a["delay"])))
    per_trip = collections.defaultdict(list)
    for trip, stop, arrived, *_ in _visits():
        cands = [p for p in preds.get((trip, stop), []) if p[0] <= arrived]
        delay = None
        if cands:
            _, t, d = max(cands)
            delay = arrived - (t - d)
        per_trip[trip].append((arrived, stop, delay))
    pairs = collections.defaultdict(list)
    for visits in per_trip.values():
        visits.sort()
        for (_, s0, d0), (_, s1, d1) in zip(visits, visits[1:]):
            if d0 is not None and d1 is not None:
                pairs[(s0, s1)].append((d0, d1))
    got = {(r.from_stop_id, r.to_stop_id): r for r in feed_jobs.trip_delay_propagation(spark, _dir()).collect()}
    assert set(got) == set(pairs)
    for k, xs in pairs.items():
        r = got[k]
        n = len(xs)
        assert r.pairs == n
        assert abs(r.avg_delay_from_s - sum(a for a, _ in xs) / n) < 1e-9
        assert abs(r.avg_change_s - sum(b - a for a, b in xs) / n) < 1e-9
