"""Forecast scores: the held-out rows and their outcomes against plain Python, and errors below those to beat."""

from __future__ import annotations

import collections
import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from tests.test_passengers import LOADS
from transit_lakehouse.plans import forecast_scores

SCALES = ["sf0.01", "odd"]


def _cut(times):
    times = sorted(set(times))
    return times[(7 * len(times) + 9) // 10 - 1]


def _error(rows, column, actual):
    return statistics.fmean(abs(r[column] - r[actual]) for r in rows)


def test_cut_time_is_a_rank_among_distinct_times(spark):
    times = [f"2024-03-0{d}T00:00:{s:02d}" for d in (1, 2, 3) for s in range(d * 7)]
    rows = spark.createDataFrame([(t,) for t in times + times[:9]], "ingest_time string")
    for n in (1, 10, 20, 42):
        assert forecast_scores.cut_time(rows.where(rows.ingest_time <= times[n - 1])) == _cut(times[:n])
    assert forecast_scores.cut_time(rows.limit(0)) is None


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_delay_forecast_beats_the_feed(spark, scale):
    folder, calls = os.path.join(data_root(), scale), collections.defaultdict(dict)
    for row, e in brute.entities(folder):
        trip = e.get("trip_update", {}).get("trip", {})
        for s in e.get("trip_update", {}).get("stop_time_update", []):
            arrival = s.get("arrival", {})
            if "trip_id" in trip and "stop_id" in s and {"time", "delay"} <= set(arrival):
                polls, found = calls[trip["trip_id"], trip.get("start_date"), s["stop_id"]], (int(arrival["time"]), arrival["delay"])
                polls[row["timestamp"]] = min(found, polls.get(row["timestamp"], found))
    times = [t for polls in calls.values() for t in polls]
    cut, newest = _cut(times), dt.datetime.fromisoformat(max(times) + "+00:00").timestamp()
    want = {(*call, t, polls[t][1], polls[max(polls)][1]) for call, polls in calls.items() if polls[max(polls)][0] <= newest
            for t in polls if cut < t < max(polls)}
    rows = forecast_scores.arrival_delay_forecast_eval(spark, folder).collect()
    assert len(rows) == len(want) >= 100 and {tuple(r)[:6] for r in rows} == want
    assert _error(rows, "predicted_delay_s", "actual_delay_s") < _error(rows, "reported_delay_s", "actual_delay_s")


@pytest.mark.parametrize("scale", SCALES)
def test_crowding_forecast_beats_a_constant(spark, scale):
    folder, polls, loads = os.path.join(data_root(), scale), {}, []
    for row, e in brute.entities(folder):
        if polls.setdefault((row["source"], row["timestamp"]), id(row)) != id(row) or "stop_id" not in e.get("vehicle", {}):
            continue
        loads += [(row["timestamp"], e["vehicle"]["stop_id"], c["position_in_consist"], LOADS.index(c["occupancy_status"]))
                  for c in e["vehicle"].get("[transit_realtime.consist]", []) if "occupancy_status" in c]
    cut, later = _cut(t for t, *_ in loads), collections.defaultdict(list)
    for t, stop, position, level in loads:
        if t > cut:
            later[stop, t[:13], position].append(level)
    baseline = statistics.fmean(level for t, *_, level in loads if t <= cut)
    rows = forecast_scores.crowding_forecast_eval(spark, folder).withColumn("hour_start", F.date_format("hour_start", "yyyy-MM-dd'T'HH")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in rows} == {
        key: (len(seen), pytest.approx(statistics.fmean(seen)), pytest.approx(baseline)) for key, seen in later.items()}
    assert len(rows) == len(later) and _error(rows, "predicted_occupancy", "actual_occupancy") < _error(rows, "baseline_occupancy", "actual_occupancy") / 2
