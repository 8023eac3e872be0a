"""Learned forecasts, judged on held-out (later) poll time against a constant learned from training time."""

from __future__ import annotations

from pyspark.sql import functions as F

from transit_lakehouse.plans import forecast_jobs


def _constant_baseline_mae(examples, time_col, label, known_col=None):
    train, test = forecast_jobs.split_by_time(examples, time_col, known_col)
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.avg(F.abs(F.col(label) - F.lit(mean)))).first()[0]


def test_arrival_delay_forecast_beats_the_feed(spark, sf01):
    out = forecast_jobs.arrival_delay_forecast(spark, sf01).cache()
    got = out.agg(F.count("*"), F.avg("forecast_abs_error"), F.avg("feed_abs_error")).first()
    assert got[0] > 0
    assert got[1] < got[2]
    base = _constant_baseline_mae(forecast_jobs.arrival_delay_examples(spark, sf01), "poll", "actual_delay",
                                  "arrived")
    assert got[1] <= base * 1.01


def test_crowding_forecast_beats_constant(spark, sf01):
    out = forecast_jobs.crowding_forecast(spark, sf01).cache()
    assert out.count() > 0
    mae = out.agg(F.avg(F.abs(F.col("forecast_occupancy") - F.col("observed_occupancy")))).first()[0]
    base = _constant_baseline_mae(forecast_jobs.crowding_examples(spark, sf01), "seen", "occupancy")
    assert mae < base
