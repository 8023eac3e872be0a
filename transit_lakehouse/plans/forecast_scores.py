"""Forecasts judged on polls they haven't seen: arrival delays against the feed's own, carriage loads against a constant.

Both learn from the first seven tenths of the poll times and forecast for the rest. Each job also writes
the mean absolute errors it found to a table ``errors`` in its work folder and logs them.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from transit_lakehouse.functions.timefmt import hour_start, poll_epoch
from transit_lakehouse.operators import feed
from transit_lakehouse.plans import feed_jobs, inputs
from transit_lakehouse.plans.calls import CALL
from transit_lakehouse.plans.forecast_jobs import occupancy_rank
from transit_lakehouse.session import checkpointed, new_work_dir
from transit_lakehouse.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def cut_time(rows: DataFrame, tenths: int = 7) -> str | None:
    """The distinct ``ingest_time`` up to which ``tenths`` of ten, rounded up, of the distinct ones lie; None without rows.

    Times are counted per day first, so that only those of one day are put in order.
    """
    times = rows.select("ingest_time", F.substring("ingest_time", 1, 10).alias("day")).distinct()
    days = sorted(times.groupBy("day").count().collect())
    rank = -(-tenths * sum(n for _, n in days) // 10)
    for day, n in days:
        if rank <= n:
            return times.where(F.col("day") == day).orderBy("ingest_time").offset(rank - 1).first()["ingest_time"]
        rank -= n
    return None


def report_errors(rows: DataFrame, job: str, actual: str, *forecasts: str) -> None:
    """Write and log how far each of the ``forecasts`` is from ``actual`` on average."""
    path = new_work_dir(rows.sparkSession, job) + "/errors"
    write_table(rows.agg(F.count("*").alias("rows"), *(F.avg(F.abs(F.col(c) - F.col(actual))).alias(c) for c in forecasts)), path)
    log.info("%s: mean absolute errors %s (%s)", job, read_table(rows.sparkSession, path).first().asDict(), path)


def with_outcome(calls: DataFrame, known_at: str | None) -> DataFrame:
    """Announcements of each call before its last one, with the delay that the last one gives.

    Calls that were still to come at ``known_at`` are left out. A window holds one train's call at one
    stop, so its size is bounded by how long a trip is announced.
    """
    last = F.max(F.struct("ingest_time", "arrival_time", "delay")).over(Window.partitionBy(*CALL))
    return (calls.withColumn("last", last)
            .where((F.col("ingest_time") < F.col("last.ingest_time")) & (F.col("last.arrival_time") <= poll_epoch(F.lit(known_at).cast("string"))))
            .withColumn("actual", F.col("last.delay")).drop("last"))


def arrival_delay_forecast_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced, forecast and actual arrival delays of every call announced in the later polls.

    Trains make up for lost time, the more the longer they still have to go. The forecast is the announced delay
    less a part of it that depends on the time left and its square; least squares over sums that Spark gathers
    in one pass give the two factors. They see only what was polled by the cut.
    """
    calls = checkpointed(feed.stop_time_updates(feed_jobs.trip_updates(spark, data_dir)).where(
        "trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL AND arrival_delay IS NOT NULL")
        .groupBy(*CALL, "ingest_time").agg(F.min(F.struct("arrival_time", "arrival_delay")).alias("a"))
        .select(*CALL, "ingest_time", "a.arrival_time", F.col("a.arrival_delay").alias("delay")))
    cut, newest = cut_time(calls), calls.agg(F.max("ingest_time")).first()[0]
    hours_left = F.greatest(F.lit(0), F.col("arrival_time") - poll_epoch("ingest_time")) / 3600
    fades = [F.col("delay") * hours_left, F.col("delay") * hours_left * hours_left]
    change = F.col("actual") - F.col("delay")
    sums = with_outcome(calls.where(F.col("ingest_time") <= cut), cut).agg(
        *(F.coalesce(F.sum(a * b), F.lit(0.0)) for a in fades for b in [*fades, change])).first()
    system = np.array(sums, dtype=float).reshape(2, 3)
    factors = np.linalg.lstsq(system[:, :2], system[:, 2], rcond=None)[0]
    forecast = F.col("delay") + sum(F.lit(float(f)) * x for f, x in zip(factors, fades))
    rows = checkpointed(with_outcome(calls, newest).where(F.col("ingest_time") > cut).select(
        *CALL, "ingest_time", F.col("delay").alias("reported_delay_s"), F.col("actual").alias("actual_delay_s"),
        forecast.alias("predicted_delay_s")))
    report_errors(rows, "arrival_delay_forecast_eval", "actual_delay_s", "reported_delay_s", "predicted_delay_s")
    return rows


def crowding_forecast_eval(spark: SparkSession, data_dir: str, weight: int = 20) -> DataFrame:
    """Forecast and actual load of carriages in the later polls, per stop, hour and position in the train.

    The forecast is the mean load seen earlier at that stop and position, drawn towards the position's mean over
    all stops as if ``weight`` more carriages had shown that. ``baseline_occupancy`` is the mean of all earlier
    carriages. Loads are summed per poll time, stop and position before anything else, and each poll counts once.
    """
    vehicle = F.col("entity.vehicle")
    decoded = inputs.entities(inputs.distinct_polls(inputs.feed_polls(spark, data_dir)), extensions=True,
                              fields=["vehicle.stop_id", "vehicle.consist"])
    level = occupancy_rank(F.col("c.occupancy_status"), "CarriageDescriptor.OccupancyStatus")
    loads = checkpointed(
        decoded.select("ingest_time", vehicle["stop_id"].alias("stop_id"), F.explode(vehicle["consist"]).alias("c"))
        .select("ingest_time", "stop_id", "c.position_in_consist", level.alias("level")).where("stop_id IS NOT NULL AND level IS NOT NULL")
        .groupBy("ingest_time", "stop_id", "position_in_consist").agg(F.count("*").alias("n"), F.sum("level").alias("total")))
    cut = cut_time(loads)
    earlier, later = loads.where(F.col("ingest_time") <= cut), loads.where(F.col("ingest_time") > cut)
    mean = F.sum("total") / F.sum("n")
    baseline = F.lit(earlier.agg(mean).first()[0]).cast("double")
    positions = earlier.groupBy("position_in_consist").agg(mean.alias("usual"))
    stops = earlier.groupBy("stop_id", "position_in_consist").agg(F.sum("n").alias("seen"), F.sum("total").alias("seen_total"))
    seen, seen_total = F.coalesce("seen", F.lit(0)), F.coalesce("seen_total", F.lit(0.0))
    forecast = (seen_total + weight * F.coalesce("usual", baseline)) / (seen + weight)
    rows = checkpointed(
        later.groupBy("stop_id", hour_start(poll_epoch("ingest_time")).alias("hour_start"), "position_in_consist")
        .agg(F.sum("n").alias("carriages"), mean.alias("actual_occupancy"))
        .join(positions, "position_in_consist", "left").join(stops, ["stop_id", "position_in_consist"], "left")
        .select("stop_id", "hour_start", "position_in_consist", "carriages", "actual_occupancy",
                baseline.alias("baseline_occupancy"), forecast.alias("predicted_occupancy")))
    report_errors(rows, "crowding_forecast_eval", "actual_occupancy", "baseline_occupancy", "predicted_occupancy")
    return rows
