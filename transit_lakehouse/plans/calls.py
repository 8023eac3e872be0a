"""Station calls of every trip: planned, forecast and actual times side by side; activity per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from transit_lakehouse.operators import reports as rp
from transit_lakehouse.plans import feed_jobs, inputs
from transit_lakehouse.session import new_work_dir
from transit_lakehouse.sources.tables import read_table, register_table, write_table

CALL = ["trip_id", "start_date", "stop_id"]


def forecast_calls(entities: DataFrame) -> DataFrame:
    """What the latest poll that lists a call says about it: planned and forecast times, and whether it is skipped.

    A planned time is the forecast less its delay. Where that poll lists a call more than once, skipped comes
    first and each time is the least one given. All are maxima of structs led by the poll time, so
    repeats and order change nothing and rows combine before the shuffle.
    """
    update = F.col("entity.trip_update")
    calls = entities.where(update["trip"]["trip_id"].isNotNull()).select(
        "ingest_time", update["trip"]["trip_id"].alias("trip_id"), update["trip"]["start_date"].alias("start_date"),
        F.explode(update["stop_time_update"]).alias("call")).withColumn("stop_id", F.col("call.stop_id"))

    def least_of_latest(value: Column, name: str) -> Column:
        return (-F.max(F.struct("ingest_time", (-value).alias("negative")))["negative"]).alias(name)

    arrival, departure = F.col("call.arrival"), F.col("call.departure")
    return calls.where("stop_id IS NOT NULL").groupBy(*CALL).agg(
        least_of_latest(arrival["time"] - arrival["delay"], "planned_arrival"),
        least_of_latest(departure["time"] - departure["delay"], "planned_departure"),
        least_of_latest(arrival["time"], "forecast_arrival"), least_of_latest(departure["time"], "forecast_departure"),
        F.max(F.struct("ingest_time", F.col("call.schedule_relationship").eqNullSafe("SKIPPED").alias("skipped")))["skipped"].alias("skipped"))


def call_history(spark: SparkSession, data_dir: str, location: str | None = None, table: str | None = None) -> DataFrame:
    """Every station call of every trip with its planned, forecast and actual times, stored as a table.

    A call is known from trip updates, from vehicles that stood at the stop, or both; what only
    the other side knows is NULL. A trip that returns to a stop has one call there, from its first
    arrival to its last departure. Each run writes a folder of its own below ``location``; the catalog
    table ``table`` then reads that one.
    """
    updates, reports = feed_jobs.trip_updates(spark, data_dir), inputs.vehicle_reports(spark, data_dir)
    trip = F.col("entity.trip_update.trip")
    routes = (updates.select(trip["trip_id"].alias("trip_id"), trip["start_date"].alias("start_date"), trip["route_id"].alias("route_id"))
              .unionByName(reports.select("trip_id", "start_date", "route_id"))
              .where("trip_id IS NOT NULL").groupBy("trip_id", "start_date").agg(F.min("route_id").alias("route_id")))
    seen = rp.dedup_reports(reports.select("ingest_time", "id", "timestamp", *CALL, "current_status"))
    actual = rp.stop_visits(seen, trip=CALL[:2]).groupBy(*CALL).agg(F.min("arrived").alias("arrived"), F.max("departed").alias("departed"))
    forecast = forecast_calls(updates)
    # Each side has one row per call, so a maximum per column puts them together, NULL dates included.
    values = [c for c in [*forecast.columns, "arrived", "departed"] if c not in CALL]
    calls = (forecast.unionByName(actual, allowMissingColumns=True).groupBy(*CALL).agg(*(F.max(c).alias(c) for c in values))
             .withColumn("arrival_delay_s", F.col("arrived") - F.col("planned_arrival")))
    same_trip = (calls["trip_id"] == routes["trip_id"]) & calls["start_date"].eqNullSafe(routes["start_date"])
    path = new_work_dir(spark, "call_history", location)
    write_table(calls.join(routes, same_trip, "left").select(*(calls[c] for c in CALL), "route_id", *values, "arrival_delay_s"), path)
    if table:
        register_table(spark, table, path)
    return read_table(spark, path)


def station_scorecard(visits: DataFrame, stops: DataFrame, stations: DataFrame, location: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Per station: its name and urbanity, and the platforms, visits, trips and mean dwell seen there; stored as a table.

    ``stops`` of the timetable leads from platforms to stations and their codes, ``stations`` from codes to names.
    Both are reduced to one row per key, so every visit counts once. A stop that the timetable doesn't know is a
    station of its own, and one without a match has no name. Tables are kept as in :func:`call_history`.
    """
    parents = rp.least_per_key(stops, "stop_id", parent="parent_station")
    codes = rp.least_per_key(stops, "stop_id", stop_code="stop_code").withColumnRenamed("stop_id", "station_id")
    names = rp.least_per_key(stations.withColumn("stop_code", F.col("stop_code").cast("string")), "stop_code",
                             generalname="generalname", urbanity="urbanity")
    activity = (visits.join(parents, "stop_id", "left").groupBy(F.coalesce("parent", "stop_id").alias("station_id"))
                .agg(F.count_distinct("stop_id").alias("platforms"), F.count("*").alias("visits"),
                     F.count_distinct("trip_id").alias("trips"), F.avg("dwell_s").alias("mean_dwell_s")))
    path = new_work_dir(visits.sparkSession, "station_scorecard", location)
    write_table(activity.join(codes, "station_id", "left").join(names, "stop_code", "left").select(
        "station_id", "generalname", "urbanity", "platforms", "visits", "trips", "mean_dwell_s"), path)
    if table:
        register_table(visits.sparkSession, table, path)
    return read_table(visits.sparkSession, path)
