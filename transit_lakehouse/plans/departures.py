"""Departure board: the next departures at every station, from the newest trip updates of each feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.functions.timefmt import poll_epoch
from transit_lakehouse.operators.feed import split_on_null
from transit_lakehouse.operators.reports import least_per_key
from transit_lakehouse.plans import inputs
from transit_lakehouse.session import checkpointed


def newest_trip_updates(polls: DataFrame, first_span_s: int = 60) -> DataFrame:
    """``source, ingest_time, entity``: the trip updates of each source's newest poll that holds any.

    Searches backwards from every source's newest poll, in spans of time that double, and decodes
    only the polls of a span. Sources that have given an answer leave the search, so how much is
    decoded doesn't grow with the history of a trip-update feed. A source without any trip updates
    is searched to its start; leave it out of ``polls`` if that is known.
    """
    polls = polls.where(F.col("data").isNotNull()).withColumn("_at", poll_epoch("timestamp"))
    # One row per source from here on, not per poll.
    waiting = checkpointed(polls.groupBy("source").agg(F.max("_at").alias("upto"), F.min("_at").alias("oldest")))
    found, span = None, 1
    while True:
        earliest = (waiting.agg(F.min("upto")).first()[0] or 0) - span
        since = dt.datetime.fromtimestamp(earliest, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        recent = (polls.where(F.col("timestamp") > since).join(waiting, "source")
                  .where((F.col("_at") <= F.col("upto")) & (F.col("_at") > F.col("upto") - span))
                  .dropDuplicates(["source", "timestamp"]))
        updates = checkpointed(inputs.entities(recent, fields=["id", "trip_update"]).where("entity.trip_update IS NOT NULL"))
        newest = updates.groupBy("source").agg(F.max("ingest_time").alias("ingest_time"))
        answered, open_ = split_on_null(waiting.join(newest, "source", "left"), "ingest_time")
        chosen = updates.join(answered.select("source", "ingest_time"), ["source", "ingest_time"], "left_semi")
        found = chosen if found is None else found.unionByName(chosen)
        waiting = checkpointed(open_.select("source", (F.col("upto") - span).alias("upto"), "oldest").where("upto >= oldest"))
        if waiting.isEmpty():
            return found
        span = max(first_span_s, 2 * span)


def departure_board(polls: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Departures that were still to come at each source's newest poll with trip updates.

    Skipped stops and cancelled trips are left out. Station, platform and route names come from the
    timetable tables ``stops`` and ``routes``; a departure without a match keeps NULL names.
    """
    update = F.col("entity.trip_update")
    calls = newest_trip_updates(polls).where(~update["trip"]["schedule_relationship"].eqNullSafe("CANCELED")).select(
        "source", "ingest_time", update["trip"]["trip_id"].alias("trip_id"), update["trip"]["route_id"].alias("route_id"),
        F.explode(update["stop_time_update"]).alias("call"))
    departures = calls.where(~F.col("call.schedule_relationship").eqNullSafe("SKIPPED")
                             & (F.col("call.departure.time") >= poll_epoch("ingest_time"))).select(
        "source", "trip_id", "route_id", "call.stop_id", F.col("call.departure.time").alias("departure_time"),
        F.col("call.departure.delay").alias("delay_s"))
    platforms = least_per_key(stops, "stop_id", parent="parent_station", platform_code="platform_code")
    stations = least_per_key(stops, "stop_id", station_name="stop_name").withColumnRenamed("stop_id", "station_id")
    return (departures.join(platforms, "stop_id", "left").withColumn("station_id", F.coalesce("parent", "stop_id"))
            .join(stations, "station_id", "left").join(least_per_key(routes, "route_id", route_name="route_long_name"), "route_id", "left")
            .select("source", "station_id", "station_name", "platform_code", "route_name", "trip_id", "stop_id",
                    "departure_time", "delay_s"))
