"""What passengers meet: missed changes, how soon they can be elsewhere, and how right the announced loads were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from transit_lakehouse.functions.timefmt import poll_epoch
from transit_lakehouse.operators.reports import least_per_key
from transit_lakehouse.plans import feed_jobs, inputs
from transit_lakehouse.plans.departures import newest_trip_updates
from transit_lakehouse.plans.forecast_jobs import occupancy_rank
from transit_lakehouse.session import checkpointed

CARRIAGE = ["trip_id", "start_date", "stop_id", "position_in_consist"]


def predicted_load_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last load announced for each carriage before its train stood at a stop, against the load it then reported.

    The report of the last poll at the stop counts, and the fullest one where reports of a poll differ.
    Announcements and reports are decoded together and meet in one shuffle; a window holds one carriage
    at one stop, so its size is bounded by how long a trip is announced.
    """
    vehicle, update = F.col("entity.vehicle"), F.col("entity.trip_update")
    decoded = inputs.entities(inputs.feed_polls(spark, data_dir), extensions=True, fields=[
        *feed_jobs.EXTENSION_FIELDS["consist"], *feed_jobs.EXTENSION_FIELDS["carriage_seq_predictive_occupancy"],
        "vehicle.trip.start_date", "vehicle.current_status", "vehicle.stop_id", "trip_update.trip.start_date"])

    def loads(trip, stop_id, carriages, reported: bool):
        return F.struct(trip["trip_id"].alias("trip_id"), trip["start_date"].alias("start_date"), stop_id.alias("stop_id"),
                        F.transform(carriages, lambda c: F.struct(
                            c["position_in_consist"].alias("position_in_consist"),
                            c["occupancy_status"].alias("status"))).alias("carriages"), F.lit(reported).alias("reported"))

    standing = F.when(vehicle["current_status"] == "STOPPED_AT",
                      F.array(loads(vehicle["trip"], vehicle["stop_id"], vehicle["consist"], True)))
    announced = F.transform(update["stop_time_update"], lambda s: loads(
        update["trip"], s["stop_id"], s["carriage_seq_predictive_occupancy"], False))
    rows = (decoded.select("ingest_time", F.explode(F.flatten(F.array_compact(F.array(standing, announced)))).alias("at"))
            .where("at.trip_id IS NOT NULL AND at.stop_id IS NOT NULL")
            .select("ingest_time", "at.*", F.explode("at.carriages").alias("carriage"))
            .select("ingest_time", "trip_id", "start_date", "stop_id", "carriage.*", "reported")
            .withColumn("level", occupancy_rank(F.col("status"), "CarriageDescriptor.OccupancyStatus").cast("int"))
            .where("level IS NOT NULL"))
    load = F.struct("ingest_time", "level", "status")
    first_report = F.min(F.when(F.col("reported"), F.col("ingest_time"))).over(Window.partitionBy(*CARRIAGE))
    pairs = rows.withColumn("first_report", first_report).groupBy(*CARRIAGE).agg(
        F.max(F.when(F.col("reported"), load)).alias("actual"),
        F.max(F.when(~F.col("reported") & (F.col("ingest_time") < F.col("first_report")), load)).alias("predicted"))
    return pairs.where("actual IS NOT NULL AND predicted IS NOT NULL").select(
        *CARRIAGE, F.col("predicted.ingest_time").alias("predicted_at"), F.col("predicted.status").alias("predicted_status"),
        F.col("actual.status").alias("actual_status"), (F.col("predicted.level") - F.col("actual.level")).alias("error_levels"))


def with_station(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """``calls`` with the ``station_id`` of their stop: its parent in the timetable, or else the stop itself."""
    return (calls.join(least_per_key(stops, "stop_id", parent="parent_station"), "stop_id", "left")
            .withColumn("station_id", F.coalesce("parent", "stop_id")).drop("parent"))


def missed_connections(calls: DataFrame, stops: DataFrame, walks: DataFrame, within_s: int = 900) -> DataFrame:
    """Planned changes between trains of different routes, and how many were missed, per station and pair of routes.

    ``calls`` are those of :func:`~transit_lakehouse.plans.calls.call_history` and ``walks`` the times between
    platforms (``from_stop_id, to_stop_id, walk_s``, none below 0); platforms without one are next to each other.
    A change is planned if the next train is to leave after the walk and at most ``within_s`` seconds after
    the first one arrives. It is missed if the real times left less than the walk.

    Calls meet by station and stretch of ``within_s`` seconds, so a busy station is spread over many keys and
    each meets only the trains of its own minutes.
    """
    served = with_station(calls.where(
        "NOT skipped AND route_id IS NOT NULL AND planned_arrival IS NOT NULL AND planned_departure IS NOT NULL "
        "AND arrived IS NOT NULL AND departed IS NOT NULL"), stops)
    stretch = F.floor(F.col("planned_arrival") / (within_s + 1))
    first = served.select("station_id", F.col("stop_id").alias("from_stop_id"), F.col("route_id").alias("from_route"),
                          "planned_arrival", "arrived", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    second = served.select("station_id", F.col("stop_id").alias("to_stop_id"), F.col("route_id").alias("to_route"),
                           "planned_departure", "departed", F.floor(F.col("planned_departure") / (within_s + 1)).alias("stretch"))
    planned, real = F.col("planned_departure") - F.col("planned_arrival"), F.col("departed") - F.col("arrived")
    changes = (first.join(second, ["station_id", "stretch"])
               .where((F.col("from_route") != F.col("to_route")) & planned.between(0, within_s))
               .join(walks, ["from_stop_id", "to_stop_id"], "left").withColumn("walk_s", F.coalesce("walk_s", F.lit(0)))
               .where(planned >= F.col("walk_s")))
    missed = real < F.col("walk_s")
    return changes.groupBy("station_id", "from_route", "to_route").agg(
        F.count("*").alias("connections"), F.count_if(missed).alias("missed"), F.avg(F.when(~missed, real)).alias("mean_wait_s"))


def station_travel_times(polls: DataFrame, stops: DataFrame) -> DataFrame:
    """The earliest arrival at every station from every other for a passenger who sets off now, changing trains as needed.

    "Now" is the newest of the polls that :func:`~transit_lakehouse.plans.departures.newest_trip_updates` finds.
    Every round lets the passengers who got somewhere sooner than before board what leaves there from then on,
    and ends when nobody got anywhere sooner. Boarding a train at the first stop possible reaches all that later
    ones do, so a passenger and a train make one row. What is kept grows with pairs of stations, not with history.
    """
    update = F.col("entity.trip_update")
    updates = newest_trip_updates(polls)
    now = updates.agg(F.max(poll_epoch("ingest_time"))).first()[0]
    rides = updates.where(~update["trip"]["schedule_relationship"].eqNullSafe("CANCELED")).select(
        update["stop_time_update"].alias("calls")).distinct().withColumn("ride", F.monotonically_increasing_id())
    calls = rides.select("ride", F.posexplode("calls").alias("pos", "call")).where(
        ~F.col("call.schedule_relationship").eqNullSafe("SKIPPED") & F.col("call.stop_id").isNotNull()).select(
        "ride", "pos", "call.stop_id", F.col("call.arrival.time").alias("arrives"), F.col("call.departure.time").alias("departs"))
    calls = checkpointed(with_station(calls, stops))
    boarding = calls.where("departs IS NOT NULL").select("station_id", "ride", "pos", "departs")
    leaving = calls.where("arrives IS NOT NULL").select("station_id", "ride", F.col("pos").alias("exit"), "arrives")
    best = sooner = checkpointed(boarding.select(
        F.col("station_id").alias("origin"), "station_id", F.lit(now).cast("bigint").alias("at")).distinct())
    while not sooner.isEmpty():
        boarded = sooner.join(boarding, "station_id").where("departs >= at").groupBy("origin", "ride").agg(F.min("pos").alias("pos"))
        reached = boarded.join(leaving, "ride").where("exit > pos").groupBy("origin", "station_id").agg(F.min("arrives").alias("at"))
        known = best.withColumnRenamed("at", "known")
        sooner = checkpointed(reached.join(known, ["origin", "station_id"], "left").where("known IS NULL OR at < known").drop("known"))
        best = checkpointed(best.unionByName(sooner).groupBy("origin", "station_id").agg(F.min("at").alias("at")))
    return best.where("origin != station_id").select(
        F.col("origin").alias("from_station_id"), F.col("station_id").alias("to_station_id"), F.col("at").alias("arrival_time"),
        (F.col("at") - F.lit(now)).alias("travel_s"))
