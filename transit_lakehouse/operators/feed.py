"""Feed-shape transforms: decoded feed messages to entity rows and flat tables.

All transforms are narrow (no shuffle) column expressions, so they serve batch
and streaming DataFrames alike and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

SILVER_FLAT_COLUMNS = [
    "ingest_time", "id", "trip_id", "route_id", "vehicle_id", "latitude", "longitude",
    "current_stop_sequence", "stop_id", "current_status", "timestamp", "congestion_level", "occupancy_status",
]


def explode_entities(decoded: DataFrame) -> DataFrame:
    """One row per feed entity: ``(ingest_time, source, entity)``.

    The feed header is dropped; polls without entities (or that failed to decode)
    yield no rows.
    """
    return decoded.select("ingest_time", "source", F.explode("proto.entity").alias("entity"))


def unpack_entities(entities: DataFrame, *kept: str) -> DataFrame:
    """Keep ``entity`` and lift its fields: ingest_time, entity, id, is_deleted, trip_update, vehicle, alert.

    Here and in the next steps, columns named in ``kept`` come first.
    """
    return entities.select(
        *kept, "ingest_time", "entity", "entity.id", "entity.is_deleted", "entity.trip_update", "entity.vehicle",
        "entity.alert",
    )


def vehicle_positions(unpacked: DataFrame, *kept: str) -> DataFrame:
    """Silver: lift the vehicle position fields next to the entity (13 columns, still nested).

    ``vehicle`` becomes the vehicle *descriptor*; entities without a vehicle keep
    NULL vehicle columns.
    """
    return unpacked.select(
        *kept, "ingest_time", "entity", "id", "alert",
        F.col("vehicle.trip").alias("trip"),
        F.col("vehicle.vehicle").alias("vehicle"),
        F.col("vehicle.position").alias("position"),
        F.col("vehicle.current_stop_sequence").alias("current_stop_sequence"),
        F.col("vehicle.stop_id").alias("stop_id"),
        F.col("vehicle.current_status").alias("current_status"),
        F.col("vehicle.timestamp").alias("timestamp"),
        F.col("vehicle.congestion_level").alias("congestion_level"),
        F.col("vehicle.occupancy_status").alias("occupancy_status"),
    )


def silver_flat(silver: DataFrame, *kept: str) -> DataFrame:
    """Scalar view of silver rows: trip, vehicle and position fields lifted to columns."""
    return silver.select(
        *kept, "ingest_time", "id",
        F.col("trip.trip_id").alias("trip_id"),
        F.col("trip.route_id").alias("route_id"),
        F.col("vehicle.id").alias("vehicle_id"),
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
        "current_stop_sequence", "stop_id", "current_status", "timestamp", "congestion_level",
        "occupancy_status",
    )


def flatten_vehicles(entities: DataFrame) -> DataFrame:
    """Flat vehicle feed: one row for every entity, with or without a vehicle.

    The trip is the vehicle's trip when the vehicle has one, else the trip
    update's, taken as a whole struct (never mixed field by field).
    """
    e = F.col("entity")
    trip = F.coalesce(e["vehicle"]["trip"], e["trip_update"]["trip"])
    v = e["vehicle"]
    return entities.select(
        "ingest_time",
        e["id"].alias("id"),
        e["is_deleted"].alias("is_deleted"),
        trip["trip_id"].alias("trip_id"),
        trip["schedule_relationship"].alias("schedule_relationship"),
        trip["start_time"].alias("start_time"),
        trip["start_date"].alias("start_date"),
        trip["route_id"].alias("route_id"),
        v["stop_id"].alias("stop_id"),
        v["position"]["latitude"].alias("latitude"),
        v["position"]["longitude"].alias("longitude"),
        v["position"]["bearing"].alias("bearing"),
        v["current_status"].alias("current_status"),
        v["timestamp"].alias("timestamp"),
        v["congestion_level"].alias("congestion_level"),
        v["occupancy_status"].alias("occupancy_status"),
    )


def flatten_trip_updates(entities: DataFrame) -> DataFrame:
    """One row per trip-update entity with an ordered ``stops`` array (NULL when it has no stops)."""
    tu = F.col("entity.trip_update")
    stops = F.transform(
        tu["stop_time_update"],
        lambda s: F.struct(
            s["stop_id"].alias("stop_id"),
            s["arrival"]["time"].alias("arrival_time"),
            s["arrival"]["delay"].alias("arrival_delay"),
            s["departure"]["time"].alias("departure_time"),
            s["departure"]["delay"].alias("departure_delay"),
        ),
    )
    return entities.where(tu.isNotNull()).select(
        "ingest_time",
        F.col("entity.id").alias("id"),
        tu["trip"]["trip_id"].alias("trip_id"),
        tu["trip"]["start_time"].alias("start_time"),
        tu["trip"]["start_date"].alias("start_date"),
        tu["trip"]["route_id"].alias("route_id"),
        F.when(F.size(tu["stop_time_update"]) > 0, stops).alias("stops"),
    )


def stop_time_updates(entities: DataFrame) -> DataFrame:
    """One row per stop time update of each trip update, in message order (``pos`` 1-based)."""
    tu = F.col("entity.trip_update")
    return (
        entities.where(tu.isNotNull())
        .select("ingest_time", F.col("entity.id").alias("id"), tu["trip"].alias("trip"),
                F.posexplode(tu["stop_time_update"]).alias("pos0", "stu"))
        .select(
            "ingest_time", "id",
            F.col("trip.trip_id").alias("trip_id"),
            F.col("trip.start_date").alias("start_date"),
            (F.col("pos0") + 1).alias("pos"),
            F.col("stu.stop_sequence").alias("stop_sequence"),
            F.col("stu.stop_id").alias("stop_id"),
            F.col("stu.arrival.time").alias("arrival_time"),
            F.col("stu.arrival.delay").alias("arrival_delay"),
            F.col("stu.departure.time").alias("departure_time"),
            F.col("stu.departure.delay").alias("departure_delay"),
            F.col("stu.schedule_relationship").alias("schedule_relationship"),
        )
    )


def _first_text(translated: Column) -> Column:
    return F.try_element_at(translated["translation"], F.lit(1))["text"]


def flatten_alerts(entities: DataFrame) -> DataFrame:
    """One row per alert entity: first header and description text, cause, effect, severity, period."""
    a = F.col("entity.alert")
    period = F.try_element_at(a["active_period"], F.lit(1))
    return entities.where(a.isNotNull()).select(
        "ingest_time",
        F.col("entity.id").alias("id"),
        _first_text(a["header_text"]).alias("alert_text"),
        _first_text(a["description_text"]).alias("description_text"),
        a["cause"].alias("cause"),
        a["effect"].alias("effect"),
        a["severity_level"].alias("severity"),
        F.size(a["informed_entity"]).cast("int").alias("n_informed"),
        period["start"].alias("active_start"),
        period["end"].alias("active_end"),
    )


def alert_informed_entities(entities: DataFrame) -> DataFrame:
    """One row per informed entity of each alert: ingest_time, id, cause, effect, route_id, stop_id."""
    a = F.col("entity.alert")
    return (
        entities.where(a.isNotNull())
        .select("ingest_time", F.col("entity.id").alias("id"), a["cause"].alias("cause"),
                a["effect"].alias("effect"), F.explode(a["informed_entity"]).alias("ie"))
        .select("ingest_time", "id", "cause", "effect", F.col("ie.route_id").alias("route_id"),
                F.col("ie.stop_id").alias("stop_id"))
    )


def unnest_extension(entities: DataFrame, name: str) -> DataFrame:
    """Rows of one agency extension (decode with ``extensions=True``).

    ``name``: ``'consist'`` (carriages of a vehicle position),
    ``'carriage_seq_predictive_occupancy'`` (predicted load per carriage at each
    upcoming stop), ``'update'`` (cancelled trips of a static bundle update),
    ``'vehicle_attributes'`` (vehicle descriptor and track direction extensions).
    """
    e = F.col("entity")
    if name == "consist":
        return (
            entities.where(e["vehicle"].isNotNull())
            .select("ingest_time", e["id"].alias("id"), e["vehicle"]["trip"]["trip_id"].alias("trip_id"),
                    F.explode(e["vehicle"]["consist"]).alias("c"))
            .select("ingest_time", "id", "trip_id", "c.position_in_consist", "c.name", "c.occupancy_status",
                    "c.quiet_carriage", "c.toilet", "c.luggage_rack")
        )
    if name == "carriage_seq_predictive_occupancy":
        tu = e["trip_update"]
        return (
            entities.where(tu.isNotNull())
            .select("ingest_time", e["id"].alias("id"), tu["trip"]["trip_id"].alias("trip_id"),
                    F.explode(tu["stop_time_update"]).alias("s"))
            .select("ingest_time", "id", "trip_id", "s.stop_sequence", "s.stop_id",
                    F.col("s.departure_occupancy_status").alias("departure_occupancy_status"),
                    F.explode("s.carriage_seq_predictive_occupancy").alias("c"))
            .select("ingest_time", "id", "trip_id", "stop_sequence", "stop_id", "c.position_in_consist",
                    "c.name", "c.occupancy_status", "departure_occupancy_status")
        )
    if name == "update":
        return (
            entities.where(e["update"].isNotNull())
            .select("ingest_time", "source", e["id"].alias("id"),
                    e["update"]["GTFSStaticBundle"].alias("bundle"),
                    e["update"]["update_sequence"].alias("update_sequence"),
                    F.posexplode(e["update"]["cancelled_trip"]).alias("pos0", "cancelled_trip"))
            .select("ingest_time", "source", "id", "bundle", "update_sequence",
                    (F.col("pos0") + 1).cast("int").alias("pos"), "cancelled_trip")
        )
    if name == "vehicle_attributes":
        v = e["vehicle"]
        ext = v["vehicle"]["tfnsw_vehicle_descriptor"]
        return entities.where(v.isNotNull()).select(
            "ingest_time", e["id"].alias("id"),
            v["vehicle"]["id"].alias("vehicle_id"), v["vehicle"]["label"].alias("label"),
            ext["air_conditioned"].alias("air_conditioned"),
            ext["wheelchair_accessible"].alias("wheelchair_accessible"),
            ext["vehicle_model"].alias("vehicle_model"),
            ext["performing_prior_trip"].alias("performing_prior_trip"),
            ext["special_vehicle_attributes"].alias("special_vehicle_attributes"),
            v["position"]["track_direction"].alias("track_direction"),
        )
    raise ValueError(f"unknown extension {name!r}")


def filter_ids(df: DataFrame, ids: Iterable[str], column: str = "id") -> DataFrame:
    """Rows whose id equals one of ``ids`` compared as text ('01' does not match '1').

    String literals keep the predicate pushable to the Parquet scan.
    """
    return df.where(F.col(column).isin([str(i) for i in ids]))


def split_on_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``(rows where column is set, rows where it is NULL)``."""
    return df.where(F.col(column).isNotNull()), df.where(F.col(column).isNull())


def trip_delays(entities: DataFrame) -> DataFrame:
    """``ingest_time, trip_id, start_date, delay``: each trip update's greatest arrival delay, skipped stops left out."""
    tu = F.col("entity.trip_update")
    served = F.filter(tu["stop_time_update"], lambda s: ~s["schedule_relationship"].eqNullSafe("SKIPPED"))
    return entities.where(tu["trip"]["trip_id"].isNotNull()).select(
        "ingest_time", tu["trip"]["trip_id"].alias("trip_id"), tu["trip"]["start_date"].alias("start_date"),
        F.array_max(F.transform(served, lambda s: s["arrival"]["delay"])).alias("delay"))


def service_reliability(entities: DataFrame, late_s: int = 180) -> DataFrame:
    """Per route and service date: trips, how many were cancelled, and how many calls were skipped or late.

    The latest poll with a trip decides whether it is cancelled, and the latest poll that lists a
    stop decides about that call. Where updates of one poll differ, cancelled and skipped come before
    the greatest delay. All of this is the maximum of a struct, so repeats and order change nothing
    and every step combines before its shuffle.
    """
    tu = F.col("entity.trip_update")
    calls = F.transform(tu["stop_time_update"], lambda s: F.struct(
        s["stop_id"].alias("stop_id"), s["schedule_relationship"].eqNullSafe("SKIPPED").alias("skipped"),
        s["arrival"]["delay"].alias("delay")))
    rows = entities.where(tu["trip"]["trip_id"].isNotNull()).select(
        "ingest_time", tu["trip"]["trip_id"].alias("trip_id"), tu["trip"]["start_date"].alias("start_date"),
        tu["trip"]["route_id"].alias("route_id"),
        tu["trip"]["schedule_relationship"].eqNullSafe("CANCELED").alias("cancelled"), F.explode_outer(calls).alias("call"))
    per_call = rows.groupBy("trip_id", "start_date", "call.stop_id").agg(
        F.min("route_id").alias("route_id"), F.max("cancelled").alias("ever"),
        F.max(F.struct("ingest_time", "cancelled")).alias("state"),
        F.max(F.struct("ingest_time", "call.skipped", "call.delay")).alias("call"))
    call, skipped = F.col("stop_id").isNotNull(), F.col("call.skipped")
    per_trip = per_call.groupBy("trip_id", "start_date").agg(
        F.min("route_id").alias("route_id"), F.max("ever").alias("ever"), F.max("state")["cancelled"].alias("cancelled"),
        F.count_if(call).alias("calls"), F.count_if(call & skipped).alias("skipped"),
        F.count_if(call & ~skipped & (F.col("call.delay") > late_s)).alias("late"))

    def running(c: str):
        return F.sum(F.when(F.col("cancelled"), 0).otherwise(F.col(c))).alias(f"{c}_calls" if c != "calls" else c)

    return per_trip.groupBy("route_id", "start_date").agg(
        F.count("*").alias("trips"), F.count_if("cancelled").alias("cancelled_trips"), F.count_if("ever").alias("ever_cancelled"),
        running("calls"), running("skipped"), running("late"))
