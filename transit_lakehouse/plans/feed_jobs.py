"""Jobs over landed feed responses (bronze): silver, gold, flat feeds, extensions, versions and SCD.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
``feed_polls`` table, and returns a DataFrame. Jobs that keep tables write them
below the session's checkpoint folder and return what they read back, so the
result does not depend on the lineage of the decode stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.functions.decode import classify_blobs, decode_feed
from transit_lakehouse.functions.timefmt import poll_epoch
from transit_lakehouse.operators import feed, gold, quality, scd, versions
from transit_lakehouse.operators.asof import asof_join
from transit_lakehouse.operators.reports import pick_one, reconcile_reports
from transit_lakehouse.plans import inputs
from transit_lakehouse.session import checkpointed, new_work_dir
from transit_lakehouse.sources.tables import append_evolving, insert_declared, read_table, register_table, write_table

WATCHED_IDS = ("1", "2", "10")


def scd_bucket():
    """Day of the poll time: spreads one long-lived id's history over many window tasks."""
    return F.substring("ingest_time", 1, 10)


def build_silver(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Decode bronze and overwrite the nested silver table at ``path``; returns the stored table."""
    return store_silver(inputs.silver(bronze), path)


def store_silver(silver: DataFrame, path: str) -> DataFrame:
    """Write silver rows to ``path`` by poll day and read them back, also where there are none."""
    dated = inputs.with_ingest_date(silver)
    write_table(dated, path, partition_by=["ingest_date"])
    stored = dated.withColumn("ingest_date", F.col("ingest_date").cast("date")).schema
    return silver.sparkSession.read.schema(stored).parquet(path)


def silver_decode_job(spark: SparkSession, data_dir: str, location: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Silver: one row per feed entity with the vehicle position fields lifted (stored nested).

    Each run writes a folder of its own below ``location``; the catalog table ``table`` then reads
    that one, so a rerun replaces what readers of the table see.
    """
    path = new_work_dir(spark, "silver", location)
    silver = build_silver(spark, inputs.feed_polls(spark, data_dir), path)
    if table:
        register_table(spark, table, path)
    return feed.silver_flat(silver)


def silver_dedup(spark: SparkSession, data_dir: str, location: str | None = None, table: str | None = None) -> DataFrame:
    """Silver with every poll of a source decoded once, however often it landed; ``source`` tells its feed.

    Repeated responses are dropped before they are decoded, so only compact messages are shuffled. Entities
    that occur twice in one poll, or unchanged in several, keep all their rows. ``location`` and ``table`` as
    in :func:`silver_decode_job`.
    """
    path = new_work_dir(spark, "silver_dedup", location)
    polls = inputs.distinct_polls(inputs.feed_polls(spark, data_dir))
    silver = store_silver(feed.vehicle_positions(feed.unpack_entities(inputs.entities(polls), "source"), "source"), path)
    if table:
        register_table(spark, table, path)
    return feed.silver_flat(silver, "source")


def vehicle_columns(spark: SparkSession, data_dir: str, columns: list[str], fill_defaults: bool = False,
                    with_id: bool = False) -> DataFrame:
    """Silver-shaped columns of the vehicle message, decoding only those fields.

    One row per entity (NULLs where it has no vehicle), like silver, but the
    decoder converts just the named fields of each blob.
    """
    ents = inputs.entities(inputs.feed_polls(spark, data_dir), fill_defaults=fill_defaults,
                           fields=[f"vehicle.{c}" for c in columns] + (["id"] if with_id else []))
    lead = ["ingest_time"] + ([F.col("entity.id").alias("id")] if with_id else [])
    return ents.select(*lead, *[F.col(f"entity.vehicle.{c}").alias(c) for c in columns])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per (current_status, stop_id) straight from bronze, decoding only those two fields."""
    return gold.status_counts(vehicle_columns(spark, data_dir, ["current_status", "stop_id"]))


def gold_status_job(spark: SparkSession, data_dir: str, location: str | None = None,
                    table: str | None = None) -> DataFrame:
    """Gold: reports per status and stop into a typed table, filled by column name and replaced on rerun.

    ``location`` and ``table`` as in :func:`silver_decode_job`.
    """
    root = new_work_dir(spark, "gold_job", location)
    silver = build_silver(spark, inputs.feed_polls(spark, data_dir), f"{root}/silver")
    insert_declared(gold.status_counts(silver), f"{root}/gold", gold.GOLD_DDL)
    if table:
        register_table(spark, table, f"{root}/gold")
    return read_table(spark, f"{root}/gold").select("current_status", "stop_id", "total")


def watch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the watched ids, compared as text."""
    rows = vehicle_columns(spark, data_dir, ["stop_id", "current_status", "congestion_level"], with_id=True)
    return feed.filter_ids(rows, WATCHED_IDS).select("ingest_time", "id", "stop_id", "current_status",
                                                    "congestion_level")


def flat_feed_append(spark: SparkSession, data_dir: str, location: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Flat vehicle rows of every entity, appended to a table whose schema may grow.

    Every run with the same ``location`` appends to the files there (default: a new folder);
    ``table`` names a catalog table that reads all of them with the columns of all runs.
    """
    path = location or new_work_dir(spark, "flat_feed")
    flat = feed.flatten_vehicles(inputs.entities(inputs.feed_polls(spark, data_dir)))
    schema = append_evolving(flat, path)
    if table:
        register_table(spark, table, path, schema)
    return read_table(spark, path, merge_schema=True).select(*flat.columns)


def _unpacked_and_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    unpacked = feed.unpack_entities(inputs.entities(inputs.feed_polls(spark, data_dir)))
    return unpacked, feed.vehicle_positions(unpacked)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unpacked entities, then silver rows, to one growing table; count rows per append."""
    path = new_work_dir(spark, "schema_evolution") + "/silver"
    unpacked, silver = _unpacked_and_silver(spark, data_dir)
    # The table is partitioned by load batch, so each append stays its own set of files.
    append_evolving(unpacked.withColumn("batch", F.lit("unpacked")), path, partition_by=["batch"])
    append_evolving(silver.withColumn("batch", F.lit("silver")), path, partition_by=["batch"])
    merged = read_table(spark, path, merge_schema=True)
    has_stop = "stop_id" in merged.columns
    return merged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("stop_id").isNotNull()) if has_stop else F.lit(0)).cast("bigint")
        .alias("rows_with_stop_id"),
    )


def silver_update_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four versions of a silver change table: two appends, an update of watched ids, a restore to 1."""
    path = new_work_dir(spark, "versions") + "/silver_changes"
    unpacked, silver = _unpacked_and_silver(spark, data_dir)
    append_evolving(versions.tag(unpacked, 0, "WRITE"), path)
    append_evolving(versions.tag(silver, 1, "WRITE"), path)
    changes = read_table(spark, path, merge_schema=True)
    upd = versions.update_where(changes, F.col("id").isin(*WATCHED_IDS),
                                {"congestion_level": F.lit("VERY_KNOWN_CONGESTION_LEVEL")})
    append_evolving(upd, path)
    changes = read_table(spark, path, merge_schema=True)
    append_evolving(versions.restore_version(changes, 1), path)
    hist = versions.version_history(read_table(spark, path, merge_schema=True))
    return hist.select(F.col("version").cast("int"), "operation", F.col("rows").cast("bigint"), "changed")


def bronze_blob_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every landed response (ok or its defect), bad ones quarantined; polls per source and class."""
    root = new_work_dir(spark, "blob_validation")
    classified = classify_blobs(inputs.feed_polls(spark, data_dir))
    # One decode pass: every row is stored by class; the non-ok partitions are the quarantine.
    kept = classified.withColumn("data", F.when(F.col("class") != "ok", F.col("data")))
    write_table(kept, f"{root}/classified", partition_by=["class"])
    stored = read_table(spark, f"{root}/classified")
    return stored.groupBy("source", "class").agg(F.count(F.lit(1)).alias("polls"))


def quarantine(spark: SparkSession, classified_path: str) -> DataFrame:
    """Quarantined responses of a classified bronze table."""
    return read_table(spark, classified_path).where(F.col("class") != "ok")


TRIP_UPDATE_FIELDS = ["id", "trip_update"]
ALERT_FIELDS = ["id", "alert"]
EXTENSION_FIELDS = {
    "consist": ["id", "vehicle.trip.trip_id", "vehicle.consist"],
    "carriage_seq_predictive_occupancy": ["id", "trip_update.trip.trip_id", "trip_update.stop_time_update"],
    "update": ["id", "update"],
    "vehicle_attributes": ["id", "vehicle.vehicle", "vehicle.position.track_direction"],
}


def trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities decoded for their id and trip update only."""
    return inputs.entities(inputs.feed_polls(spark, data_dir), fields=TRIP_UPDATE_FIELDS)


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities decoded for their id and alert only."""
    return inputs.entities(inputs.feed_polls(spark, data_dir), fields=ALERT_FIELDS)


def trip_update_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip-update entity with its ordered predicted stop times and delays."""
    return feed.flatten_trip_updates(trip_updates(spark, data_dir))


def alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert entity: first header and description text, cause, effect, severity, period."""
    return feed.flatten_alerts(alerts(spark, data_dir))


def _extension_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ents = inputs.entities(inputs.feed_polls(spark, data_dir), extensions=True, fields=EXTENSION_FIELDS[name])
    return feed.unnest_extension(ents, name)


def carriage_consist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per carriage of each vehicle's consist extension, with occupancy and facilities."""
    return _extension_rows(spark, data_dir, "consist")


def predicted_carriage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per predicted carriage load at each upcoming stop of a trip update."""
    return _extension_rows(spark, data_dir, "carriage_seq_predictive_occupancy")


def cancelled_trips_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cancelled trip listed in the static-bundle update extension of an entity."""
    return _extension_rows(spark, data_dir, "update")


def vehicle_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle descriptor, its agency attributes and the track direction, per vehicle position."""
    return _extension_rows(spark, data_dir, "vehicle_attributes")


def trip_delay_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predicted arrival delay of each trip at each stop, summarised per stop (skipped stops left out)."""
    stus = feed.stop_time_updates(trip_updates(spark, data_dir))
    cand = stus.where(
        F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
        & ~F.coalesce(F.col("schedule_relationship") == "SKIPPED", F.lit(False))
    ).select("trip_id", "start_date", "stop_id", "ingest_time", "arrival_delay")
    latest = pick_one(cand, ["trip_id", "start_date", "stop_id"], ["ingest_time"], latest=True)
    return latest.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.max("arrival_delay").alias("max_arrival_delay"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled trips and skipped or late station calls per route and service date."""
    return feed.service_reliability(trip_updates(spark, data_dir))


def flat_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, whether reports decoded from the raw feed agree with the older flat feed."""
    fields = ["id", "vehicle.timestamp", "vehicle.stop_id", "vehicle.position"]
    vehicle = F.col("entity.vehicle")
    decoded = inputs.entities(inputs.feed_polls(spark, data_dir), fields=fields).select(
        F.col("entity.id").alias("id"), vehicle["timestamp"].alias("timestamp"), vehicle["stop_id"].alias("stop_id"),
        vehicle["position"]["latitude"].alias("latitude"), vehicle["position"]["longitude"].alias("longitude"))
    return reconcile_reports(inputs.vehicle_reports(spark, data_dir), decoded)


def alerts_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts per informed route, cause and effect, with first and last poll seen."""
    ie = feed.alert_informed_entities(alerts(spark, data_dir))
    return ie.where(F.col("route_id").isNotNull()).groupBy("route_id", "cause", "effect").agg(
        F.countDistinct("id").alias("alerts"), F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle-feed poll: header time, entities, and the oldest and newest report age at poll time."""
    bronze = inputs.feed_polls(spark, data_dir).where(F.col("source").startswith("rt/vehiclepos/"))
    decoded = decode_feed(bronze, fields=["header.timestamp", "entity.vehicle.timestamp"])
    report_times = F.transform("proto.entity", lambda e: e["vehicle"]["timestamp"])
    per_poll = decoded.select(
        "source", "ingest_time", F.col("proto.header.timestamp").alias("header_time"),
        F.size("proto.entity").cast("bigint").alias("entities"),
        (poll_epoch("ingest_time") - F.array_min(report_times)).alias("max_report_age"),
        (poll_epoch("ingest_time") - F.array_max(report_times)).alias("min_report_age"),
    )
    return per_poll.dropDuplicates(["source", "ingest_time"])


def decode_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per status when unset fields of present messages read their declared proto2 defaults."""
    rows = vehicle_columns(spark, data_dir, ["current_status"], fill_defaults=True)
    return rows.groupBy("current_status").agg(F.count(F.lit(1)).alias("reports"))


def status_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts per status and stop split by the UTC hour of the report time."""
    return gold.status_counts_hourly(vehicle_columns(spark, data_dir, ["current_status", "stop_id", "timestamp"]))


def silver_rules() -> dict:
    """Quality rules of flat silver rows; ``valid_id`` (ASCII digits, no leading zero) is the drop rule."""
    return {
        "valid_id": F.col("id").rlike("^(0|[1-9][0-9]*)$"),
        "has_position": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        "known_status": F.col("current_status").isNotNull(),
    }


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver quality rules: rows failing ``valid_id`` dropped; counts also written as an event document."""
    root = new_work_dir(spark, "expectations")
    silver = feed.silver_flat(inputs.silver(inputs.feed_polls(spark, data_dir)))
    write_table(silver, f"{root}/silver_input")
    stored = read_table(spark, f"{root}/silver_input")
    kept, metrics, event = quality.expectation_metrics(stored, "silver", silver_rules(), drop=["valid_id"])
    write_table(kept, f"{root}/silver_clean")
    event.write.mode("overwrite").json(f"{root}/event")
    return metrics


def silver_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SCD type 2 history of silver entities keyed by id and sequenced by poll time."""
    root = new_work_dir(spark, "scd2")
    silver = build_silver(spark, inputs.feed_polls(spark, data_dir), f"{root}/silver")
    write_table(scd.scd2_history(silver, "id", "ingest_time", bucket=scd_bucket()), f"{root}/history")
    return read_table(spark, f"{root}/history").select("id", "start_at", "end_at")


def scd1_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest silver row of each entity id (SCD type 1)."""
    rows = vehicle_columns(spark, data_dir, ["stop_id", "current_status"], with_id=True)
    return scd.scd1_latest(rows, "id", "ingest_time")


def scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity timeline of the watched entity ids from the SCD type 2 history."""
    ids = inputs.entities(inputs.feed_polls(spark, data_dir), fields=["id"]).select(
        "ingest_time", F.col("entity.id").alias("id"))
    # History is per id and reads its input twice: store the watched ids' narrow rows after one decode.
    rows = checkpointed(feed.filter_ids(ids, WATCHED_IDS))
    hist = scd.scd2_history(rows, "id", "ingest_time", bucket=scd_bucket())
    return scd.scd2_intervals(hist, WATCHED_IDS)


def latest_alerts(entities: DataFrame) -> DataFrame:
    """Each alert id from its latest appearance: informed stop ids and first active period."""
    a = F.col("entity.alert")
    rows = entities.where(a.isNotNull()).select(
        F.col("entity.id").alias("alert_id"), "ingest_time",
        F.try_element_at(a["active_period"], F.lit(1))["start"].alias("active_start"),
        F.try_element_at(a["active_period"], F.lit(1))["end"].alias("active_end"),
        F.transform(a["informed_entity"], lambda e: e["stop_id"]).alias("stops"),
    )
    return pick_one(rows, ["alert_id"], ["ingest_time"], latest=True)


def alert_affected_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains that reported at stops named by an alert while it was active."""
    # Small (one row per alert); stored once so the three uses below share one decode.
    latest = checkpointed(latest_alerts(alerts(spark, data_dir)))
    alert_stops = latest.select("alert_id", "active_start", "active_end",
                                F.explode(F.array_distinct("stops")).alias("stop_id")).where(
        F.col("stop_id").isNotNull())
    reports = inputs.vehicle_reports(spark, data_dir).where(
        F.col("stop_id").isNotNull() & F.col("timestamp").isNotNull()).select("stop_id", "timestamp", "id")
    # The day is part of the join key, so a busy stop's reports meet only the alerts of their day.
    first, last = reports.agg(F.min("timestamp"), F.max("timestamp")).first()
    day = lambda seconds: F.floor(seconds / 86400)
    from_day = day(F.greatest("active_start", F.lit(first)))
    to_day = day(F.least("active_end", F.lit(last)))
    alert_days = alert_stops.where(from_day <= to_day).withColumn("day", F.explode(F.sequence(from_day, to_day)))
    hits = alert_days.join(reports.withColumn("day", day(F.col("timestamp"))), ["stop_id", "day"]).where(
        (F.col("timestamp") >= F.col("active_start")) & (F.col("timestamp") < F.col("active_end")))
    per_alert = hits.groupBy("alert_id").agg(F.count(F.lit(1)).alias("reports"),
                                             F.countDistinct("id").alias("trains"))
    informed = alert_stops.groupBy("alert_id").agg(F.countDistinct("stop_id").alias("informed_stops"))
    base = latest.select("alert_id")
    return (
        base.join(informed, "alert_id", "left").join(per_alert, "alert_id", "left")
        .select("alert_id", F.coalesce("informed_stops", F.lit(0)).cast("bigint").alias("informed_stops"),
                F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                F.coalesce("trains", F.lit(0)).cast("bigint").alias("trains"))
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station visit against the last arrival prediction made for it before the train arrived."""
    from transit_lakehouse.plans import report_jobs

    visits = report_jobs.visits(spark, data_dir).select("trip_id", "stop_id", "arrived")
    preds = feed.stop_time_updates(trip_updates(spark, data_dir)).where(
        F.col("arrival_time").isNotNull() & F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
    ).select("trip_id", "stop_id", F.col("ingest_time").alias("predicted_at"),
             poll_epoch("ingest_time").alias("_poll"), F.col("arrival_time").alias("predicted_arrival"))
    matched = asof_join(visits, preds, ["trip_id", "stop_id"], "arrived", "_poll",
                        ["predicted_at", "predicted_arrival"])
    return matched.where(F.col("predicted_at").isNotNull()).select(
        "trip_id", "stop_id", "arrived", "predicted_at", "predicted_arrival",
        (F.col("predicted_arrival") - F.col("arrived")).alias("error_s"))


def visit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station visit with the delay it actually had.

    The delay is the arrival against the schedule implied by the last arrival
    prediction made for that trip and stop at or before the arrival (an as-of
    join); NULL when no such prediction carried a time and a delay.
    """
    from transit_lakehouse.plans import report_jobs

    visits = report_jobs.visits(spark, data_dir).select("trip_id", "stop_id", "arrived")
    preds = feed.stop_time_updates(trip_updates(spark, data_dir)).where(
        F.col("arrival_time").isNotNull() & F.col("arrival_delay").isNotNull() & F.col("trip_id").isNotNull()
        & F.col("stop_id").isNotNull()
    ).select("trip_id", "stop_id", poll_epoch("ingest_time").alias("_poll"), "arrival_time", "arrival_delay")
    matched = asof_join(visits, preds, ["trip_id", "stop_id"], "arrived", "_poll", ["arrival_time", "arrival_delay"])
    return matched.select("trip_id", "stop_id", "arrived", (
        F.col("arrived") - (F.col("arrival_time") - F.col("arrival_delay"))).alias("delay_s"))


def trip_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delay at one station carries to the next station of the same trip, per station pair.

    Consecutive visits of a trip (by arrival) whose delays are both known form a
    pair; per (from_stop_id, to_stop_id): pairs, mean delay at each end, mean
    change, and the correlation of the two delays (NULL when undefined).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("trip_id").orderBy("arrived")
    steps = visit_delays(spark, data_dir).select(
        F.lag("stop_id").over(w).alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"),
        F.lag("delay_s").over(w).cast("double").alias("d_from"), F.col("delay_s").cast("double").alias("d_to"),
    ).where(F.col("d_from").isNotNull() & F.col("d_to").isNotNull())
    x, y = F.col("d_from"), F.col("d_to")
    g = steps.groupBy("from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(x).alias("avg_delay_from_s"), F.avg(y).alias("avg_delay_to_s"),
        F.avg(y - x).alias("avg_change_s"), F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"))
    # Pearson correlation; NULL when either delay does not vary (instead of a division by zero).
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return g.select("from_stop_id", "to_stop_id", "pairs", "avg_delay_from_s", "avg_delay_to_s", "avg_change_s",
                    F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), corr).alias("delay_corr"))
