"""Jobs over the flat vehicle feed of the older poller (``vehicle_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.functions.hexgrid import with_hex_cell, with_hex_centroid
from transit_lakehouse.operators import reports as rp
from transit_lakehouse.operators.versions import change_feed as diff_states
from transit_lakehouse.plans import inputs
from transit_lakehouse.session import new_work_dir
from transit_lakehouse.sources.tables import read_table, table_detail as describe_files, write_table

REPORT_COLUMNS = ["ingest_time", "id", "trip_id", "route_id", "stop_id", "latitude", "longitude",
                  "current_status", "timestamp"]
STATE_COLUMNS = ["trip_id", "stop_id", "current_status"]


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flat report columns, repeats served by later polls removed."""
    return rp.dedup_reports(inputs.vehicle_reports(spark, data_dir))


def report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle reports with repeats served by later polls removed (earliest poll kept)."""
    return rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(*REPORT_COLUMNS))


def _waits(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(
        "ingest_time", "id", "timestamp", "trip_id", "latitude", "longitude"))
    return rp.dwell_hotspots(reports)


def dwell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions a trip reported more than twice, largest first."""
    return rp.ordered(_waits(spark, data_dir), F.col("count").desc())


def map_wait_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of where trains waited, with the wait in minutes (one report a minute)."""
    return _waits(spark, data_dir).select("latitude", "longitude", "trip_id", F.col("count").alias("mins_wait"))


def hex_cells(spark: SparkSession, data_dir: str, resolution: int = 11) -> DataFrame:
    """Hexagonal cell of every distinct reported position."""
    pts = inputs.vehicle_reports(spark, data_dir).select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    return with_hex_cell(pts, resolution=resolution).select("latitude", "longitude", "hex_q", "hex_r",
                                                             "resolution", "hex_id")


def hex_centroids(spark: SparkSession, data_dir: str, resolution: int = 11) -> DataFrame:
    """Centre point of every cell holding a position, as coordinates and WKT."""
    cells = hex_cells(spark, data_dir, resolution).select("hex_q", "hex_r").distinct()
    return with_hex_centroid(cells, resolution=resolution).select("hex_q", "hex_r", "center_lon", "center_lat",
                                                                   "center_wkt")


def hex_dwell_hotspots(spark: SparkSession, data_dir: str, resolution: int = 11) -> DataFrame:
    """Where trains stand still, by hexagonal cell and trip instead of exact coordinates."""
    reports = rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(
        "ingest_time", "id", "timestamp", "trip_id", "latitude", "longitude"))
    return rp.hex_dwell_hotspots(reports, resolution)


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station visits of deduplicated reports."""
    reports = rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(
        "ingest_time", "id", "timestamp", "trip_id", "stop_id", "current_status"))
    return rp.stop_visits(reports)


def trip_path_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer of the path each trip took, as a line with its length, from valid positions only."""
    valid = inputs.vehicle_reports(spark, data_dir).where((rp.gps_fault_reason() == "ok") & F.col("trip_id").isNotNull())
    return rp.trip_paths(rp.dedup_reports(valid.select("ingest_time", "id", "timestamp", "trip_id", "latitude", "longitude")))


def stop_visit_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station visits per trip with arrival, departure, dwell time and report count."""
    return visits(spark, data_dir)


def headway_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive train arrivals at each stop."""
    return rp.headway_per_stop(visits(spark, data_dir))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time between consecutive stations of each trip, per station pair."""
    return rp.segment_run_times(visits(spark, data_dir))


def dwell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose dwell is more than three deviations above the stop's mean."""
    return rp.dwell_anomalies(visits(spark, data_dir))


def stop_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile dwell per stop from a mergeable quantile sketch."""
    return rp.stop_dwell_percentiles(visits(spark, data_dir))


def stop_dwell_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell per stop and UTC hour of day: visits, mean, median and 90th percentile."""
    return rp.stop_dwell_by_hour(visits(spark, data_dir))


def busiest_stops_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The stops served by the most distinct trips, ranked."""
    return rp.busiest_stops(visits(spark, data_dir), k)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: vehicles, route, first and last report, reports and stations stopped at."""
    return rp.trip_summary(rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(
        "ingest_time", "id", "timestamp", "trip_id", "route_id", "stop_id", "current_status")))


def vehicle_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train's row from the latest poll that carried it."""
    cols = ["trip_id", "stop_id", "latitude", "longitude", "current_status", "timestamp"]
    return rp.latest_per_id(inputs.vehicle_reports(spark, data_dir), cols).select("id", "ingest_time", *cols)


def stale_vehicle_reports(spark: SparkSession, data_dir: str, min_polls: int = 30) -> DataFrame:
    """Reports served unchanged in many polls, a sign of lost communication."""
    return rp.stale_reports(inputs.vehicle_reports(spark, data_dir), min_polls)


def gps_fault_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reports; rows with a reason other than 'ok' are quarantined; rows per reason."""
    root = new_work_dir(spark, "gps_validation")
    tagged = inputs.vehicle_reports(spark, data_dir).withColumn("reason", rp.gps_fault_reason())
    # One pass writes every row under its reason; reason=ok is the validated table, the rest the quarantine.
    write_table(tagged, f"{root}/validated", partition_by=["reason"])
    stored = read_table(spark, f"{root}/validated")
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def stop_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, mean occupancy and crowded share per stop and UTC hour of day."""
    return rp.stop_occupancy_profile(rp.dedup_reports(inputs.vehicle_reports(spark, data_dir).select(
        "ingest_time", "id", "timestamp", "trip_id", "stop_id", "occupancy_status")))


def distinct_trains_per_stop_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct trains per stop and UTC hour."""
    return rp.distinct_trains_per_stop_hour(inputs.vehicle_reports(spark, data_dir))


def change_feed(spark: SparkSession, data_dir: str, cut: str = "2024-03-04T00:15:00") -> DataFrame:
    """Changes of the current-train-position table between the state at ``cut`` and the final state."""
    vr = inputs.vehicle_reports(spark, data_dir)
    before = rp.latest_per_id(vr, STATE_COLUMNS, cut=cut).drop("ingest_time")
    after = rp.latest_per_id(vr, STATE_COLUMNS).drop("ingest_time")
    return diff_states(before, after, ["id"]).select("id", "change_type", *STATE_COLUMNS)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store vehicle reports as a table and describe its data files."""
    path = new_work_dir(spark, "table_detail") + "/vehicle_reports"
    write_table(inputs.vehicle_reports(spark, data_dir), path)
    return describe_files(spark, path)


def stop_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly stop activity stream."""
    return rp.stop_activity_hourly(inputs.vehicle_reports(spark, data_dir))
