"""Analytics over the flat vehicle feed: deduplication, dwell, visits, headways and profiles.

Design notes for large inputs:

* "Pick one row per group" is written as an aggregate of ``min``/``max`` over a
  struct whose leading fields are the ordering keys. Aggregates combine map-side,
  so a hot group (the central hub platform, or the group of NULL keys) never has
  to be gathered into one task the way a ``row_number`` window would.
* Windows partition only by keys whose groups are bounded by the physical world
  (one trip lasts hours), or by ``(key, time bucket)`` with a second pass over
  the small per-bucket summaries, as in :func:`headway_per_stop`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from transit_lakehouse.functions.hexgrid import with_hex_cell
from transit_lakehouse.functions.timefmt import hour_start, poll_epoch, utc_hour_of_day

STOPPED_AT = 1


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = False) -> DataFrame:
    """One row per ``keys`` group: the least (or greatest) row by ``order``, then by the other columns.

    NULL keys group together. Implemented as ``min``/``max`` of a struct, which
    aggregates partially before the shuffle and so tolerates skewed keys.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return (
        df.groupBy(*keys).agg(agg.alias("_row"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest])
        .select(*df.columns)
    )


def least_per_key(table: DataFrame, key: str, **columns: str) -> DataFrame:
    """One row per non-NULL ``key`` with the least non-NULL value of each column, so that joins repeat nothing."""
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.min(c).alias(n) for n, c in columns.items()))


def ordered(df: DataFrame, *keys) -> DataFrame:
    """Global sort by ``keys`` (names or Columns, e.g. ``F.col("count").desc()``), then by the other columns.

    The trailing columns break ties, so the order is the same on every run.
    """
    named = {k for k in keys if isinstance(k, str)}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return df.orderBy(*keys, *rest)


def dedup_reports(flat: DataFrame, keys: Sequence[str] = ("timestamp", "trip_id")) -> DataFrame:
    """One row per vehicle report: the earliest poll's row of each ``keys`` group (ties: least id)."""
    return pick_one(flat, list(keys), ["ingest_time", "id"])


def dwell_hotspots(reports: DataFrame, keys: Sequence[str] = ("latitude", "longitude", "trip_id"),
                   min_reports: int = 3) -> DataFrame:
    """Groups of identical position and trip with at least ``min_reports`` rows, in no order.

    ``count`` reads as minutes waited under one report a minute.
    """
    return reports.groupBy(*keys).count().where(F.col("count") >= min_reports)


def hex_dwell_hotspots(reports: DataFrame, resolution: int = 11, min_reports: int = 3) -> DataFrame:
    """Dwell hotspots by hexagonal cell instead of exact coordinates."""
    cells = with_hex_cell(reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
                          resolution=resolution)
    return cells.groupBy("hex_q", "hex_r", "trip_id").count().where(F.col("count") >= min_reports)


def stop_visits(reports: DataFrame, trip: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Station visits: maximal runs of consecutive STOPPED_AT reports of a trip at one stop.

    Input should be deduplicated reports; rows lacking trip, time, stop or status
    are ignored. The columns ``trip`` tell trips apart, ``trip_id`` first; the others may be NULL.
    Output: these, stop_id, arrived, departed, dwell_s, reports.
    """
    w = Window.partitionBy(*trip).orderBy("timestamp")
    r = reports.where(
        F.col("trip_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("stop_id").isNotNull()
        & F.col("current_status").isNotNull()
    ).select(*trip, "timestamp", "stop_id", "current_status")
    stopped = F.col("current_status") == STOPPED_AT
    prev_stopped = F.lag(stopped).over(w)
    prev_stop = F.lag("stop_id").over(w)
    starts = stopped & (F.coalesce(~prev_stopped, F.lit(True)) | (prev_stop != F.col("stop_id")))
    marked = r.withColumn("_start", starts.cast("int")).withColumn("_stopped", stopped)
    runs = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where("_stopped")
    return (
        runs.groupBy(*trip, "_run", "stop_id")
        .agg(F.min("timestamp").alias("arrived"), F.max("timestamp").alias("departed"),
             F.count("*").alias("reports"))
        .select(*trip, "stop_id", "arrived", "departed",
                (F.col("departed") - F.col("arrived")).alias("dwell_s"), "reports")
    )


def consecutive_gaps(df: DataFrame, key: str, order: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per ``key``: n, and sum/min/max of differences between consecutive ``order`` values.

    Rows are split into ``(key, time bucket)`` windows so a hot key is spread over
    many tasks; the gaps that cross bucket borders come from a second window over
    per-bucket first/last values, which is tiny.
    """
    bucketed = df.select(key, order).withColumn("_b", F.floor(F.col(order) / bucket_seconds))
    w = Window.partitionBy(key, "_b").orderBy(order)
    inner = bucketed.withColumn("_gap", F.col(order) - F.lag(order).over(w))
    per_bucket = inner.groupBy(key, "_b").agg(
        F.count("*").alias("n"), F.sum("_gap").alias("s"), F.min("_gap").alias("mn"), F.max("_gap").alias("mx"),
        F.min(order).alias("first"), F.max(order).alias("last"))
    wb = Window.partitionBy(key).orderBy("_b")
    cross = per_bucket.withColumn("_xgap", F.col("first") - F.lag("last").over(wb))
    return cross.groupBy(key).agg(
        F.sum("n").alias("n"),
        (F.coalesce(F.sum("s"), F.lit(0)) + F.coalesce(F.sum("_xgap"), F.lit(0))).alias("gap_sum"),
        F.least(F.min("mn"), F.min("_xgap")).alias("gap_min"),
        F.greatest(F.max("mx"), F.max("_xgap")).alias("gap_max"),
    )


def headway_per_stop(visits: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Time between consecutive arrivals at each stop, whatever the trip."""
    g = consecutive_gaps(visits, "stop_id", "arrived", bucket_seconds)
    return g.select(
        "stop_id", F.col("n").alias("visits"),
        F.when(F.col("n") > 1, F.col("gap_sum") / (F.col("n") - 1)).alias("avg_headway_s"),
        F.col("gap_min").alias("min_headway_s"), F.col("gap_max").alias("max_headway_s"),
    )


def segment_run_times(visits: DataFrame) -> DataFrame:
    """Running time between consecutive stations of each trip, summarised per station pair."""
    w = Window.partitionBy("trip_id").orderBy("arrived")
    runs = visits.select(
        F.lag("stop_id").over(w).alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"),
        (F.col("arrived") - F.lag("departed").over(w)).alias("run_s"),
    ).where(F.col("run_s").isNotNull())
    return runs.groupBy("from_stop_id", "to_stop_id").agg(
        F.count("*").alias("runs"), F.avg("run_s").alias("avg_run_s"),
        F.min("run_s").alias("min_run_s"), F.max("run_s").alias("max_run_s"))


def dwell_anomalies(visits: DataFrame, min_visits: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Visits whose dwell exceeds the stop's mean by more than ``sigmas`` population deviations."""
    stats = visits.groupBy("stop_id").agg(
        F.count("*").alias("_n"), F.avg("dwell_s").alias("stop_mean_s"),
        F.stddev_pop("dwell_s").alias("stop_std_s"),
    ).where(F.col("_n") >= min_visits)
    return (
        visits.join(stats, "stop_id")
        .where(F.col("dwell_s") > F.col("stop_mean_s") + F.lit(sigmas) * F.col("stop_std_s"))
        .select("trip_id", "stop_id", "arrived", "dwell_s", "stop_mean_s", "stop_std_s")
    )


def stop_dwell_percentiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile dwell per stop from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so the hub stop costs no more than any other. Rank error is at most
    ``visits / accuracy``.
    """
    return visits.groupBy("stop_id").agg(
        F.count("*").alias("visits"),
        F.percentile_approx("dwell_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("dwell_s", 0.9, accuracy).alias("p90_s"),
    )


def stop_dwell_by_hour(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visits, mean, median and 90th percentile dwell per stop and UTC hour of day of arrival.

    Timetables pad dwell per stop and time of day; the quantiles come from a
    mergeable sketch per group, so a busy hub hour costs no more than any other.
    """
    return visits.groupBy("stop_id", utc_hour_of_day("arrived").alias("hour_of_day")).agg(
        F.count("*").alias("visits"),
        F.avg("dwell_s").alias("avg_dwell_s"),
        F.percentile_approx("dwell_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("dwell_s", 0.9, accuracy).alias("p90_s"),
    )


def busiest_stops(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stops served by the most distinct trips; rank by trips desc, then stop_id."""
    trips = visits.select("stop_id", "trip_id").distinct().groupBy("stop_id").agg(F.count("*").alias("trips"))
    top = trips.orderBy(F.col("trips").desc(), F.col("stop_id").asc()).limit(k)
    w = Window.orderBy(F.col("trips").desc(), F.col("stop_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stop_id", "trips")


def distinct_trains_per_stop_hour(flat: DataFrame) -> DataFrame:
    """Reports and distinct trains per stop and UTC hour.

    The distinct count is exact: ``(stop, hour, id)`` triples are combined
    map-side first, so the shuffle carries at most one row per train, stop and hour.
    """
    base = flat.where(F.col("stop_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "stop_id", hour_start("timestamp").alias("hour_start"), "id")
    per_train = base.groupBy("stop_id", "hour_start", "id").agg(F.count("*").alias("_n"))
    return per_train.groupBy("stop_id", "hour_start").agg(
        F.sum("_n").alias("reports"), F.count("id").alias("trains"))


def stop_occupancy_profile(reports: DataFrame) -> DataFrame:
    """Reports, mean occupancy and share of crowded reports (status 4+) per stop and UTC hour of day."""
    base = reports.where(
        F.col("stop_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("occupancy_status").isNotNull())
    return base.groupBy("stop_id", utc_hour_of_day("timestamp").alias("hour_of_day")).agg(
        F.count("*").alias("reports"),
        F.avg("occupancy_status").alias("avg_occupancy"),
        F.avg((F.col("occupancy_status") >= 4).cast("double")).alias("crowded_share"),
    )


def trip_summary(reports: DataFrame) -> DataFrame:
    """Per trip: distinct vehicles, least route, first and last report time, reports, stations stopped at.

    Reports are first counted per trip, vehicle, route and station, which takes no sort, so the distinct
    counts and the least route are found among a few rows per trip.
    """
    stopped_at = F.when(F.col("current_status") == STOPPED_AT, F.col("stop_id")).alias("stopped_at")
    parts = reports.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "id", "route_id", stopped_at).agg(
        F.min("timestamp").alias("first_report"), F.max("timestamp").alias("last_report"), F.count("*").alias("reports"))
    return parts.groupBy("trip_id").agg(
        F.countDistinct("id").alias("vehicles"),
        F.min("route_id").alias("route_id"),
        F.min("first_report").alias("first_report"),
        F.max("last_report").alias("last_report"),
        F.sum("reports").alias("reports"),
        F.countDistinct("stopped_at").alias("stops_stopped"),
    )


def latest_per_id(flat: DataFrame, columns: Sequence[str], cut: str | None = None) -> DataFrame:
    """Per id, its row from the latest poll (not after ``cut`` when given)."""
    df = flat if cut is None else flat.where(F.col("ingest_time") <= F.lit(cut))
    return pick_one(df.select("id", "ingest_time", *columns), ["id"], ["ingest_time"], latest=True)


def stale_reports(flat: DataFrame, min_polls: int = 30) -> DataFrame:
    """Reports served unchanged in at least ``min_polls`` distinct polls (lost communication)."""
    return (
        flat.where(F.col("timestamp").isNotNull())
        .groupBy("id", "timestamp")
        .agg(F.countDistinct("ingest_time").alias("polls"), F.min("ingest_time").alias("first_seen"),
             F.max("ingest_time").alias("last_seen"))
        .where(F.col("polls") >= min_polls)
    )


def gps_fault_reason(max_future_s: int = 60):
    """The first validation failure of a flat report, or ``'ok'``."""
    lat, lon, ts = F.col("latitude"), F.col("longitude"), F.col("timestamp")
    return (
        F.when(lat.isNull() | lon.isNull(), "no_position")
        .when((lat == 0) & (lon == 0), "null_island")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .when(ts.isNull(), "no_report_time")
        .when(ts > poll_epoch("ingest_time") + max_future_s, "future_report")
        .otherwise("ok")
    )


def stop_activity_hourly(flat: DataFrame) -> DataFrame:
    """Reports per UTC hour, stop and status; NULL stop or status are values of their own."""
    return (
        flat.where(F.col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour_start"), "stop_id", "current_status")
        .agg(F.count("*").alias("reports"))
    )


def trip_paths(reports: DataFrame) -> DataFrame:
    """The line each trip took through the positions of its reports, with its length.

    ``reports`` has one row per trip and report time. A position equal to the one before adds no
    point, and trips with fewer than two points have no line. Windows hold one trip each, and the
    points of a trip are put in order after they are grouped, so that groups need no second shuffle.
    """
    from transit_lakehouse.operators.stations import haversine_m

    trip = Window.partitionBy("trip_id").orderBy("timestamp")
    lat, lon = F.col("latitude"), F.col("longitude")
    steps = reports.where(F.col("trip_id").isNotNull()).select(
        "trip_id", "timestamp", "latitude", "longitude",
        F.lag("latitude").over(trip).alias("_lat"), F.lag("longitude").over(trip).alias("_lon"))
    moved = F.col("_lat").isNull() | (lat != F.col("_lat")) | (lon != F.col("_lon"))
    text = F.concat(lon.cast("string"), F.lit(" "), lat.cast("string"))
    lines = steps.groupBy("trip_id").agg(
        F.count_if(moved).alias("points"), F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
        F.sum(F.when(F.col("_lat").isNotNull(), haversine_m(F.col("_lat"), F.col("_lon"), lat, lon))).alias("length_m"),
        F.sort_array(F.collect_list(F.when(moved, F.struct("timestamp", text.alias("text"))))).alias("_line"))
    return lines.where("points > 1").select(
        "trip_id", "points", "started", "ended", "length_m",
        F.concat(F.lit("LINESTRING("), F.array_join("_line.text", ", "), F.lit(")")).alias("path_wkt"))


def reconcile_reports(flat: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per UTC hour, which reports two feeds share and where they disagree.

    Both sides have ``id, timestamp, stop_id, latitude, longitude``. A report is an ``(id,
    timestamp)`` with the set of stops and positions that each side gave for it; sides differ if
    both gave some and none is in both sets. Repeats combine before the shuffle.
    """
    def side(df: DataFrame, in_flat: bool) -> DataFrame:
        position = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                          F.struct(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")))
        return df.where(F.col("timestamp").isNotNull()).select(
            "id", F.col("timestamp").cast("bigint").alias("timestamp"), "stop_id", position.alias("position"),
            F.lit(in_flat).alias("in_flat"))

    flat_rows, ours = F.col("in_flat"), ("stop_id", "position")
    reports = side(flat, True).unionByName(side(decoded, False)).groupBy("id", "timestamp").agg(
        F.max(flat_rows).alias("flat"), F.max(~flat_rows).alias("decoded"),
        *(F.collect_set(F.when(flat_rows, F.col(c))).alias(f"flat_{c}") for c in ours),
        *(F.collect_set(F.when(~flat_rows, F.col(c))).alias(f"decoded_{c}") for c in ours))

    def differs(c: str):
        a, b = F.col(f"flat_{c}"), F.col(f"decoded_{c}")
        return F.count_if((F.size(a) > 0) & (F.size(b) > 0) & ~F.arrays_overlap(a, b))

    return reports.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        F.count_if(~F.col("decoded")).alias("flat_only"), F.count_if(~F.col("flat")).alias("silver_only"),
        F.count_if(F.col("flat") & F.col("decoded")).alias("in_both"),
        differs("stop_id").alias("stop_differs"), differs("position").alias("position_differs"))
