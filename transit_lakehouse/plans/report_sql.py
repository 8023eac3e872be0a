"""Reference SQL (DuckDB dialect) stating what the flat-feed and event-log jobs return.

Each constant is the answer of the job of the same name, written the plain way
(window functions, full sorts) over views named after the input tables. Tests
run it in DuckDB and compare with the Spark job.
"""

DEDUPED_REPORTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", trip_id ORDER BY ingest_time, id) AS rn
  FROM vehicle_reports) WHERE rn = 1
"""

REPORT_DEDUP_SQL = f"""
SELECT ingest_time, id, trip_id, route_id, stop_id, latitude, longitude, current_status, "timestamp"
FROM ({DEDUPED_REPORTS})
"""

DWELL_HOTSPOTS_SQL = f"""
SELECT latitude, longitude, trip_id, count(*) AS "count"
FROM ({DEDUPED_REPORTS}) GROUP BY latitude, longitude, trip_id HAVING count(*) > 2
ORDER BY "count" DESC
"""

MAP_WAIT_LAYER_SQL = f"""
SELECT latitude, longitude, trip_id, "count" AS mins_wait FROM ({DWELL_HOTSPOTS_SQL})
"""

STOP_VISIT_DWELL_SQL = f"""
WITH d AS (
  SELECT trip_id, "timestamp", stop_id, current_status FROM ({DEDUPED_REPORTS})
  WHERE trip_id IS NOT NULL AND "timestamp" IS NOT NULL AND stop_id IS NOT NULL AND current_status IS NOT NULL
), m AS (
  SELECT *, CASE WHEN current_status = 1
                  AND (lag(current_status) OVER w IS DISTINCT FROM 1 OR lag(stop_id) OVER w <> stop_id)
             THEN 1 ELSE 0 END AS st
  FROM d WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY trip_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run FROM m
)
SELECT trip_id, stop_id, min("timestamp") AS arrived, max("timestamp") AS departed,
       max("timestamp") - min("timestamp") AS dwell_s, count(*) AS reports
FROM r WHERE current_status = 1 GROUP BY trip_id, run, stop_id
"""

HEADWAY_PER_STOP_SQL = f"""
WITH g AS (SELECT stop_id, arrived - lag(arrived) OVER (PARTITION BY stop_id ORDER BY arrived) AS h
           FROM ({STOP_VISIT_DWELL_SQL}))
SELECT stop_id, count(*) AS visits, avg(h) AS avg_headway_s, min(h) AS min_headway_s, max(h) AS max_headway_s
FROM g GROUP BY stop_id
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH s AS (SELECT lag(stop_id) OVER w AS from_stop_id, stop_id AS to_stop_id,
                  arrived - lag(departed) OVER w AS run_s
           FROM ({STOP_VISIT_DWELL_SQL}) WINDOW w AS (PARTITION BY trip_id ORDER BY arrived))
SELECT from_stop_id, to_stop_id, count(*) AS runs, avg(run_s) AS avg_run_s, min(run_s) AS min_run_s,
       max(run_s) AS max_run_s
FROM s WHERE run_s IS NOT NULL GROUP BY from_stop_id, to_stop_id
"""

DWELL_ANOMALIES_SQL = f"""
WITH v AS ({STOP_VISIT_DWELL_SQL}),
s AS (SELECT stop_id, avg(dwell_s) AS stop_mean_s, stddev_pop(dwell_s) AS stop_std_s
      FROM v GROUP BY stop_id HAVING count(*) >= 10)
SELECT trip_id, stop_id, arrived, dwell_s, stop_mean_s, stop_std_s
FROM v JOIN s USING (stop_id) WHERE dwell_s > stop_mean_s + 3 * stop_std_s
"""

BUSIEST_STOPS_TOPK_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, stop_id) AS INTEGER) AS rank, stop_id, trips
  FROM (SELECT stop_id, count(DISTINCT trip_id) AS trips FROM ({STOP_VISIT_DWELL_SQL}) GROUP BY stop_id))
WHERE rank <= 10
"""

TRIP_SUMMARY_SQL = f"""
SELECT trip_id, count(DISTINCT id) AS vehicles, min(route_id) AS route_id, min("timestamp") AS first_report,
       max("timestamp") AS last_report, count(*) AS reports,
       count(DISTINCT CASE WHEN current_status = 1 THEN stop_id END) AS stops_stopped
FROM ({DEDUPED_REPORTS}) WHERE trip_id IS NOT NULL GROUP BY trip_id
"""

VEHICLE_LATEST_POSITION_SQL = """
SELECT id, ingest_time, trip_id, stop_id, latitude, longitude, current_status, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC) AS rn FROM vehicle_reports)
WHERE rn = 1
"""

STALE_VEHICLE_REPORTS_SQL = """
SELECT id, "timestamp", count(DISTINCT ingest_time) AS polls, min(ingest_time) AS first_seen,
       max(ingest_time) AS last_seen
FROM vehicle_reports WHERE "timestamp" IS NOT NULL GROUP BY id, "timestamp"
HAVING count(DISTINCT ingest_time) >= 30
"""

GPS_FAULT_QUARANTINE_SQL = """
SELECT reason, count(*) AS "rows" FROM (
  SELECT CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
    WHEN latitude = 0 AND longitude = 0 THEN 'null_island'
    WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
    WHEN "timestamp" IS NULL THEN 'no_report_time'
    WHEN "timestamp" > epoch(strptime(ingest_time, '%Y-%m-%dT%H:%M:%S')) + 60 THEN 'future_report'
    ELSE 'ok' END AS reason
  FROM vehicle_reports) GROUP BY reason
"""

STOP_OCCUPANCY_PROFILE_SQL = f"""
SELECT stop_id, CAST(floor((("timestamp" % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour_of_day,
       count(*) AS reports, avg(occupancy_status) AS avg_occupancy,
       avg(CASE WHEN occupancy_status >= 4 THEN 1.0 ELSE 0.0 END) AS crowded_share
FROM ({DEDUPED_REPORTS})
WHERE stop_id IS NOT NULL AND "timestamp" IS NOT NULL AND occupancy_status IS NOT NULL
GROUP BY ALL
"""

DISTINCT_TRAINS_PER_STOP_HOUR_SQL = """
SELECT stop_id, make_timestamp(("timestamp" - "timestamp" % 3600) * 1000000) AS hour_start,
       count(*) AS reports, count(DISTINCT id) AS trains
FROM vehicle_reports WHERE stop_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

_STATE_AT = """
SELECT id, trip_id, stop_id, current_status FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC) AS rn
  FROM vehicle_reports {where}) WHERE rn = 1
"""

CHANGE_FEED_SQL = f"""
WITH b AS ({_STATE_AT.format(where="WHERE ingest_time <= '2024-03-04T00:15:00'")}),
a AS ({_STATE_AT.format(where="")}),
c AS (SELECT b.id, b.trip_id AS b_trip, b.stop_id AS b_stop, b.current_status AS b_status,
             a.trip_id AS a_trip, a.stop_id AS a_stop, a.current_status AS a_status
      FROM b JOIN a ON a.id = b.id
      WHERE b.trip_id IS DISTINCT FROM a.trip_id OR b.stop_id IS DISTINCT FROM a.stop_id
         OR b.current_status IS DISTINCT FROM a.current_status)
SELECT id, 'insert' AS change_type, trip_id, stop_id, current_status FROM a WHERE id NOT IN (SELECT id FROM b)
UNION ALL
SELECT id, 'delete', trip_id, stop_id, current_status FROM b WHERE id NOT IN (SELECT id FROM a)
UNION ALL
SELECT id, 'update_preimage', b_trip, b_stop, b_status FROM c
UNION ALL
SELECT id, 'update_postimage', a_trip, a_stop, a_status FROM c
"""

_HEX_AXIAL = """
SELECT latitude, longitude, q, r, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr,
       floor(-q - r + 0.5) AS rs
FROM (SELECT latitude, longitude,
             (x / sqrt(3) - y / 3) / a AS q, 2 * y / (3 * a) AS r
      FROM (SELECT latitude, longitude,
                   6371007.18 * radians(longitude) * cos(radians(-33.85)) AS x,
                   6371007.18 * sin(radians(latitude)) / cos(radians(-33.85)) AS y,
                   sqrt(2 * (4 * pi() * 6371007.18 * 6371007.18 / (2 + 120 * pow(7, 11))) / (3 * sqrt(3))) AS a
            FROM {source}))
"""

_HEX_ROUNDED = f"""
SELECT latitude, longitude,
       CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END
            AS BIGINT) AS hex_q,
       CAST(CASE WHEN NOT (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s))
                      AND abs(rr - r) > abs(rs - s) THEN -rq - rs ELSE rr END AS BIGINT) AS hex_r
FROM ({_HEX_AXIAL})
"""

HEX_CELLS_SQL = _HEX_ROUNDED.format(
    source="(SELECT DISTINCT latitude, longitude FROM vehicle_reports "
           "WHERE latitude IS NOT NULL AND longitude IS NOT NULL)")

HEX_DWELL_HOTSPOTS_SQL = f"""
WITH d AS (SELECT latitude, longitude, trip_id FROM ({DEDUPED_REPORTS})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS ({_HEX_ROUNDED.format(source="(SELECT DISTINCT latitude, longitude FROM d)")})
SELECT hex_q, hex_r, trip_id, count(*) AS "count"
FROM d JOIN c USING (latitude, longitude) GROUP BY hex_q, hex_r, trip_id HAVING count(*) > 2
"""

# ------------------------------------------------------------------ event log

_WITH_METRICS = "json_extract_string(details, '$.flow_progress.metrics') IS NOT NULL"

FLOW_METRICS_SQL = f"""
SELECT id, "timestamp", origin.flow_name AS flow_name,
       CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows,
       CAST(json_extract_string(details, '$.flow_progress.data_quality.dropped_records') AS BIGINT)
         AS dropped_records
FROM event_log WHERE {_WITH_METRICS}
"""

EVENT_LOG_QUALITY_REPORT_SQL = f"""
SELECT id, "timestamp", e.dataset, e.name, e.failed_records, e.passed_records FROM (
  SELECT id, "timestamp", unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
    '[{{"name": "VARCHAR", "dataset": "VARCHAR", "passed_records": "BIGINT", "failed_records": "BIGINT"}}]'))
    AS e
  FROM event_log WHERE {_WITH_METRICS})
ORDER BY "timestamp" DESC
"""

FLOW_RUN_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM event_log WHERE event_type = 'flow_progress'),
x AS (SELECT origin.update_id AS update_id, origin.flow_name AS flow_name, "timestamp", id,
             json_extract_string(details, '$.flow_progress.status') AS status,
             CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS n,
             row_number() OVER (PARTITION BY origin.update_id, origin.flow_name
                                ORDER BY "timestamp" DESC, id DESC) AS rn
      FROM ev)
SELECT update_id, flow_name, max(CASE WHEN rn = 1 THEN status END) AS final_status, count(*) AS events,
       sum(n) AS output_rows
FROM x GROUP BY update_id, flow_name
"""

EXPECTATION_TREND_SQL = """
WITH ev AS (SELECT DISTINCT * FROM event_log
            WHERE json_extract_string(details, '$.flow_progress.metrics') IS NOT NULL),
r AS (SELECT "timestamp", unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
        '[{"name": "VARCHAR", "dataset": "VARCHAR", "passed_records": "BIGINT", "failed_records": "BIGINT"}]'))
        AS e FROM ev)
SELECT e.dataset AS dataset, e.name AS name, date_trunc('hour', "timestamp") AS hour_start, count(*) AS events,
       sum(e.passed_records) AS passed_records, sum(e.failed_records) AS failed_records,
       CASE WHEN sum(e.passed_records) + sum(e.failed_records) <> 0
            THEN sum(e.failed_records) / (sum(e.passed_records) + sum(e.failed_records)) END AS fail_rate
FROM r GROUP BY ALL
"""
