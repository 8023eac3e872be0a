"""Streaming sinks on built micro-batches: late rows, replays and merged updates."""

from __future__ import annotations

import datetime as dt

from transit_lakehouse.streaming import jobs
from transit_lakehouse.streaming.jobs import (HourlyActivitySink, Scd2Sink, hourly_activity, scd_history,
                                              stop_activity_hourly_stream)


def test_scd2_sink_places_late_rows_and_ignores_replays(spark, tmp_path):
    root = str(tmp_path / "scd")
    sink = Scd2Sink(root)
    schema = "id string, ingest_time string, v int"
    b0 = spark.createDataFrame([("1", "2024-03-04T10:00:00", 1), ("2", "2024-03-04T10:00:00", 1)], schema)
    b1 = spark.createDataFrame([("1", "2024-03-05T09:00:00", 2), ("1", "2024-03-05T09:00:00", 2)], schema)
    # Late rows: one falls inside a closed interval of id 1, one opens id 2's first version.
    b2 = spark.createDataFrame([("1", "2024-03-04T23:00:00", 3), ("2", "2024-03-03T08:00:00", 4)], schema)
    for batch_id, batch in enumerate([b0, b1, b2]):
        sink(batch, batch_id)
    sink(b2, 2)
    got = sorted((r.id, r.start_at, r.end_at) for r in scd_history(spark, root).collect())
    assert got == [
        ("1", "2024-03-04T10:00:00", "2024-03-04T23:00:00"),
        ("1", "2024-03-04T23:00:00", "2024-03-05T09:00:00"),
        ("1", "2024-03-05T09:00:00", None),
        ("2", "2024-03-03T08:00:00", "2024-03-04T10:00:00"),
        ("2", "2024-03-04T10:00:00", None),
    ]


def test_hourly_sink_replaces_updated_groups(spark, tmp_path):
    path = str(tmp_path / "hourly")
    sink = HourlyActivitySink(path)
    schema = "hour_start timestamp, stop_id string, current_status long, reports long"
    h = dt.datetime(2024, 3, 4, 10)
    sink(spark.createDataFrame([(h, "S1", 1, 2), (h, None, None, 1)], schema), 0)
    # Update mode: the batch carries new totals for the groups it changed, including a late older hour.
    sink(spark.createDataFrame([(h, "S1", 1, 5), (h - dt.timedelta(days=1), "S1", 1, 1), (h, None, None, 4)], schema), 1)
    got = sorted((r.hour_start, r.stop_id or "", r.current_status or -1, r.reports)
                 for r in spark.read.parquet(path).collect())
    assert got == [(h - dt.timedelta(days=1), "S1", 1, 1), (h, "", -1, 4), (h, "S1", 1, 5)]


def test_scd2_sink_leaves_days_of_absent_keys_alone(spark, tmp_path):
    root = tmp_path / "scd"
    sink = Scd2Sink(str(root), buckets=1)
    schema = "id string, ingest_time string, v int"
    sink(spark.createDataFrame([("retired", "2020-01-01T00:00:00", 1), ("1", "2024-03-04T10:00:00", 1)], schema), 0)
    old = root / "history" / "_bucket=0" / "_period=2020-01-01"
    before = sorted(p.name for p in old.iterdir())
    sink(spark.createDataFrame([("1", "2024-03-05T09:00:00", 2)], schema), 1)
    assert sorted(p.name for p in old.iterdir()) == before
    got = sorted((r.id, r.start_at, r.end_at) for r in scd_history(spark, str(root)).collect())
    assert got == [("1", "2024-03-04T10:00:00", "2024-03-05T09:00:00"), ("1", "2024-03-05T09:00:00", None),
                   ("retired", "2020-01-01T00:00:00", None)]


def test_scd2_sink_rewrites_only_the_days_that_a_late_row_changes(spark, tmp_path):
    root = tmp_path / "scd"
    sink = Scd2Sink(str(root), buckets=1)
    schema = "id string, ingest_time string, v int"
    days = [f"2024-03-{d:02d}" for d in range(1, 9)]
    sink(spark.createDataFrame([(i, f"{d}T10:00:00", 1) for i in "ab" for d in days if (i, d) != ("a", days[3])], schema), 0)

    def files():
        return {p.name.split("=")[1]: {f.name for f in p.iterdir()} for p in (root / "history" / "_bucket=0").iterdir()}

    def history():
        return sorted(((r.id, r.start_at, r.end_at) for r in scd_history(spark, str(root)).collect()), key=str)

    before = files()
    late = spark.createDataFrame([("a", f"{days[3]}T12:00:00", 2)], schema)
    sink(late, 1)
    after = files()
    assert {d for d in days if before[d] != after[d]} == {days[2], days[3]}
    sink(spark.createDataFrame([("a", f"{days[3]}T13:00:00", 2)], schema), 2)
    assert {d for d in days if files()[d] != after[d]} == {days[3]}
    starts = {"a": sorted([f"{d}T10:00:00" for d in days if d != days[3]] + [f"{days[3]}T12:00:00", f"{days[3]}T13:00:00"]),
              "b": [f"{d}T10:00:00" for d in days]}
    want = sorted(((i, s, e) for i, ss in starts.items() for s, e in zip(ss, [*ss[1:], None])), key=str)
    assert history() == want
    sink(late, 1)
    assert history() == want


def test_hourly_stream_reads_files_and_folders_of_files(spark, tmp_path):
    schema = "timestamp long, stop_id string, current_status long"
    reports = spark.createDataFrame([(1709546400, "S1", 1), (1709546401, "S1", 1), (1709550000, None, 2)], schema)
    reports.repartition(3).write.parquet(str(tmp_path / "in" / "reports.parquet"))
    reports.limit(1).coalesce(1).write.parquet(str(tmp_path / "written"))
    (tmp_path / "single").mkdir()
    next((tmp_path / "written").glob("part-*")).rename(tmp_path / "single" / "reports.parquet")
    for source, counts in (("in", [1, 2]), ("single", [1])):
        out = str(tmp_path / f"{source}_hourly")
        for _ in range(2):
            stop_activity_hourly_stream(spark, str(tmp_path / source), "reports.parquet", out, f"{out}_checkpoint")
        assert sorted(r.reports for r in hourly_activity(spark, out).collect()) == counts


def test_camera_stream_looks_up_many_files_in_few_tasks(spark, tmp_path, monkeypatch):
    landing, files = tmp_path / "landing", 40
    landing.mkdir()
    for i in range(files):
        (landing / f"{i}.png").write_bytes(b"made up for this test")
    before, tasks, run = spark.conf.get(jobs.LISTING_TASKS), [], jobs.run_available

    def watched(*args):
        tasks.append(int(spark.conf.get(jobs.LISTING_TASKS)))
        run(*args)

    monkeypatch.setattr(jobs, "run_available", watched)
    jobs.camera_files_stream(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert jobs.camera_files(spark, str(tmp_path / "table")).count() == files
    assert tasks == [4 * spark.sparkContext.defaultParallelism] and tasks[0] < files
    assert spark.conf.get(jobs.LISTING_TASKS) == before
