"""The command-line runner lists the jobs and runs one into Parquet."""

from __future__ import annotations

import pytest

from transit_lakehouse.__main__ import jobs, main


def test_jobs_cover_the_plan_modules():
    names = jobs()
    assert {"status_counts", "dwell_hotspots", "flow_metrics", "arrival_delay_forecast"} <= set(names)


def test_main_writes_the_result(spark, sf001, tmp_path, capsys):
    main(["--list"])
    assert "status_counts:" in capsys.readouterr().out
    out = str(tmp_path / "gold")
    main(["status_counts", sf001, out])
    got = spark.read.parquet(out)
    assert got.columns == ["current_status", "stop_id", "total"] and got.count() > 0


def test_streaming_job_goes_on_from_its_tables(spark, sf001, tmp_path):
    landing, kept = str(tmp_path / "landing"), str(tmp_path / "kept")
    polls = spark.read.parquet(f"{sf001}/feed_polls.parquet")
    totals = []
    for run in ("1", "2"):
        polls.write.mode("append").parquet(landing)
        main(["incremental_medallion", landing, str(tmp_path / run), "--tables", kept])
        totals.append(spark.read.parquet(str(tmp_path / run)).agg({"total": "sum"}).first()[0])
    assert totals[0] > 0 and totals[1] == 2 * totals[0]
    with pytest.raises(SystemExit):
        main(["incremental_medallion", landing, str(tmp_path / "3")])
