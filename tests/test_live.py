"""Named tables that streams keep current while others read them."""

from __future__ import annotations

import collections
import os
import threading
import time

from tests import brute
from tests.conftest import data_root
from transit_lakehouse.operators.feed import filter_ids
from transit_lakehouse.plans import inputs
from transit_lakehouse.streaming import live


def test_tables_can_be_read_by_name_while_streams_run(spark, tmp_path):
    folder, root, landing = os.path.join(data_root(), "odd"), str(tmp_path / "tables"), str(tmp_path / "landing")
    polls = inputs.feed_polls(spark, folder).select("data", "source", "timestamp")
    early, late = polls.where("timestamp < '2024-03-04T01'"), polls.where("timestamp >= '2024-03-04T01'")
    late.write.mode("append").parquet(landing)
    live.live_lakehouse(spark, landing, root, "live_test")
    stored = spark.table("live_test.bronze_train_data").count()
    assert stored == late.count() > 0

    failed = []

    def keep_running():
        try:
            live.live_lakehouse(spark, landing, root, "live_test", keep_running=True, every="1 second")
        except Exception as error:
            failed.append(error)

    thread = threading.Thread(target=keep_running)
    thread.start()
    early.write.mode("append").parquet(landing)
    want = {"polls": collections.Counter(), "rows": collections.Counter(), "ids": collections.defaultdict(set)}
    for row in polls.select("timestamp").collect():
        want["polls"][row.timestamp[:13]] += 1
    for row, e in brute.entities(folder):
        want["rows"][row["timestamp"][:13]] += 1
        want["ids"][row["timestamp"][:13]].add(e["id"])
    until = time.time() + 60
    while thread.is_alive() and time.time() < until:
        got = {r.hour_start.strftime("%Y-%m-%dT%H"): (r.polls, r.silver_rows, r.entities) for r in live.hourly_progress(spark, "live_test").collect()}
        if sum(v[1] for v in got.values()) >= sum(want["rows"].values()):
            break
        time.sleep(1)
    for query in spark.streams.active:
        query.stop()
    thread.join(60)
    assert not failed and not thread.is_alive()
    assert got == {h: (n, want["rows"][h], len(want["ids"][h])) for h, n in want["polls"].items()}

    watched = (filter_ids(live.named_stream(spark, "live_test.silver_train_data"), ["1"]).writeStream.format("memory")
               .queryName("watched").trigger(availableNow=True).start())
    watched.awaitTermination()
    assert spark.table("watched").count() == spark.table("live_test.silver_train_data").where("id = '1'").count() > 0
