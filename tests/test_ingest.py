"""Landed response files to bronze, and the decoder's handling of bad blobs."""

from __future__ import annotations

import os

from transit_lakehouse.functions.decode import classify_blobs, decode_feed
from transit_lakehouse.functions.protobuf_codec import message_class
from transit_lakehouse.session import ship_package
from transit_lakehouse.sources.files import ingest_raw_feed


def _blob(entity_ids):
    m = message_class()()
    m.header.gtfs_realtime_version = "2.0"
    for i in entity_ids:
        m.entity.add().id = i
    return m.SerializeToString()


def test_ingest_raw_feed_reads_source_and_poll_time(spark, tmp_path):
    good = _blob(["1", "2"])
    folder = tmp_path / "landing" / "rt" / "vehiclepos" / "metro"
    folder.mkdir(parents=True)
    (folder / "20240304T000003Z-1.pb").write_bytes(good)
    (folder / "20240304T000003Z-2.pb").write_bytes(good)  # the same poll landed twice
    (folder / "20240304T000013Z-1.pb").write_bytes(b"")
    other = tmp_path / "landing" / "rt" / "alerts" / "metro"
    other.mkdir(parents=True)
    (other / "latest.pb").write_bytes(good)  # no time in the name: the file time is used
    os.utime(other / "latest.pb", (1709510400, 1709510400))
    rows = sorted((r.source, r.timestamp, bytes(r.data)) for r in
                  ingest_raw_feed(spark, str(tmp_path / "landing")).collect())
    assert rows == [
        ("rt/alerts/metro", "2024-03-04T00:00:00", good),
        ("rt/vehiclepos/metro", "2024-03-04T00:00:03", good),
        ("rt/vehiclepos/metro", "2024-03-04T00:00:03", good),
        ("rt/vehiclepos/metro", "2024-03-04T00:00:13", b""),
    ]


def test_decoder_error_modes(spark):
    # Made-up blobs: a good one, one cut short, one without its required header, an empty one and a NULL.
    good = _blob(["7"])
    rows = [(good, "s", "t1"), (good[:-3], "s", "t2"), (b"\x12\x03\x0a\x011", "s", "t3"), (b"", "s", "t4"),
            (None, "s", "t5")]
    bronze = spark.createDataFrame(rows, "data binary, source string, timestamp string")
    classes = {r.timestamp: r["class"] for r in classify_blobs(bronze).collect()}
    assert classes == {"t1": "ok", "t2": "unparsable", "t3": "incomplete", "t4": "empty", "t5": "null"}
    kept = decode_feed(bronze, on_error="null", with_status=True).collect()
    assert {r.ingest_time: (r.decode_status, r.proto is None) for r in kept} == {
        "t1": ("ok", False), "t2": ("unparsable", True), "t3": ("incomplete", True), "t4": ("empty", True),
        "t5": ("null", True)}
    dropped = decode_feed(bronze).collect()
    assert [r.ingest_time for r in dropped] == ["t1"] and dropped[0].proto.entity[0].id == "7"


def test_package_is_sent_to_executors_once_for_all_sessions(spark, monkeypatch):
    """A stream runs each start in a new session; sending the package again would fail on a cluster."""
    ship_package(spark)
    sent = []
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda context, path: sent.append(path))
    ship_package(spark.newSession())
    assert sent == []
