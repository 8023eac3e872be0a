"""The protobuf codec on hand-written wire bytes and round trips."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from transit_lakehouse.functions import decode, feed_schema as fs
from transit_lakehouse.functions.protobuf_codec import converter, enum_number, extension, message_class, parse


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    key = _varint((num << 3) | wire)
    if wire == 2:
        return key + _varint(len(payload)) + payload
    return key + payload


def _len(num: int, payload: bytes) -> bytes:
    return _field(num, 2, payload)


def test_hand_written_bytes_with_unknown_enum_and_unknown_field():
    header = _len(1, b"2.0") + _field(3, 0, _varint(1700000000))
    position = _field(1, 5, bytes.fromhex("0000c0c1")) + _field(2, 5, bytes.fromhex("00001643"))
    # current_status 9 is not a known value; field 99 is unknown to the schema.
    vehicle = _len(2, position) + _len(7, b"S1") + _field(4, 0, _varint(9)) + _field(99, 0, _varint(5))
    entity = _len(1, b"07") + _len(4, vehicle)
    blob = _len(1, header) + _len(2, entity)
    status, msg = parse(blob)
    assert status == "ok"
    e = msg["entity"][0]
    assert e["id"] == "07"
    assert e["is_deleted"] is None
    assert e["vehicle"]["current_status"] is None
    assert e["vehicle"]["stop_id"] == "S1"
    assert e["vehicle"]["position"]["latitude"] == -24.0
    assert e["vehicle"]["position"]["longitude"] == 150.0
    assert msg["header"]["timestamp"] == 1700000000
    _, filled = parse(blob, fill_defaults=True)
    fe = filled["entity"][0]
    assert fe["vehicle"]["current_status"] == "IN_TRANSIT_TO"
    assert fe["is_deleted"] is False
    assert fe["trip_update"] is None


def test_defects_are_classified():
    # The byte strings below are made up for the test: cut short, or missing required fields.
    assert parse(None)[0] == "null"
    assert parse(b"")[0] == "empty"
    assert parse(b"\x0a\x05\x0a")[0] == "unparsable"
    # A message without its required header.
    assert parse(_len(2, _len(1, b"1")))[0] == "incomplete"
    # A header without its required version field.
    assert parse(_len(1, _field(3, 0, _varint(5))))[0] == "incomplete"


def test_uint64_beyond_long_reads_null():
    header = _len(1, b"2.0") + _field(3, 0, _varint(1 << 63))
    status, msg = parse(_len(1, header))
    assert status == "ok" and msg["header"]["timestamp"] is None


def test_extensions_round_trip():
    FeedMessage = message_class()
    m = FeedMessage()
    m.header.gtfs_realtime_version = "2.0"
    e = m.entity.add()
    e.id = "5"
    e.vehicle.position.latitude = -33.5
    e.vehicle.position.longitude = 151.0
    e.vehicle.position.Extensions[extension("Position", "track_direction")] = enum_number("TrackDirection", "DOWN")
    car = e.vehicle.Extensions[extension("VehiclePosition", "consist")].add()
    car.position_in_consist = 1
    car.name = ""
    b = e.Extensions[extension("FeedEntity", "update")]
    b.GTFSStaticBundle = "bundle-a"
    b.update_sequence = 3
    b.cancelled_trip.extend(["T1", "T2"])
    status, msg = parse(m.SerializeToString(), extensions=True)
    assert status == "ok"
    got = msg["entity"][0]
    assert got["vehicle"]["position"]["track_direction"] == "DOWN"
    assert got["vehicle"]["consist"][0]["name"] == ""
    assert got["vehicle"]["consist"][0]["quiet_carriage"] is None
    assert got["update"]["cancelled_trip"] == ["T1", "T2"]
    plain = parse(m.SerializeToString())[1]["entity"][0]
    assert "update" not in plain and "consist" not in plain["vehicle"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=6), st.one_of(st.none(), st.sampled_from(
    [n for n, _ in fs.enum_values("VehiclePosition.VehicleStopStatus")])), st.one_of(st.none(), st.integers(
        min_value=0, max_value=(1 << 63) - 1))), max_size=5))
def test_encode_decode_round_trip(rows):
    FeedMessage = message_class()
    m = FeedMessage()
    m.header.gtfs_realtime_version = "2.0"
    for eid, status, ts in rows:
        e = m.entity.add()
        e.id = eid
        if status is not None:
            e.vehicle.current_status = enum_number("VehiclePosition.VehicleStopStatus", status)
        if ts is not None:
            e.vehicle.timestamp = ts
    got = parse(m.SerializeToString())[1]["entity"]
    assert [g["id"] for g in got] == [r[0] for r in rows]
    for g, (_, status, ts) in zip(got, rows):
        v = g["vehicle"]
        if status is None and ts is None:
            assert v is None
        else:
            assert v["current_status"] == status and v["timestamp"] == ts


def test_text_that_is_not_utf8_keeps_its_rows(spark):
    """The second blob's stop id holds a byte that was corrupted for this test."""
    from transit_lakehouse.functions.decode import classify_blobs, decode_feed

    header = _len(1, b"2.0") + _field(3, 0, _varint(1700000000))

    def blob(stop: bytes) -> bytes:
        position = _field(1, 5, bytes.fromhex("0000c0c1")) + _field(2, 5, bytes.fromhex("00001643"))
        return _len(1, header) + _len(2, _len(1, b"7") + _len(4, _len(2, position) + _len(7, stop)))

    bronze = spark.createDataFrame([(blob(b"S1"), "f", "2024-03-04T10:00:00"), (blob(b"S\xff2"), "f", "2024-03-04T10:00:10")],
                                   "data binary, source string, timestamp string")
    stops = decode_feed(bronze).selectExpr("proto.entity[0].vehicle.stop_id").collect()
    assert sorted(r[0] for r in stops) == ["S1", "S\ufffd2"]
    assert [r[0] for r in classify_blobs(bronze).select("class").collect()] == ["ok", "ok"]


def test_large_messages_are_decoded_a_few_at_a_time():
    message = message_class()()
    message.header.gtfs_realtime_version = "2.0"
    for n in range(20000):
        message.entity.add().id = f"vehicle-{n:012d}"
    large, small = message.SerializeToString(), _len(1, _len(1, b"2.0"))
    blobs = [large, None, large, large, *[small] * 100, large]
    assert 2 * len(large) < decode._BYTES_PER_SLICE < 3 * len(large)
    run, _ = decode._decoder(False, False, "null", True)
    batch = pa.RecordBatch.from_pydict({"data": blobs, "timestamp": [str(n) for n in range(len(blobs))],
                                        "source": ["feed"] * len(blobs)})
    parts = list(run([batch]))
    assert [t for p in parts for t in p.column("ingest_time").to_pylist()] == [str(n) for n in range(len(blobs))]
    assert [s for p in parts for s in p.column("decode_status").to_pylist()] == ["ok", "null", *["ok"] * 103]
    entities = [[len(m["entity"]) for m in p.column("proto").to_pylist() if m] for p in parts]
    assert all(sum(counts) <= 40000 and len(counts) <= 64 for counts in entities)


def test_messages_converted_together_keep_their_own_fields():
    """Fields set in some messages only, set to their default, or never set, in one array and one message at a time."""
    def message(*entities):
        m = message_class()()
        m.header.gtfs_realtime_version = "2.0"
        for number, (status, delay) in enumerate(entities):
            e = m.entity.add()
            e.id = str(number)
            if status is not None:
                e.vehicle.current_status = enum_number("VehiclePosition.VehicleStopStatus", status)
            if delay is not None:
                e.trip_update.trip.trip_id = "T"
                e.trip_update.delay = delay
                e.trip_update.stop_time_update.add().arrival.delay = delay
        return m

    messages = [message(), message(("INCOMING_AT", None), (None, 0), (None, None)), message((None, 7), ("STOPPED_AT", 0))]
    for fill in (False, True):
        together = converter(fill_defaults=fill)(messages).to_pylist()
        assert together == [parse(m.SerializeToString(), fill_defaults=fill)[1] for m in messages]
    entities = [e for m in converter()(messages).to_pylist() for e in m["entity"]]
    assert [e["vehicle"] and e["vehicle"]["current_status"] for e in entities] == ["INCOMING_AT", None, None, None, "STOPPED_AT"]
    updates = [e["trip_update"] for e in entities]
    assert [u and (u["delay"], u["timestamp"], [s["arrival"]["delay"] for s in u["stop_time_update"]]) for u in updates] == [
        None, (0, None, [0]), None, (7, None, [7]), (0, None, [0])]
    assert converter()([]).to_pylist() == []
