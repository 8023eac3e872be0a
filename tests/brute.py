"""Plain-Python answers over feed_polls, decoded with protobuf's own dict conversion.

They serve as a second, independent path to compare the Spark jobs with.
"""

from __future__ import annotations

import collections
import csv
import os

import numpy as np
import pyarrow.parquet as pq
from google.protobuf.json_format import MessageToDict

from transit_lakehouse.functions.protobuf_codec import message_class


def polls(data_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, "feed_polls.parquet")).to_pylist()


def decode(blob):
    """The blob as a dict (field names kept), or its defect class."""
    if blob is None:
        return "null", None
    if len(blob) == 0:
        return "empty", None
    msg = message_class()()
    try:
        msg.ParseFromString(blob)
    except Exception:
        return "unparsable", None
    if not msg.IsInitialized():
        return "incomplete", None
    return "ok", MessageToDict(msg, preserving_proto_field_name=True)


def entities(data_dir: str):
    """(poll row, entity dict) for every entity of every decodable poll."""
    for row in polls(data_dir):
        status, msg = decode(row["data"])
        if status == "ok":
            for e in msg.get("entity", []):
                yield row, e


def as_int(v):
    return None if v is None else int(v)


def as_float32(v):
    """A 32-bit float field as the double Spark shows (the dict conversion prints it shortened)."""
    return None if v is None else float(np.float32(v))


def silver_rows(data_dir: str) -> list[tuple]:
    out = []
    for row, e in entities(data_dir):
        v = e.get("vehicle") or {}
        trip = v.get("trip") or {}
        pos = v.get("position") or {}
        out.append((
            row["timestamp"], e["id"], trip.get("trip_id"), trip.get("route_id"),
            (v.get("vehicle") or {}).get("id"), as_float32(pos.get("latitude")), as_float32(pos.get("longitude")),
            as_int(v.get("current_stop_sequence")), v.get("stop_id"), v.get("current_status"),
            as_int(v.get("timestamp")), v.get("congestion_level"), v.get("occupancy_status"),
        ))
    return out


def timetable(data_dir: str, folder) -> tuple[str, dict[str, list[dict]]]:
    """The timetable files, written to ``folder``, and their rows in plain Python."""
    lines, rows = collections.defaultdict(list), {}
    for r in sorted(pq.read_table(os.path.join(data_dir, "static_feed_lines.parquet")).to_pylist(), key=lambda r: r["line_no"]):
        lines[r["file_name"]].append(r["line"])
    for name, text in lines.items():
        (folder / name).write_bytes("\n".join(text).encode())
        rows[name] = [{k: v or None for k, v in r.items()} for r in csv.DictReader(text)]
    return str(folder), rows


def stations(stops: list[dict]):
    """A function that gives the station of a stop: its least parent, or else the stop itself."""
    parents = {}
    for r in stops:
        if r["parent_station"]:
            parents[r["stop_id"]] = min(parents.get(r["stop_id"], r["parent_station"]), r["parent_station"])
    return lambda stop: parents.get(stop, stop)
