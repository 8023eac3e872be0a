"""The realtime transit feed schema, kept as one field table.

The table below is the single source of truth for the feed: the protobuf
descriptor that executors parse with and the Spark ``StructType`` of decoded
rows are both derived from it, so the two can never drift apart.

Values here must equal the published proto2 feed definition (GTFS-Realtime with
the agency's extension 1007): message and field names, field numbers, labels,
declared defaults and enum numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

PACKAGE = "transit_realtime"
EXTENSION_NUMBER = 1007

# Enums of the feed: (owner message or None for file level, enum name, [(value name, number), ...]).
ENUMS = [
    ("FeedHeader", "Incrementality", [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)]),
    ("StopTimeUpdate", "ScheduleRelationship",
     [("SCHEDULED", 0), ("SKIPPED", 1), ("NO_DATA", 2), ("UNSCHEDULED", 3)]),
    ("StopTimeUpdate", "OccupancyStatus",
     [("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2), ("STANDING_ROOM_ONLY", 3),
      ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5), ("NOT_ACCEPTING_PASSENGERS", 6)]),
    ("VehiclePosition", "VehicleStopStatus", [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)]),
    ("VehiclePosition", "CongestionLevel",
     [("UNKNOWN_CONGESTION_LEVEL", 0), ("RUNNING_SMOOTHLY", 1), ("STOP_AND_GO", 2), ("CONGESTION", 3),
      ("SEVERE_CONGESTION", 4)]),
    ("VehiclePosition", "OccupancyStatus",
     [("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2), ("STANDING_ROOM_ONLY", 3),
      ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5), ("NOT_ACCEPTING_PASSENGERS", 6)]),
    ("Alert", "Cause",
     [("UNKNOWN_CAUSE", 1), ("OTHER_CAUSE", 2), ("TECHNICAL_PROBLEM", 3), ("STRIKE", 4), ("DEMONSTRATION", 5),
      ("ACCIDENT", 6), ("HOLIDAY", 7), ("WEATHER", 8), ("MAINTENANCE", 9), ("CONSTRUCTION", 10),
      ("POLICE_ACTIVITY", 11), ("MEDICAL_EMERGENCY", 12)]),
    ("Alert", "Effect",
     [("NO_SERVICE", 1), ("REDUCED_SERVICE", 2), ("SIGNIFICANT_DELAYS", 3), ("DETOUR", 4),
      ("ADDITIONAL_SERVICE", 5), ("MODIFIED_SERVICE", 6), ("OTHER_EFFECT", 7), ("UNKNOWN_EFFECT", 8),
      ("STOP_MOVED", 9), ("NO_EFFECT", 10), ("ACCESSIBILITY_ISSUE", 11)]),
    ("Alert", "SeverityLevel", [("UNKNOWN_SEVERITY", 1), ("INFO", 2), ("WARNING", 3), ("SEVERE", 4)]),
    ("TripDescriptor", "ScheduleRelationship",
     [("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2), ("CANCELED", 3), ("REPLACEMENT", 5)]),
    ("CarriageDescriptor", "OccupancyStatus",
     [("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2), ("STANDING_ROOM_ONLY", 3),
      ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5)]),
    ("CarriageDescriptor", "ToiletStatus", [("NONE", 0), ("NORMAL", 1), ("ACCESSIBLE", 2)]),
    (None, "TrackDirection", [("UP", 0), ("DOWN", 1)]),
]

# Messages of the feed in declaration order: name -> [(field, number, label, type, type name, declared default)].
# label is 'required', 'optional' or 'repeated'; type name names an enum as 'Owner.Enum' or a message.
MESSAGES = {
    "FeedMessage": [
        ("header", 1, "required", "message", "FeedHeader", None),
        ("entity", 2, "repeated", "message", "FeedEntity", None),
    ],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "required", "string", None, None),
        ("incrementality", 2, "optional", "enum", "FeedHeader.Incrementality", "FULL_DATASET"),
        ("timestamp", 3, "optional", "uint64", None, None),
    ],
    "FeedEntity": [
        ("id", 1, "required", "string", None, None),
        ("is_deleted", 2, "optional", "bool", None, False),
        ("trip_update", 3, "optional", "message", "TripUpdate", None),
        ("vehicle", 4, "optional", "message", "VehiclePosition", None),
        ("alert", 5, "optional", "message", "Alert", None),
    ],
    "TripUpdate": [
        ("trip", 1, "required", "message", "TripDescriptor", None),
        ("vehicle", 3, "optional", "message", "VehicleDescriptor", None),
        ("stop_time_update", 2, "repeated", "message", "StopTimeUpdate", None),
        ("timestamp", 4, "optional", "uint64", None, None),
        ("delay", 5, "optional", "int32", None, None),
    ],
    "StopTimeEvent": [
        ("delay", 1, "optional", "int32", None, None),
        ("time", 2, "optional", "int64", None, None),
        ("uncertainty", 3, "optional", "int32", None, None),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "optional", "uint32", None, None),
        ("stop_id", 4, "optional", "string", None, None),
        ("arrival", 2, "optional", "message", "StopTimeEvent", None),
        ("departure", 3, "optional", "message", "StopTimeEvent", None),
        ("schedule_relationship", 5, "optional", "enum", "StopTimeUpdate.ScheduleRelationship", "SCHEDULED"),
        ("departure_occupancy_status", 6, "optional", "enum", "StopTimeUpdate.OccupancyStatus", None),
    ],
    "VehiclePosition": [
        ("trip", 1, "optional", "message", "TripDescriptor", None),
        ("vehicle", 8, "optional", "message", "VehicleDescriptor", None),
        ("position", 2, "optional", "message", "Position", None),
        ("current_stop_sequence", 3, "optional", "uint32", None, None),
        ("stop_id", 7, "optional", "string", None, None),
        ("current_status", 4, "optional", "enum", "VehiclePosition.VehicleStopStatus", "IN_TRANSIT_TO"),
        ("timestamp", 5, "optional", "uint64", None, None),
        ("congestion_level", 6, "optional", "enum", "VehiclePosition.CongestionLevel", None),
        ("occupancy_status", 9, "optional", "enum", "VehiclePosition.OccupancyStatus", None),
    ],
    "Alert": [
        ("active_period", 1, "repeated", "message", "TimeRange", None),
        ("informed_entity", 5, "repeated", "message", "EntitySelector", None),
        ("cause", 6, "optional", "enum", "Alert.Cause", "UNKNOWN_CAUSE"),
        ("effect", 7, "optional", "enum", "Alert.Effect", "UNKNOWN_EFFECT"),
        ("url", 8, "optional", "message", "TranslatedString", None),
        ("header_text", 10, "optional", "message", "TranslatedString", None),
        ("description_text", 11, "optional", "message", "TranslatedString", None),
        ("tts_header_text", 12, "optional", "message", "TranslatedString", None),
        ("tts_description_text", 13, "optional", "message", "TranslatedString", None),
        ("severity_level", 14, "optional", "enum", "Alert.SeverityLevel", None),
    ],
    "UpdateBundle": [
        ("GTFSStaticBundle", 1, "required", "string", None, None),
        ("update_sequence", 2, "required", "int32", None, None),
        ("cancelled_trip", 4, "repeated", "string", None, None),
    ],
    "TimeRange": [
        ("start", 1, "optional", "uint64", None, None),
        ("end", 2, "optional", "uint64", None, None),
    ],
    "Position": [
        ("latitude", 1, "required", "float", None, None),
        ("longitude", 2, "required", "float", None, None),
        ("bearing", 3, "optional", "float", None, None),
        ("odometer", 4, "optional", "double", None, None),
        ("speed", 5, "optional", "float", None, None),
    ],
    "TripDescriptor": [
        ("trip_id", 1, "optional", "string", None, None),
        ("route_id", 5, "optional", "string", None, None),
        ("direction_id", 6, "optional", "uint32", None, None),
        ("start_time", 2, "optional", "string", None, None),
        ("start_date", 3, "optional", "string", None, None),
        ("schedule_relationship", 4, "optional", "enum", "TripDescriptor.ScheduleRelationship", None),
    ],
    "VehicleDescriptor": [
        ("id", 1, "optional", "string", None, None),
        ("label", 2, "optional", "string", None, None),
        ("license_plate", 3, "optional", "string", None, None),
    ],
    "TfnswVehicleDescriptor": [
        ("air_conditioned", 1, "optional", "bool", None, False),
        ("wheelchair_accessible", 2, "optional", "int32", None, 0),
        ("vehicle_model", 3, "optional", "string", None, None),
        ("performing_prior_trip", 4, "optional", "bool", None, False),
        ("special_vehicle_attributes", 5, "optional", "int32", None, 0),
    ],
    "CarriageDescriptor": [
        ("name", 1, "optional", "string", None, None),
        ("position_in_consist", 2, "required", "int32", None, None),
        ("occupancy_status", 3, "optional", "enum", "CarriageDescriptor.OccupancyStatus", None),
        ("quiet_carriage", 4, "optional", "bool", None, False),
        ("toilet", 5, "optional", "enum", "CarriageDescriptor.ToiletStatus", None),
        ("luggage_rack", 6, "optional", "bool", None, False),
        ("departure_occupancy_status", 7, "optional", "enum", "CarriageDescriptor.OccupancyStatus", None),
    ],
    "EntitySelector": [
        ("agency_id", 1, "optional", "string", None, None),
        ("route_id", 2, "optional", "string", None, None),
        ("route_type", 3, "optional", "int32", None, None),
        ("trip", 4, "optional", "message", "TripDescriptor", None),
        ("stop_id", 5, "optional", "string", None, None),
        ("direction_id", 6, "optional", "uint32", None, None),
    ],
    "TranslatedString": [
        ("translation", 1, "repeated", "message", "Translation", None),
    ],
    "Translation": [
        ("text", 1, "required", "string", None, None),
        ("language", 2, "optional", "string", None, None),
    ],
}

# Agency extensions, all numbered 1007: (extended message, field, label, type, type name).
EXTENSIONS = [
    ("FeedEntity", "update", "optional", "message", "UpdateBundle"),
    ("VehiclePosition", "consist", "repeated", "message", "CarriageDescriptor"),
    ("Position", "track_direction", "optional", "enum", "TrackDirection"),
    ("VehicleDescriptor", "tfnsw_vehicle_descriptor", "optional", "message", "TfnswVehicleDescriptor"),
    ("StopTimeUpdate", "carriage_seq_predictive_occupancy", "repeated", "message", "CarriageDescriptor"),
]

ROOT = "FeedMessage"

_SCALAR_SPARK = {
    "string": T.StringType(),
    "bytes": T.BinaryType(),
    "bool": T.BooleanType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    # Unsigned types widen so every value of the range fits.
    "uint32": T.LongType(),
    "uint64": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "enum": T.StringType(),
}


def message_fields(message: str, extensions: bool, keep=None) -> list[tuple]:
    """Fields of a message in column order, extension fields last when requested.

    ``keep`` (see :func:`keep_tree`) limits the result to the named fields.
    """
    fields = list(MESSAGES[message])
    if extensions:
        for owner, name, label, ftype, type_name in EXTENSIONS:
            if owner == message:
                fields.append((name, EXTENSION_NUMBER, label, ftype, type_name, None))
    if keep is not None:
        names = dict(keep)
        fields = [f for f in fields if f[0] in names]
    return fields


def keep_tree(paths) -> tuple | None:
    """Dotted field paths (``entity.vehicle.stop_id``) as a hashable tree of fields to decode.

    A path that ends at a message keeps that whole message. ``None`` keeps everything.
    """
    if paths is None:
        return None
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = None
            else:
                child = node.get(part, {})
                if child is None:
                    break
                node[part] = child
                node = child

    def freeze(node):
        return tuple(sorted((k, None if v is None else freeze(v)) for k, v in node.items()))

    return freeze(tree)


def subtree(keep, name: str):
    return None if keep is None else dict(keep)[name]


def spark_type(message: str = ROOT, extensions: bool = False, keep=None) -> T.StructType:
    """The Spark struct type of a decoded message (enums as their value names)."""
    out = []
    for name, _num, label, ftype, type_name, _default in message_fields(message, extensions, keep):
        if ftype == "message":
            dtype = spark_type(type_name, extensions, subtree(keep, name))
        else:
            dtype = _SCALAR_SPARK[ftype]
        if label == "repeated":
            dtype = T.ArrayType(dtype, containsNull=True)
        out.append(T.StructField(name, dtype, True))
    return T.StructType(out)


def enum_values(qualified: str) -> list[tuple[str, int]]:
    owner, _, name = qualified.rpartition(".")
    for o, n, values in ENUMS:
        if (o or "") == owner and n == name:
            return values
    raise KeyError(qualified)
