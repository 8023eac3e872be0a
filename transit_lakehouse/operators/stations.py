"""Station layers: rail-only filter, map points, and nearest station of each place trains waited."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from transit_lakehouse.functions.hexgrid import wkt_point
from transit_lakehouse.session import checkpoint_root, checkpointed

# Name patterns of stops that are not rail stations (case-sensitive LIKE patterns).
NOT_RAIL_PATTERNS = ("%STOP%", "%skitube%")
HAVERSINE_RADIUS_M = 6371008.8


def filter_rail_stations(stations: DataFrame, exclude: Sequence[str] = NOT_RAIL_PATTERNS,
                         name: str = "generalname") -> DataFrame:
    """Drop stations whose name matches any pattern; NULL names are dropped too."""
    matched = F.lit(False)
    for p in exclude:
        matched = matched | F.col(name).like(p)
    return stations.where(~matched)


def point_coordinates(geometry: str = "geometry") -> tuple[Column, Column]:
    """Longitude and latitude of a GeoJSON Point (elevation ignored); NULL for other geometries."""
    is_point = F.get_json_object(F.col(geometry), "$.type") == "Point"
    lon = F.get_json_object(F.col(geometry), "$.coordinates[0]").cast("double")
    lat = F.get_json_object(F.col(geometry), "$.coordinates[1]").cast("double")
    return F.when(is_point, lon), F.when(is_point, lat)


def map_station_layer(rail: DataFrame) -> DataFrame:
    """Rail-station map layer: name, urbanity, point coordinates and WKT."""
    lon, lat = point_coordinates()
    return rail.select("generalname", "urbanity", lon.alias("point_lon"), lat.alias("point_lat")).withColumn(
        "geom_wkt", wkt_point("point_lon", "point_lat"))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * HAVERSINE_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def nearest_station(places: DataFrame, stations: DataFrame, start_cell_deg: float = 0.01) -> DataFrame:
    """Each place's nearest station (ties: least ``objectid``) and great-circle distance, exactly.

    Points become unit vectors and stations are bucketed in cubes of side ``c``
    (chord length); a place is joined only to the stations of the 27 cubes around
    its own. Any station outside that block differs by more than ``c`` in some
    coordinate, so its chord distance exceeds ``c``: a best match within ``c`` is
    final. Places without one retry with cubes twice as large, until the cubes
    span the whole sphere. No step joins all places with all stations.

    ``places`` needs ``latitude`` and ``longitude``; ``stations`` needs
    ``objectid``, ``generalname``, ``point_lat`` and ``point_lon``. Each distinct
    position is searched once. Places without a position keep their row, with a
    NULL station and distance.
    """
    positions = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude").distinct()
    found = _nearest_to_positions(positions, stations, start_cell_deg)
    return places.join(found, ["latitude", "longitude"], "left").select(
        *places.columns, "objectid", "generalname", "distance_m")


def _nearest_to_positions(places: DataFrame, stations: DataFrame, start_cell_deg: float) -> DataFrame:
    checkpoint_root(places.sparkSession)
    sx, sy, sz = _unit_vector(F.col("point_lat"), F.col("point_lon"))
    st = (stations.select("objectid", "generalname", F.col("point_lat").alias("s_lat"),
                          F.col("point_lon").alias("s_lon"), sx.alias("s_x"), sy.alias("s_y"), sz.alias("s_z"))
          .dropDuplicates(["objectid", "s_lat", "s_lon"]))
    px, py, pz = _unit_vector(F.col("latitude"), F.col("longitude"))
    pcols = places.columns
    pending = checkpointed(places.withColumn("_pid", F.monotonically_increasing_id())
                           .withColumn("_x", px).withColumn("_y", py).withColumn("_z", pz))
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    found = None
    cell = 2 * math.sin(math.radians(start_cell_deg) / 2)
    while True:
        s_cells = (st.withColumn("_cx", F.floor(F.col("s_x") / cell)).withColumn("_cy", F.floor(F.col("s_y") / cell))
                   .withColumn("_cz", F.floor(F.col("s_z") / cell)))
        p_cells = (pending.withColumn("_o", F.explode(offsets))
                   .withColumn("_cx", F.floor(F.col("_x") / cell) + F.col("_o.a"))
                   .withColumn("_cy", F.floor(F.col("_y") / cell) + F.col("_o.b"))
                   .withColumn("_cz", F.floor(F.col("_z") / cell) + F.col("_o.c")).drop("_o"))
        chord = F.sqrt(F.pow(F.col("_x") - F.col("s_x"), 2) + F.pow(F.col("_y") - F.col("s_y"), 2)
                       + F.pow(F.col("_z") - F.col("s_z"), 2))
        cand = p_cells.join(s_cells, ["_cx", "_cy", "_cz"]).select(
            "_pid", chord.alias("_chord"), "objectid", "generalname",
            haversine_m(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon")).alias("distance_m"))
        best = cand.groupBy("_pid").agg(
            F.min(F.struct("distance_m", "objectid", "generalname")).alias("_b"), F.min("_chord").alias("_chord"))
        # One reliable checkpoint per level keeps the plan flat and survives lost executors.
        scored = checkpointed(pending.join(best, "_pid", "left"))
        done = F.coalesce(F.col("_chord") <= F.lit(cell), F.lit(False))
        resolved = scored.where(done).select(*pcols, "_pid", "_b.objectid", "_b.generalname", "_b.distance_m")
        found = resolved if found is None else found.unionByName(resolved)
        pending = scored.where(~done).drop("_b", "_chord")
        if cell >= 2 or pending.isEmpty():
            break
        cell *= 2
    return found.drop("_pid")
