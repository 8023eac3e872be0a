"""A hexagonal grid in column expressions (no per-row Python, no external index library).

Positions are projected with a cylindrical equal-area projection centred on a
reference latitude ``lat0``: ``x = R*lambda*cos(lat0)``, ``y = R*sin(phi)/cos(lat0)``.
The plane is tiled with pointy-top hexagons whose area equals the mean cell
area of a resolution-``res`` aperture-7 global grid, ``A = 4*pi*R^2 / (2 + 120*7^res)``
(about 2,150 m^2 at resolution 11). Axial coordinates ``(q, r)`` come from cube
rounding. Cells are exact hexagons on the plane; on the sphere they stretch away
from ``lat0`` and do not wrap at the antimeridian. Ids are this grid's own, not
those of any other hexagon library.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

EARTH_RADIUS_M = 6371007.18
DEFAULT_LAT0 = -33.85
DEFAULT_RESOLUTION = 11

_COORD_BITS = 29
_COORD_OFFSET = 1 << (_COORD_BITS - 1)


def edge_length(resolution: int = DEFAULT_RESOLUTION) -> float:
    area = 4 * math.pi * EARTH_RADIUS_M ** 2 / (2 + 120 * 7 ** resolution)
    return math.sqrt(2 * area / (3 * math.sqrt(3)))


def _axial(lat: Column, lon: Column, resolution: int, lat0: float) -> tuple[Column, Column]:
    a = edge_length(resolution)
    c0 = math.cos(math.radians(lat0))
    x = F.lit(EARTH_RADIUS_M * c0) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_M / c0) * F.sin(F.radians(lat))
    q = (x / F.lit(math.sqrt(3)) - y / F.lit(3.0)) / F.lit(a)
    r = F.lit(2.0) * y / F.lit(3 * a)
    return q, r


def hex_round(q: Column, r: Column) -> tuple[Column, Column]:
    """Cube rounding: round q, r, s and fix the coordinate whose rounding moved most."""
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    out_q = F.when(fix_q, -rr - rs).otherwise(rq)
    out_r = F.when(fix_r, -rq - rs).otherwise(rr)
    return out_q.cast("bigint"), out_r.cast("bigint")


def pack_hex_id(resolution: Column | int, q: Column, r: Column) -> Column:
    """One-to-one long: 4 bits of resolution, then q and r in 29 offset bits each."""
    res = F.lit(resolution) if isinstance(resolution, int) else resolution
    return (
        F.shiftleft(res.cast("bigint"), 2 * _COORD_BITS)
        + F.shiftleft(q + F.lit(_COORD_OFFSET), _COORD_BITS)
        + (r + F.lit(_COORD_OFFSET))
    )


def with_hex_cell(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
                  resolution: int = DEFAULT_RESOLUTION, lat0: float = DEFAULT_LAT0) -> DataFrame:
    """Add ``hex_q``, ``hex_r``, ``resolution`` and ``hex_id`` for every position."""
    q, r = _axial(F.col(lat), F.col(lon), resolution, lat0)
    hq, hr = hex_round(q, r)
    return (
        df.withColumn("hex_q", hq)
        .withColumn("hex_r", hr)
        .withColumn("resolution", F.lit(resolution).cast("int"))
        .withColumn("hex_id", pack_hex_id(resolution, F.col("hex_q"), F.col("hex_r")))
    )


def with_hex_centroid(df: DataFrame, resolution: int = DEFAULT_RESOLUTION,
                      lat0: float = DEFAULT_LAT0) -> DataFrame:
    """Add the cell centre of ``(hex_q, hex_r)``: ``center_lon``, ``center_lat`` and ``center_wkt``."""
    a = edge_length(resolution)
    c0 = math.cos(math.radians(lat0))
    q, r = F.col("hex_q").cast("double"), F.col("hex_r").cast("double")
    x = F.lit(a * math.sqrt(3)) * (q + r / 2)
    y = F.lit(1.5 * a) * r
    lon = F.degrees(x / F.lit(EARTH_RADIUS_M * c0))
    lat = F.degrees(F.asin(y * F.lit(c0 / EARTH_RADIUS_M)))
    return (
        df.withColumn("center_lon", lon)
        .withColumn("center_lat", lat)
        .withColumn("center_wkt", wkt_point("center_lon", "center_lat"))
    )


def wkt_point(lon: str | Column, lat: str | Column) -> Column:
    """``POINT(lon lat)`` text, NULL when either coordinate is NULL."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.when(lo.isNotNull() & la.isNotNull(),
                  F.concat(F.lit("POINT("), lo.cast("string"), F.lit(" "), la.cast("string"), F.lit(")")))
