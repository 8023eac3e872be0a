"""Station jobs: GeoJSON to raw, flat and rail-only tables; map layers; nearest station of waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from transit_lakehouse.operators import stations as st
from transit_lakehouse.sources.files import feature_properties, read_geojson, station_attributes
from transit_lakehouse.sources.tables import read_table, write_table


def station_medallion(spark: SparkSession, geojson_path: str, root: str,
                      properties: StructType | None = None) -> DataFrame:
    """Write raw (one row per feature), flat and rail-only station tables below ``root``; return rail.

    All properties of the features become columns, or only those that ``properties`` names.
    """
    write_table(read_geojson(spark, geojson_path, properties), f"{root}/stations_raw")
    raw = read_table(spark, f"{root}/stations_raw")
    write_table(station_attributes(raw), f"{root}/stations_flat")
    flat = read_table(spark, f"{root}/stations_flat")
    write_table(st.filter_rail_stations(flat), f"{root}/stations_rail")
    return read_table(spark, f"{root}/stations_rail")


def station_properties(spark: SparkSession, geojson_path: str, root: str) -> DataFrame:
    """Write the flat station table with one column per property found; profile the properties.

    Per property name, exactly as written: features that carry it, those where it isn't null, and
    its different values. Values of different JSON types differ.
    """
    features = read_geojson(spark, geojson_path)
    write_table(station_attributes(features), f"{root}/stations_flat")
    filled = F.when(F.col("kind") != "VOID", F.struct("kind", "value"))
    return feature_properties(features).groupBy("property").agg(
        F.count("*").alias("features"), F.count(filled).alias("filled"), F.countDistinct(filled).alias("distinct_values"))


def map_station_layer(rail: DataFrame) -> DataFrame:
    return st.map_station_layer(rail)


def dwell_near_stations(hotspots: DataFrame, rail: DataFrame) -> DataFrame:
    """Each dwell hotspot with its nearest rail station (point geometries only) and the distance."""
    lon, lat = st.point_coordinates()
    points = rail.select("objectid", "generalname", lon.alias("point_lon"), lat.alias("point_lat")).where(
        F.col("point_lon").isNotNull() & F.col("point_lat").isNotNull())
    near = st.nearest_station(hotspots.select("latitude", "longitude", "trip_id", "count"), points)
    return near.select("latitude", "longitude", "trip_id", "count", "objectid", "generalname", "distance_m")
