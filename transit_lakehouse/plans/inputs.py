"""Readers for the landed input tables of a lakehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.functions.decode import decode_feed
from transit_lakehouse.operators import feed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze feed responses: ``data, source, timestamp``."""
    return table(spark, data_dir, "feed_polls")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Each poll of a source once, however often it landed.

    If responses of one source and time differ, the greatest bytes count, in whatever order they land.
    """
    return polls.groupBy("source", "timestamp").agg(F.max("data").alias("data"))


def vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "vehicle_reports")


def entities(bronze: DataFrame, extensions: bool = False, fill_defaults: bool = False, fields=None) -> DataFrame:
    """Decoded feed entities ``(ingest_time, source, entity)`` of every decodable poll.

    ``fields`` are dotted paths below the entity (``vehicle.stop_id``) to decode only those.
    """
    paths = None if fields is None else [f"entity.{f}" for f in fields]
    return feed.explode_entities(decode_feed(bronze, extensions=extensions, fill_defaults=fill_defaults,
                                             fields=paths))


def silver(bronze: DataFrame, fill_defaults: bool = False) -> DataFrame:
    """Nested silver rows (13 columns) of a bronze frame."""
    return feed.vehicle_positions(feed.unpack_entities(entities(bronze, fill_defaults=fill_defaults)))


def with_ingest_date(silver: DataFrame) -> DataFrame:
    """Add ``ingest_date`` (the poll day), the partition column of stored silver.

    Partitioning by poll day lets time-bounded reads skip whole folders.
    """
    return silver.withColumn("ingest_date", F.substring("ingest_time", 1, 10))
