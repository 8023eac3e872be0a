"""File sources: landed feed responses, station GeoJSON, timetable CSV files and camera images."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from transit_lakehouse.functions.timefmt import format_utc
from transit_lakehouse.sources.tables import register_table

# Poll time carried in a landed file name, e.g. 20240304T000003Z-0001.pb.
POLL_TIME_IN_NAME = r"(\d{8}T\d{6})Z?"


def qualified_root(path: str) -> str:
    """A folder as Spark prints it in ``path`` columns (local paths get the file: scheme)."""
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", path):
        return path.rstrip("/")
    return "file:" + os.path.abspath(path).rstrip("/")


def relative_path(path_col: Column, root: str) -> Column:
    """The part of a file path below ``root`` (handles ``file:/`` and ``file:///`` spellings)."""
    r = qualified_root(root)
    tail = r.split(":", 1)[1].lstrip("/")
    return F.regexp_extract(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + re.escape(tail) + r"/(.*)$", 1)


def _same_spelling(c: Column) -> Column:
    # File listings spell local paths file:///..., scan rows spell them file:/...; compare one spelling.
    return F.regexp_replace(c, "^file:/+", "file:/")


def empty_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Zero-length files of a ``binaryFile`` scan, which yield no row of their own.

    A file source makes no input split for an empty file. Such files are found in
    the scan's own file listing (already held by Spark on the driver) with a
    left-anti join on the paths that did produce rows; only these anomalous files
    are then stat-ed through the Hadoop file system for their modification time.
    Rows are ``path, modificationTime, length (0), content (empty)``.
    """
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string")
    seen = files.select(_same_spelling(F.col("path")).alias("_key"))
    missing = listed.join(seen, _same_spelling(listed["path"]) == seen["_key"], "left_anti")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for row in missing.collect():
        hp = jvm.org.apache.hadoop.fs.Path(row.path)
        stats.append((row.path, hp.getFileSystem(conf).getFileStatus(hp).getModificationTime() // 1000))
    return spark.createDataFrame(stats, "path string, _mtime long").select(
        "path", F.timestamp_seconds("_mtime").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"),
        F.unhex(F.lit("")).alias("content"))


def landed_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file below ``path`` as ``path, modificationTime, length, content``, empty files included."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    files = r.load(path).select("path", "modificationTime", "length", "content")
    return files.unionByName(empty_files(spark, files))


def ingest_raw_feed(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """One bronze row per landed feed response file: ``data``, ``source``, ``timestamp``.

    ``source`` defaults to the file's folder below ``path`` (e.g.
    ``rt/vehiclepos/<network>``). The poll time comes from the file name
    (``yyyyMMddTHHmmss``), else from the file's modification time; either way it
    is written as a UTC ``yyyy-MM-ddTHH:mm:ss`` string. Bytes are kept unchanged,
    and an empty file gives a row with empty ``data``.
    """
    files = landed_files(spark, path)
    rel = relative_path(F.col("path"), path)
    folder = F.regexp_extract(rel, r"^(.*)/[^/]+$", 1)
    src = F.lit(source) if source is not None else F.when(folder != "", folder)
    stamp = F.regexp_extract(F.col("path"), r"/" + POLL_TIME_IN_NAME + r"[^/]*$", 1)
    from_name = F.to_timestamp(F.concat(stamp, F.lit("Z")), "yyyyMMdd'T'HHmmssX")
    ts = F.when(stamp != "", format_utc(from_name)).otherwise(format_utc(F.col("modificationTime")))
    return files.select(F.col("content").alias("data"), src.alias("source"), ts.alias("timestamp"))


# ------------------------------------------------------------------ GeoJSON

STATION_PROPERTIES = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("generalname", T.StringType()),
    T.StructField("urbanity", T.StringType()),
    T.StructField("stop_code", T.StringType()),
    T.StructField("suburb", T.StringType()),
])


def geojson_schema(properties: T.DataType | None = None) -> T.StructType:
    """FeatureCollection read schema; ``geometry`` is kept as raw JSON text so mixed types survive."""
    feature = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", properties or T.VariantType()),
        T.StructField("geometry", T.StringType()),
    ])
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature))])


def read_geojson(spark: SparkSession, path: str, properties: T.StructType | None = None) -> DataFrame:
    """A multi-line FeatureCollection file to ``(type, feature, timestamp)``, one row per feature.

    Properties are kept as they are, whatever their names and types, unless ``properties`` names
    the wanted ones with their types.
    """
    fc = spark.read.option("multiLine", "true").schema(geojson_schema(properties)).json(path)
    return fc.select(
        "type", F.explode("features").alias("feature"),
        F.col("_metadata.file_modification_time").alias("timestamp"),
    )


def feature_properties(features: DataFrame) -> DataFrame:
    """``property, kind, value``: one row per property that a feature carries.

    ``kind`` is the JSON type (``STRING``, ``NUMBER``, ``BOOLEAN``, ``OBJECT``, ``ARRAY``, or
    ``VOID`` for null); equal numbers have equal text, however they are written.
    """
    found = features.select(F.explode(F.col("feature.properties").cast("map<string,variant>")).alias("property", "variant"))
    whole = F.try_variant_get("variant", "$", "double")
    found = found.withColumn("type", F.regexp_extract(F.schema_of_variant("variant"), "^[A-Z]+", 0))
    number = F.col("type").isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
    long_text = F.when((F.col("type") == "DOUBLE") & (whole == F.floor(whole)) & (F.abs(whole) < 1e18),
                       whole.cast("bigint").cast("string"))
    return found.select("property", F.when(number, "NUMBER").otherwise(F.col("type")).alias("kind"),
                        (F.col("type") == "BIGINT").alias("whole_number"),
                        F.coalesce(long_text, F.try_variant_get("variant", "$", "string")).alias("value"))


def property_columns(features: DataFrame, known: T.StructType = STATION_PROPERTIES) -> list[Column]:
    """A column for every property found, and for those in ``known``, from the features' properties.

    A property with values of one type gets that type; one with several types, lists or objects
    reads as text. Spark doesn't tell column names apart by case, so a name that is taken already,
    also by ``timestamp`` or ``geometry``, gets a number after it (``owner_2``).
    """
    kinds = {r.property: r for r in feature_properties(features).where("kind <> 'VOID'").groupBy("property").agg(
        F.collect_set("kind").alias("kinds"), F.min("whole_number").alias("whole")).collect()}
    named = {r.property for r in feature_properties(features).select("property").distinct().collect()}
    taken, columns = {"timestamp", "geometry"}, []
    for name in [*known.names, *sorted(named.difference(known.names))]:
        kind = kinds[name].kinds if name in kinds else []
        simple = {"NUMBER": "bigint" if name in kinds and kinds[name].whole else "double", "BOOLEAN": "boolean"}
        as_type = simple.get(kind[0], "string") if len(kind) == 1 else "string"
        if not kind and name in known.names:
            as_type = known[name].dataType.simpleString()
        column, at = name, 1
        while column.lower() in taken:
            at += 1
            column = f"{name}_{at}"
        taken.add(column.lower())
        value = F.try_element_at(F.col("feature.properties").cast("map<string,variant>"), F.lit(name))
        columns.append(F.try_variant_get(value, "$", as_type).alias(column))
    return columns


def station_attributes(features: DataFrame) -> DataFrame:
    """``timestamp``, every property as a column, and geometry as JSON text (NULL for null).

    Features that lack a property read NULL in its column.
    """
    chosen = isinstance(features.schema["feature"].dataType["properties"].dataType, T.StructType)
    columns = ["feature.properties.*"] if chosen else property_columns(features)
    return features.select("timestamp", *columns, F.col("feature.geometry").alias("geometry"))


# ------------------------------------------------------------------ CSV tables

def table_name_of(file_name: str) -> str:
    """A timetable file's table name: the text before the first dot."""
    return file_name.split(".", 1)[0]


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> list[str]:
    """File paths below ``path`` (names only travel to the driver, never contents)."""
    r = spark.read.format("binaryFile")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return sorted(row.path for row in r.load(path).select("path").collect())


def read_csv_table(spark: SparkSession, file_path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV file; every value is text unless a schema is given. Empty fields read NULL.

    One record per line, so that a large file is read by many tasks. A UTF-8
    byte-order mark and carriage returns at line ends are not part of any
    name or value.
    """
    r = spark.read.option("header", "true").option("encoding", "UTF-8")
    if schema is not None:
        r = r.schema(schema).option("enforceSchema", "true")
    df = r.csv(file_path)
    clean = {c: c.lstrip("﻿").strip("\r") for c in df.columns}
    df = df.select(*[F.col(f"`{c}`").alias(n) for c, n in clean.items()])
    return df.select(*[
        F.when(F.regexp_replace(F.col(f.name), "\r$", "") != "", F.regexp_replace(F.col(f.name), "\r$", ""))
        .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def load_csv_tables(spark: SparkSession, path: str, root: str | None = None,
                    schemas: dict[str, T.StructType] | None = None,
                    database: str | None = None) -> dict[str, DataFrame]:
    """One table per headed CSV file in ``path``, named before the first dot of the file name.

    With ``root`` each table is written (replaced) at ``root/<name>`` and read back;
    with ``database`` as well it is registered as ``database.<name>`` in the catalog.
    """
    schemas = schemas or {}
    out = {}
    for fp in list_files(spark, path):
        name = table_name_of(fp.rstrip("/").rsplit("/", 1)[-1])
        df = read_csv_table(spark, fp, schemas.get(name))
        if root:
            df.write.mode("overwrite").parquet(f"{root}/{name}")
            df = spark.read.parquet(f"{root}/{name}")
            if database:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_database'")
                register_table(spark, f"{database}.{name}", f"{root}/{name}")
        out[name] = df
    return out


# ------------------------------------------------------------------ images and files

def read_images(spark: SparkSession, path: str, glob: str = "*.jpg") -> DataFrame:
    """Decoded images below ``path`` whose names match ``glob``; unreadable files are dropped."""
    return (
        spark.read.format("image").option("dropInvalid", "true").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").load(path)
        .select("image", F.col("_metadata.file_size").alias("file_size"),
                F.col("_metadata.file_modification_time").alias("file_modification_time"))
    )
