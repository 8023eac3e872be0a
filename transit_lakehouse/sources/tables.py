"""Table reads and writes: named and path-based Parquet tables, evolving appends, file details."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


#: Folder inside an evolving table that holds its merged schema; readers of the table skip it.
SCHEMA_FOLDER = "_schema/merged"
#: How many files a task may write at once before it sorts its rows by partition.
OPEN_FILES, OPEN_FILES_PER_TASK = "spark.sql.maxConcurrentOutputFileWriters", 8


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a path-based Parquet table; ``merge_schema`` gives it the fields of all its files.

    Those come from the schema that :func:`append_evolving` keeps, or else from the files.
    """
    schema = kept_schema(spark, f"{path}/{SCHEMA_FOLDER}") if merge_schema else None
    if schema:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def kept_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    """The schema that :func:`keep_schema` stored in ``folder``, if there is one."""
    try:
        text = spark.read.text(folder).first()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(text.value)) if text else None


def keep_schema(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(folder)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Take the external table ``name`` out of the catalog, if it is there; its files stay.

    A managed table of that name is refused, because dropping it would delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table; choose another name or drop it first")
        spark.sql(f"DROP TABLE {name}")


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> None:
    """Let the catalog table ``name`` read the Parquet files at ``path`` from now on.

    Readers move from the files of an earlier run to the new ones at once; the earlier files stay.
    ``schema`` is needed where files differ in their columns.
    """
    unregister_table(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def declare_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Let ``name`` read the Parquet files that will be written to ``path``, unless it does so already."""
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
        if location.split(":", 1)[-1].strip("/") == path.split(":", 1)[-1].strip("/"):
            return
    register_table(spark, name, path, schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a path-based Parquet table (overwrite by default, so reruns do not duplicate).

    With ``partition_by`` a task keeps the files of several partitions open instead of sorting its rows
    first; only rows of further partitions are sorted.
    """
    w = df.write.mode(mode)
    if not partition_by:
        w.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    if int(before or 0) <= 0:
        conf.set(OPEN_FILES, OPEN_FILES_PER_TASK)
    try:
        w.partitionBy(*partition_by).parquet(path)
    finally:
        if before is None:
            conf.unset(OPEN_FILES)
        else:
            conf.set(OPEN_FILES, before)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _conflicts(stored: T.DataType, new: T.DataType, path: str) -> list[str]:
    if isinstance(stored, T.StructType) and isinstance(new, T.StructType):
        old = {f.name: f.dataType for f in stored.fields}
        out = []
        for f in new.fields:
            if f.name in old:
                out += _conflicts(old[f.name], f.dataType, f"{path}.{f.name}" if path else f.name)
        return out
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        return _conflicts(stored.elementType, new.elementType, path + "[]")
    return [] if stored.simpleString() == new.simpleString() else [f"{path}: {stored.simpleString()} vs {new.simpleString()}"]


def merged_type(stored: T.DataType, new: T.DataType) -> T.DataType:
    """``stored`` with the fields that only ``new`` has after its own, at every level."""
    if isinstance(stored, T.StructType) and isinstance(new, T.StructType):
        fields = {f.name: f.dataType for f in stored.fields}
        for f in new.fields:
            fields[f.name] = merged_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(name, data_type) for name, data_type in fields.items()])
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, new.elementType))
    return stored


def insert_declared(df: DataFrame, path: str, ddl: str) -> None:
    """Create a typed table if absent, then fill it from ``df`` by column name, replacing old rows."""
    spark = df.sparkSession
    schema = spark.createDataFrame([], ddl).schema
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("overwrite").parquet(path)


def append_evolving(df: DataFrame, path: str, partition_by: list[str] | None = None) -> T.StructType:
    """Append rows that may add top-level or nested fields; old files are not rewritten.

    A field whose type conflicts with the stored one would break every later
    merged read, so such an append is rejected before anything is written.
    The merged schema is kept beside the data, so an append reads one small file
    however many there are; only a table without it has its files looked through, once.
    It is stored before the rows, so it never lacks a field of theirs. One writer at a
    time is assumed, and other writers' new fields aren't seen.
    Returns the merged schema (older rows read NULL in the new fields).
    """
    spark, kept = df.sparkSession, f"{path}/{SCHEMA_FOLDER}"
    stored = kept_schema(spark, kept)
    known = stored or (read_table(spark, path, merge_schema=True).schema if table_exists(spark, path) else T.StructType())
    bad = _conflicts(known, df.schema, "")
    if bad:
        raise ValueError("append conflicts with the stored schema: " + "; ".join(bad))
    merged = merged_type(known, df.schema)
    if merged != stored:
        keep_schema(spark, kept, merged)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return merged


def sql_over_views(spark: SparkSession, sql: str, **sources) -> DataFrame:
    """Run SQL over DataFrames or Parquet paths exposed as temporary views under the given names."""
    for name, src in sources.items():
        df = spark.read.parquet(src) if isinstance(src, str) else src
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, bytes and modification time of every data file of a Parquet table."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes"),
                F.col("_metadata.file_modification_time").alias("modified"))
        .groupBy("file_path").agg(F.count("*").alias("rows"), F.first("bytes").alias("bytes"),
                                  F.first("modified").alias("modified"))
    )


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """One row: data files holding rows, total rows, total bytes and the latest file time."""
    return table_files(spark, path).agg(
        F.count("*").alias("files"), F.sum("rows").alias("total_rows"), F.sum("bytes").alias("total_bytes"),
        F.max("modified").alias("last_modified"))
