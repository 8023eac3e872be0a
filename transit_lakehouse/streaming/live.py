"""Named bronze and silver tables kept current by streams that run until they are stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_lakehouse.functions.timefmt import hour_start, poll_epoch
from transit_lakehouse.plans import inputs
from transit_lakehouse.sources.tables import declare_table

BRONZE, SILVER = "bronze_train_data", "silver_train_data"
BRONZE_DDL = "data binary, source string, timestamp string"


def named_stream(spark: SparkSession, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The rows of the table ``name`` as a stream, those added later included."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).table(name)


def live_lakehouse(spark: SparkSession, landing: str, root: str, database: str, keep_running: bool = False,
                   every: str = "10 seconds") -> DataFrame:
    """Keep bronze and silver tables in ``database`` current from landed Parquet files of feed responses.

    One stream takes each landed file once into ``bronze_train_data``; a second reads that table by
    name and appends decoded rows to ``silver_train_data``. With ``keep_running`` both run until they
    are stopped, looking for new input ``every`` so often; otherwise they work through what has landed and
    end. Either way the next start goes on from the checkpoints below ``root``, where the tables' files are
    too. Anyone can read the tables by name meanwhile, also as a stream (:func:`named_stream`); a session
    that has read one before sees later rows after ``REFRESH TABLE``. If one stream fails, the other is
    stopped and the error raised. Returns :func:`hourly_progress`.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/_database'")
    bronze_schema = spark.createDataFrame([], BRONZE_DDL).schema
    declare_table(spark, f"{database}.{BRONZE}", f"{root}/{BRONZE}", bronze_schema)
    declare_table(spark, f"{database}.{SILVER}", f"{root}/{SILVER}", inputs.silver(spark.createDataFrame([], bronze_schema)).schema)

    def start(rows: DataFrame, name: str) -> StreamingQuery:
        trigger = {"processingTime": every} if keep_running else {"availableNow": True}
        return (rows.writeStream.outputMode("append").option("checkpointLocation", f"{root}/_checkpoints/{name}")
                .trigger(**trigger).toTable(f"{database}.{name}"))

    landed = spark.readStream.schema(bronze_schema).option("maxFilesPerTrigger", 1000).parquet(landing)
    running = [start(landed, BRONZE)]
    try:
        if not keep_running:
            running[0].awaitTermination()
        running.append(start(inputs.silver(named_stream(spark, f"{database}.{BRONZE}")), SILVER))
        watched = running if keep_running else running[1:]
        while not any([query.awaitTermination(1) for query in watched]):
            pass
    finally:
        for query in running:
            query.stop()
    return hourly_progress(spark, database)


def hourly_progress(spark: SparkSession, database: str) -> DataFrame:
    """Per UTC hour of poll time: polls in bronze, and the rows and distinct entity ids they gave silver."""
    def hourly(name: str, time: str, *counts) -> DataFrame:
        spark.catalog.refreshTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}").groupBy(hour_start(poll_epoch(time)).alias("hour_start")).agg(*counts)

    polls = hourly(BRONZE, "timestamp", F.count("*").alias("polls"))
    rows = hourly(SILVER, "ingest_time", F.count("*").alias("silver_rows"), F.count_distinct("id").alias("entities"))
    return polls.join(rows, "hour_start", "left").fillna(0, ["silver_rows", "entities"])
