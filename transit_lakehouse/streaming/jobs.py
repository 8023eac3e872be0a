"""Structured Streaming jobs: landing files to bronze, bronze to silver, SCD history, hourly activity.

Every stream keeps its progress in its own checkpoint folder, so a stopped job
restarts where it left off and never reads a file twice. Jobs here run with
``trigger(availableNow=True)``: each run drains the backlog in rate-limited
micro-batches and stops, the incremental-batch pattern of scheduled pipelines.
Sinks are idempotent per batch id, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from transit_lakehouse.operators import feed, gold, scd
from transit_lakehouse.operators.reports import stop_activity_hourly
from transit_lakehouse.plans import inputs
from transit_lakehouse.session import checkpointed, session_setting
from transit_lakehouse.sources.files import empty_files, relative_path
from transit_lakehouse.sources.tables import keep_schema, kept_schema, read_table, table_exists, write_table

BRONZE_COLUMNS = ["data", "source", "timestamp"]
# Writer option: an overwrite replaces only the partitions the written rows fall in.
DYNAMIC = ("partitionOverwriteMode", "dynamic")
# How many tasks look up the files of a micro-batch; by default every file gets a task of its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def run_available(writer, checkpoint: str) -> None:
    """Start a stream over everything available now, wait for it to drain, and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def run_stream(writer, checkpoint: str, keep_running: bool = False, every: str = "10 seconds") -> None:
    """Drain what is available and stop, or with ``keep_running`` look for new input ``every`` so often until stopped."""
    if keep_running:
        writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start().awaitTermination()
    else:
        run_available(writer, checkpoint)


def stream_schema(spark: SparkSession, source_path: str, schema_location: str) -> T.StructType:
    """The schema of a file stream, inferred when the stream first starts and then kept.

    The inferred schema is stored as JSON in ``schema_location``; later starts read
    it back, so columns added by newer files do not appear until the schema is reset.
    """
    schema = kept_schema(spark, schema_location)
    if schema is None:
        schema = spark.read.parquet(source_path).schema
        keep_schema(spark, schema_location, schema)
    return schema


def stream_files(spark: SparkSession, path: str, schema_location: str, fmt: str = "parquet",
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over ``path`` with a schema kept in ``schema_location``."""
    schema = stream_schema(spark, path, schema_location)
    return (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .load(path))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """An append-only Parquet table read as a stream (its current schema)."""
    schema = read_table(spark, path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def stream_append(df: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append a stream to a Parquet table with a checkpoint, each input file exactly once.

    With ``available_now`` the backlog is drained and the stream stops; otherwise
    the running ``StreamingQuery`` is returned.
    """
    writer = df.writeStream.format("parquet").option("path", table_path).outputMode("append")
    if available_now:
        run_available(writer, checkpoint)
        return None
    return writer.option("checkpointLocation", checkpoint).start()


def landing_to_bronze(spark: SparkSession, landing: str, bronze_path: str, root: str) -> None:
    """Newly landed Parquet files of feed responses appended once each to bronze."""
    stream = stream_files(spark, landing, f"{root}/_schemas/bronze")
    stream_append(stream.select(*BRONZE_COLUMNS), bronze_path, f"{root}/_checkpoints/bronze")


def stream_silver(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str) -> None:
    """Decode new bronze rows into silver; undecodable rows yield nothing and never stop the stream."""
    bronze = stream_table(spark, bronze_path).select(*BRONZE_COLUMNS)
    stream_append(inputs.silver(bronze), silver_path, checkpoint)


# ------------------------------------------------------------------ SCD type 2 from a stream

SCD_BUCKETS = 16


class Scd2Sink:
    """``foreachBatch`` sink keeping SCD type 2 history of a keyed stream.

    Raw changes are stored under ``(key bucket, period, batch id)`` with dynamic
    partition overwrite, so a replayed batch replaces itself. History is stored
    under ``(key bucket, period of start_at)``, and a small table ``firsts`` holds each
    key's first sequence value per period. A new row changes the history of its own
    period, and where it comes first there, the end of the key's version before it. Only
    those partitions are recomputed from their raw changes; ``firsts`` tells where the
    last version of a period ends. So a row that is a month late rewrites one or two
    days, not the month.

    ``period`` maps the sequence column to a coarse, order-preserving partition
    value (by default the day of an ISO time string) of letters, digits, ``-`` and ``_``.
    Rows without a sequence value stay in the raw changes and have no place in the history.
    """

    def __init__(self, root: str, keys=("id",), sequence_by: str = "ingest_time", buckets: int = SCD_BUCKETS,
                 period=None):
        self.changes = f"{root}/changes"
        self.firsts = f"{root}/firsts"
        self.history = f"{root}/history"
        self.keys = list(keys)
        self.sequence_by = sequence_by
        self.buckets = buckets
        self.period = period or (lambda c: F.substring(c, 1, 10))

    def bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _stored_changes(self, spark: SparkSession, parts: set) -> DataFrame:
        """Raw changes of the given (key bucket, period) partitions; no other folder is listed."""
        paths = [f"{self.changes}/_bucket={b}/_period={p}" for b, p in sorted(parts)]
        return (spark.read.option("basePath", self.changes).parquet(*paths)
                .withColumn("_period", self.period(F.col(self.sequence_by))))

    def _store(self, df: DataFrame, path: str, *parts: str) -> None:
        # Clustered on the partition columns, so each gets few files; large ones are split over tasks.
        (df.hint("rebalance", F.col("_bucket"), F.col("_period")).write.mode("overwrite").option(*DYNAMIC)
         .partitionBy("_bucket", "_period", *parts).parquet(path))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, seq = batch.sparkSession, F.col(self.sequence_by)
        tagged = batch.withColumn("_bucket", self.bucket()).withColumn("_period", self.period(seq))
        self._store(tagged.withColumn("_batch_id", F.lit(batch_id)), self.changes, "_batch_id")
        arrived = {tuple(r) for r in tagged.where(seq.isNotNull()).select("_bucket", "_period").distinct().collect()}
        if not arrived:
            return
        first = F.min(F.struct(seq.alias("first"), F.col("_batch_id").alias("batch"))).alias("_first")
        firsts = self._stored_changes(spark, arrived).groupBy("_bucket", "_period", *self.keys).agg(first)
        self._store(firsts.withColumn("_at", F.col("_period")), self.firsts)

        in_order = Window.partitionBy(*self.keys).orderBy("_at")
        timeline = (read_table(spark, self.firsts).where(F.col("_bucket").isin(sorted({b for b, _ in arrived})))
                    .select("_bucket", *self.keys, "_at", F.col("_first.batch").alias("_batch"), F.lag("_at").over(in_order).alias("_before"),
                            F.lead("_first.first").over(in_order).alias("_next")))
        ended = timeline.where((F.col("_batch") == batch_id) & F.col("_before").isNotNull()).select("_bucket", "_before")
        changed = arrived | {tuple(r) for r in ended.distinct().collect()}
        following = timeline.select(*self.keys, F.col("_at").alias("_seq_bucket"), F.col("_next").alias("_seq_next_first"))
        self._store(scd.scd2_history(self._stored_changes(spark, changed).drop("_batch_id"), self.keys, self.sequence_by,
                                     bucket=self.period(seq), following=following), self.history)


class Scd1Sink:
    """``foreachBatch`` sink keeping the latest row per key (SCD type 1), stored by key bucket.

    The batch's rows and the stored rows of the buckets it touches are merged, the
    latest per key kept, and only those bucket partitions are overwritten; a
    replayed batch leaves the same rows.
    """

    def __init__(self, root: str, keys=("id",), sequence_by: str = "ingest_time", buckets: int = SCD_BUCKETS):
        self.latest = f"{root}/latest"
        self.keys = list(keys)
        self.sequence_by = sequence_by
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("_bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        touched = [r["_bucket"] for r in tagged.select("_bucket").distinct().collect()]
        if not touched:
            return
        try:
            merged = tagged.unionByName(read_table(spark, self.latest).where(F.col("_bucket").isin(touched)),
                                        allowMissingColumns=True)
        except AnalysisException:
            merged = tagged
        latest = checkpointed(scd.scd1_latest(merged, self.keys, self.sequence_by))
        (latest.repartition("_bucket").write.mode("overwrite").option(*DYNAMIC).partitionBy("_bucket")
         .parquet(self.latest))


def stream_scd(spark: SparkSession, silver_path: str, root: str, keys=("id",),
               sequence_by: str = "ingest_time", scd_type: int = 2) -> None:
    """Keep an SCD table current from a silver table read as a stream (type 2 history or type 1 latest)."""
    sink = Scd2Sink(root, keys, sequence_by) if scd_type == 2 else Scd1Sink(root, keys, sequence_by)
    silver = stream_table(spark, silver_path)
    run_available(silver.writeStream.foreachBatch(sink), f"{root}/_checkpoint")


def scd_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/history").drop("_bucket", "_period")


# ------------------------------------------------------------------ gold and counts

def refresh_gold(spark: SparkSession, parts_path: str, gold_path: str) -> None:
    """Replace gold with the reports per status and stop, summed over the counts of all batches."""
    parts = read_table(spark, parts_path)
    write_table(parts.groupBy("current_status", "stop_id").agg(F.sum("total").alias("total")), gold_path)


def stream_row_count(spark: SparkSession, silver_path: str, count_path: str, checkpoint: str) -> None:
    """Running count of silver rows, kept as streaming state and written as a one-row table."""
    counts = gold.row_count(stream_table(spark, silver_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(count_path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


class MedallionSink:
    """``foreachBatch`` sink running bronze, silver, SCD history and gold counts for one batch of landed rows.

    Bronze and silver rows, and the batch's partial gold counts, are stored in a
    folder per batch id, each hop reading only the folder that the previous hop wrote,
    so a replayed batch replaces its own rows and nothing is counted twice.
    """

    def __init__(self, root: str):
        self.root = root
        self.scd = Scd2Sink(f"{root}/scd")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def store(df: DataFrame, name: str) -> DataFrame:
            folder = f"{self.root}/{name}/_batch_id={batch_id}"
            write_table(df, folder)
            return batch.sparkSession.read.schema(df.schema).parquet(folder)

        bronze = store(batch.select(*BRONZE_COLUMNS), "bronze")
        silver = store(inputs.silver(bronze), "silver")
        store(gold.status_counts(silver), "gold_parts")
        self.scd(silver, batch_id)


def incremental_medallion(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """One run: new landing files through bronze, silver and SCD history; gold replaced.

    A single file stream with one checkpoint drives all hops, so a restart resumes
    after the last committed batch and each landed file is processed once. Gold
    is the sum of the per-batch partial counts, so refreshing it reads one small
    row per group and batch instead of all silver.
    """
    stream = stream_files(spark, landing, f"{root}/_schemas/landing")
    run_available(stream.writeStream.foreachBatch(MedallionSink(root)), f"{root}/_checkpoints/medallion")
    refresh_gold(spark, f"{root}/gold_parts", f"{root}/gold")
    return read_table(spark, f"{root}/gold")


# ------------------------------------------------------------------ hourly activity

class UpsertSink:
    """``foreachBatch`` sink merging updated groups into a table partitioned by ``day``.

    The stream runs in update mode, so each batch carries the new totals of the
    groups it changed; only the days those groups fall in are rewritten, and a
    replayed batch leaves the same rows.
    """

    def __init__(self, path: str, keys: list[str], day: Column):
        self.path, self.keys, self.day = path, keys, day

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upd = checkpointed(batch.withColumn("day", self.day))
        days = [r.day for r in upd.select("day").distinct().collect()]
        if not days:
            return
        try:
            old = read_table(spark, self.path).where(F.col("day").isin(days))
        except AnalysisException:
            old = None
        if old is None:
            merged = upd
        else:  # NULL keys are groups of their own, so NULL must equal NULL
            new = upd.select(*(F.col(k).alias(f"_{k}") for k in self.keys))
            same = [old[k].eqNullSafe(new[f"_{k}"]) for k in self.keys]
            merged = old.join(new, same, "left_anti").unionByName(upd)
        checkpointed(merged).write.mode("overwrite").option(*DYNAMIC).partitionBy("day").parquet(self.path)


class HourlyActivitySink(UpsertSink):
    """Keeps hourly counts per stop and status current."""

    def __init__(self, path: str):
        super().__init__(path, ["hour_start", "stop_id", "current_status"], F.to_date("hour_start"))


def stop_activity_hourly_stream(spark: SparkSession, source_dir: str, glob: str, out_path: str,
                                checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Reports per UTC hour, stop and status from flat vehicle files read as a stream.

    ``glob`` names files in ``source_dir``, or folders of files as Spark writes them.
    No watermark: rows that arrive after newer hours still count in their own
    hour. The state holds one count per (hour, stop, status).
    """
    # In braces even a plain name is a pattern; a stream takes other paths for folders only.
    files = f"{source_dir.rstrip('/')}/{{{glob}}}"
    schema = spark.read.parquet(files).schema
    flat = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(files)
    counts = stop_activity_hourly(flat)
    run_available(counts.writeStream.outputMode("update").foreachBatch(HourlyActivitySink(out_path)), checkpoint)


def hourly_activity(spark: SparkSession, out_path: str) -> DataFrame:
    return read_table(spark, out_path).drop("day")


# ------------------------------------------------------------------ delay alarms

def delay_alarm_stream(spark: SparkSession, bronze: str, root: str, alarm_s: int = 180, keep_running: bool = False) -> DataFrame:
    """Watch trip updates in a growing bronze table and keep a table of the trips that run late.

    A trip is listed from its first arrival delay of more than ``alarm_s`` seconds on, with its first
    and last alarm, the number of polls with one and the greatest delay. The stream's state per trip
    is made of minima, maxima and a set of poll times (bounded by the trip's duration), so polls may
    come late, repeated or in any order. Trips are never dropped from it, as late polls always count.

    With ``keep_running`` the stream runs until it is stopped, and ``root/delay_alarms`` can be read
    meanwhile; otherwise it works through what has arrived and ends. Either goes on from its checkpoint.
    """
    polls = stream_table(spark, bronze).select(*BRONZE_COLUMNS)
    late = feed.trip_delays(inputs.entities(polls, fields=["id", "trip_update"])).where(F.col("delay") > alarm_s)
    alarms = late.groupBy("trip_id", "start_date").agg(
        F.min("ingest_time").alias("first_alarm"), F.max("ingest_time").alias("last_alarm"),
        F.size(F.collect_set("ingest_time")).cast("bigint").alias("alarm_polls"), F.max("delay").alias("max_delay_s"))
    day = F.coalesce(F.try_to_timestamp("start_date", F.lit("yyyyMMdd")).cast("date"), F.lit("1970-01-01").cast("date"))
    sink = UpsertSink(f"{root}/delay_alarms", ["trip_id", "start_date"], day)
    run_stream(alarms.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoints/delay_alarms", keep_running)
    return delay_alarms(spark, root)


def delay_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`delay_alarm_stream` keeps; empty before the first alarm."""
    columns = "trip_id string, start_date string, first_alarm string, last_alarm string, alarm_polls bigint, max_delay_s int"
    if not table_exists(spark, f"{root}/delay_alarms"):
        return spark.createDataFrame([], columns)
    return read_table(spark, f"{root}/delay_alarms").drop("day")


# ------------------------------------------------------------------ camera files

def stream_binary_files(spark: SparkSession, path: str, glob: str, max_files: int = 10000) -> DataFrame:
    """Newly landed files matching ``glob`` below ``path``, at most ``max_files`` per micro-batch.

    Rows are ``path, modificationTime, length, content`` plus ``file_size`` from the file metadata.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files).load(path))
    return files.select("*", F.col("_metadata.file_size").alias("file_size"))


def camera_files_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        glob: str = "*.png", max_files_per_trigger: int = 10000) -> None:
    """Newly landed camera files (valid images or not) stored once each with their metadata.

    Micro-batches are stored under their batch id with dynamic partition
    overwrite, so a replay replaces itself. No file stream sees zero-length
    files, so after the stream drains they are taken from the folder's listing
    and stored in their own partition, which each run replaces.
    """
    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.concat(F.lit("/"), relative_path(F.col("path"), landing)).alias("path"), "length",
            F.col("modificationTime").alias("modification_time"), F.col("length").alias("file_size"), "content")

    def store(batch: DataFrame, batch_id: int) -> None:
        (shape(batch).withColumn("_batch_id", F.lit(batch_id)).write.mode("overwrite").option(*DYNAMIC)
         .partitionBy("_batch_id").parquet(table_path))

    files = stream_binary_files(spark, landing, glob, max_files_per_trigger)
    with session_setting(spark, LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism):
        run_available(files.writeStream.foreachBatch(store), checkpoint)
        scan = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
                .load(landing))
    empties = empty_files(spark, scan)
    (shape(empties).withColumn("_batch_id", F.lit(-1)).write.mode("overwrite").option(*DYNAMIC)
     .partitionBy("_batch_id").parquet(table_path))


def camera_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored camera file table without its batch partition column."""
    return read_table(spark, table_path).drop("_batch_id")
