"""Decode bronze protobuf blobs on executors with Arrow batches.

Bronze rows are ``(data binary, source string, timestamp string)``. Spark has no
built-in protobuf decoder without its protobuf jar, so this stage is a
``mapInArrow`` over bronze: each task parses its own blobs with the Python
``protobuf`` runtime and emits Arrow record batches of bounded size. No shuffle,
no driver round trip; the work scales with the number of input splits.

``mapInArrow`` is opaque to the optimizer, so callers should filter and project
bronze *before* decoding (for example by source or poll time) and persist the
decoded result (silver) for analytics, which then gets Parquet pruning back.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from transit_lakehouse.functions import feed_schema as fs
from transit_lakehouse.session import ship_package

# Blobs are parsed and emitted in slices of at most this many rows and about this many bytes. Parsed
# messages take many times the room of their blobs, so worker memory doesn't grow with the feed.
_ROWS_PER_SLICE = 64
_BYTES_PER_SLICE = 1 << 20

_ARROW_SCALARS = {
    T.StringType: pa.string(), T.BinaryType: pa.binary(), T.BooleanType: pa.bool_(),
    T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.FloatType: pa.float32(),
    T.DoubleType: pa.float64(),
}


def arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return pa.list_(pa.field("element", arrow_type(dtype.elementType), True))
    return _ARROW_SCALARS[type(dtype)]


def decoded_schema(extensions: bool = False, with_status: bool = False, keep=None) -> T.StructType:
    fields = [
        T.StructField("ingest_time", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("proto", fs.spark_type(fs.ROOT, extensions, keep), True),
    ]
    if with_status:
        fields.append(T.StructField("decode_status", T.StringType(), False))
    return T.StructType(fields)


def _slices(batch: pa.RecordBatch):
    """The rows of ``batch`` in slices bounded in rows and bytes; a single larger blob is a slice of its own."""
    lo, size = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column("data")).to_pylist()):
        if i > lo and (i - lo == _ROWS_PER_SLICE or size + (n or 0) > _BYTES_PER_SLICE):
            yield batch.slice(lo, i - lo)
            lo, size = i, 0
        size += n or 0
    if lo < batch.num_rows:
        yield batch.slice(lo)


def _decoder(extensions: bool, fill_defaults: bool, on_error: str, with_status: bool, keep=None):
    schema = decoded_schema(extensions, with_status, keep)
    pa_schema = pa.schema([pa.field(f.name, arrow_type(f.dataType), f.nullable) for f in schema.fields])

    def run(batches):
        from transit_lakehouse.functions.protobuf_codec import converter, parse_message, spread

        convert = converter(fs.ROOT, extensions, fill_defaults, keep)
        for batch in batches:
            for part in _slices(batch):
                parsed = [parse_message(blob.as_py()) for blob in part.column("data")]
                ok = [status == "ok" for status, _ in parsed]
                if on_error == "fail" and not all(ok):
                    bad = ok.index(False)
                    raise ValueError(f"feed blob of {part.column('source')[bad]} at {part.column('timestamp')[bad]} "
                                     f"is {parsed[bad][0]}")
                messages = convert([message for _, message in parsed if message is not None])
                if on_error == "drop":
                    part = part.filter(pa.array(ok, pa.bool_()))
                    parsed = [p for p in parsed if p[1] is not None]
                else:
                    messages = spread(messages, ok)
                if not parsed:
                    continue
                cols = [part.column("timestamp"), part.column("source"), messages]
                if with_status:
                    cols.append(pa.array([status for status, _ in parsed], pa.string()))
                yield pa.RecordBatch.from_arrays(cols, schema=pa_schema)

    return run, schema


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that has fewer splits than the cluster has cores.

    Decoding is CPU-bound Python, so a landed table of one or two row groups would
    otherwise decode in one task. Inputs with enough splits (any large table) are
    left as they are, so they are never shuffled before decoding.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def decode_feed(bronze: DataFrame, extensions: bool = False, fill_defaults: bool = False,
                on_error: str = "drop", with_status: bool = False, fields=None) -> DataFrame:
    """Blob to ``(ingest_time, source, proto)``, ``proto`` being a whole ``FeedMessage``.

    ``on_error``: ``'drop'`` leaves out blobs that are NULL, empty, unparsable or
    lack a required field; ``'null'`` keeps them with a NULL ``proto``; ``'fail'``
    raises. ``with_status`` adds ``decode_status`` (``ok``, ``null``, ``empty``,
    ``unparsable``, ``incomplete``). ``fill_defaults`` reads declared proto2
    defaults for unset fields of present messages. ``fields`` lists dotted paths
    below ``FeedMessage`` (``entity.vehicle.stop_id``) to decode only those: the
    optimizer cannot prune columns through this Python stage, so callers that
    need a few fields say so here; the blob is still checked whole.
    """
    if on_error not in ("drop", "null", "fail"):
        raise ValueError("on_error must be 'drop', 'null' or 'fail'")
    ship_package(bronze.sparkSession)
    run, schema = _decoder(extensions, fill_defaults, on_error, with_status, fs.keep_tree(fields))
    source = F.col("source") if "source" in bronze.columns else F.lit(None).cast("string")
    inputs = bronze.select(F.col("data"), source.alias("source"), F.col("timestamp").cast("string"))
    return spread_small_input(inputs).mapInArrow(run, schema)


def classify_blobs(bronze: DataFrame) -> DataFrame:
    """Every bronze row with its ``decode_status`` class; the message itself is not kept."""
    ship_package(bronze.sparkSession)
    out = T.StructType([
        T.StructField("data", T.BinaryType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("class", T.StringType(), False),
    ])

    def run(batches):
        from transit_lakehouse.functions.protobuf_codec import message_class

        cls = message_class()
        for batch in batches:
            classes = []
            for blob in (value.as_py() for value in batch.column("data")):
                if blob is None:
                    classes.append("null")
                elif len(blob) == 0:
                    classes.append("empty")
                else:
                    msg = cls()
                    try:
                        msg.ParseFromString(blob)
                    except Exception:
                        classes.append("unparsable")
                        continue
                    classes.append("ok" if msg.IsInitialized() else "incomplete")
            yield pa.RecordBatch.from_arrays(
                [batch.column("data"), batch.column("source"), batch.column("timestamp"),
                 pa.array(classes, pa.string())],
                names=["data", "source", "timestamp", "class"])

    return spread_small_input(bronze.select("data", "source", F.col("timestamp").cast("string"))).mapInArrow(
        run, out)
