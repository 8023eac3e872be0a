"""Training shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.llm.common import ranked
from transit_lakehouse.session import checkpointed

#: Slices per source and of the final order; the rows of one slice are sorted in one task.
SLICES = 4096


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source") -> DataFrame:
    """Every document with its shard and place, so that each shard matches the mixture of sources.

    Rows are shuffled by a seeded hash within their source and get the fraction of the source
    that lies before them, each source starting at an offset of its own, so that the rows of many
    small sources spread over all shards too. Sorting all rows by that fraction interleaves the
    sources in proportion, and cutting the order into equal parts gives shards whose row counts
    differ by at most one, and which hold almost equal shares of every source.

    Returns ``id_col, size, text_crc32, source_col, shard, slot``: ``size`` is the text's UTF-8
    bytes plus 8, ``slot`` counts from 0 in each shard. A null text counts as empty, a null
    source is a source of its own, repeated rows are all kept, an empty table gives no rows, and
    other columns are ignored. Only these narrow columns are shuffled.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_group"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_shuffle"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    order = ["_shuffle", "_id", "text_crc32", "size"]
    by_hash = F.floor(F.shiftrightunsigned(F.col("_shuffle").bitwiseXOR(F.lit(-2**63)), 11) / (2.0**53 / SLICES))
    rows = ranked(rows, ["_group"], by_hash, order, "_rank")
    sizes = rows.groupBy("_group").agg(F.count("*").alias("_rows"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_group")), F.lit(1_000_003)) / 1_000_003
    rows = checkpointed(rows.join(sizes, "_group").withColumn("_part", (F.col("_rank") + offset) / F.col("_rows")))
    total = rows.count()
    rows = ranked(rows.withColumn("_all", F.lit(0)), ["_all"], F.floor(F.col("_part") * SLICES),
                  ["_part", "_group", *order], "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards))
    return (rows.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_place") - first).cast("long"))
            .select(F.col("_id").alias(id_col), "size", "text_crc32", F.col("_source").alias(source_col),
                    "shard", "slot"))
