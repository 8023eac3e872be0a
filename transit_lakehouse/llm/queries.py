"""Jobs of ``(spark, data_dir)`` that run the training-data operators over whole tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.llm import (bpe_reuse, html_text, language, minhash, packing, scoring, sharding, surrogates,
                                   vector_dedup, vector_search, warc)
from transit_lakehouse.llm.tokens import tokenizer_file
from transit_lakehouse.session import new_work_dir

SHARDS = 24
SURROGATE_KEY = "spark.transit_lakehouse.surrogateKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts that each match the mixture of sources."""
    shards = sharding.interleaved_shards(_table(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels were never read, for measuring accuracy.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = _table(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(~held_out))
    return (language.identify_languages(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.95)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deduplicated archives of all pages hold, read back from them."""
    path, pages = new_work_dir(spark, "archives"), _table(spark, data_dir, "pages")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def surrogate_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.transit_lakehouse.surrogateKey``, or a new random one."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and where the surrogates are."""
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key(spark), keep=["doc_id", "text"])


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe_reuse.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from nine tenths of them.

    ``held_out`` marks the documents that nothing was learned from.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    scores = scoring.interpolated_scores(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
