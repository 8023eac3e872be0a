"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the columns of
``documents``: ``doc_id, text, lang, source, n_chars``. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from transit_lakehouse.llm import language, minhash, packing, surrogates
from transit_lakehouse.llm.queries import surrogate_key
from transit_lakehouse.llm.tokens import tokenizer_file
from transit_lakehouse.session import new_work_dir

#: Documents of which no language knows this share of n-grams are in none of the languages.
LEAST_KNOWN = 0.2


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or text go.

    The document's own label isn't looked at, so a missing or wrong one costs no document.
    """
    found = language.identify_languages(docs, language.learn_languages(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_KNOWN)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows go too.

    Documents without id get one from their text for the comparison, above all usual ids.
    """
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), from_text))
    kept = minhash.near_duplicates(named, words=5, percent=80, id_col="_id").where("kept").select("_id")
    return named.join(kept, "_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return (surrogates.replace_personal_data(docs, surrogate_key(spark))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 2048)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``documents``, each stage stored before the next reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
