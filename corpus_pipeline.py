"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last
return the columns of ``documents``; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.llm import languages, near_copies, packing, repeats, secrets
from waiverwire.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; a missing ``lang`` is filled in, with ``und`` where no document names a language."""
    own = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("text", "lang")})  # no name of the result's
    found = languages.identify(own, languages.fit_languages(docs)).where("score > 0")  # only texts without letters have 0
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *[F.col(c if c in own.columns else f"own_{c}").alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id, once.

    Near copies share at least 80 % of their runs of five words, which also finds texts edited in several places.
    Documents without an id stay: nothing tells which of them to prefer.
    """
    groups = near_copies.near_copies(docs, size=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    with_id = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return with_id.select(*docs.columns).union(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return repeats.remove_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
