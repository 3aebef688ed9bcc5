"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, is written as Parquet to the
shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language_id, mixing, near_duplicates, packing, repeated_passages
from tillroll.sources.storage import shared_dir

NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters go.

    When no document is labelled, all texts with a letter stay.
    """
    model = language_id.train_language_model(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (at least ``NEAR_PERCENT`` alike): that of the smallest id.

    Rows are told apart by id and text, so different texts under one id, or
    without an id, are judged each for itself.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_components(keyed.select(F.col("_row").alias("doc_id"), "text"), NEAR_PERCENT)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = keyed.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; what has no text left goes."""
    return repeated_passages.cut_repeats(docs).where(F.trim("text") != "").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their share of the mixture."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
