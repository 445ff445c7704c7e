"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result to the shared work folder and hands the reread table on, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.llm import packing, quality, repeats, secrets, simhash
from tonegap.sinks.tables import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, gives a score of 0.3 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = quality.train_quality_model(docs, labels)
    return quality.score_quality(docs, weights).where("score >= 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id come last.

    Documents are told apart by id and text, so different texts under one id,
    or under none, all stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), words_a_shingle=3)
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = keyed.select("_key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = ids.join(groups, "_key").groupBy("component_id").agg(F.min(order)["_key"].alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that an earlier text has.

    Earlier means a smaller id.  A character that a passage's edge cuts in two
    goes with it.
    """
    trimmed = repeats.remove_repeats(docs, length=100, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return trimmed.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mask."""
    model = secrets.train_model(secrets.labelled_samples(docs))
    masked = secrets.redact(secrets.find_secrets(docs, model))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
