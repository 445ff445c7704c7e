"""Corpus jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegap.llm import chunk_encoding, merkle, minhash, nearest, packing, quality, repeats, secrets, simhash, token_files
from tonegap.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(file_name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of every document stand in training sequences of 2048 tokens?"""
    documents = _table(spark, tables_dir, "documents")
    return packing.pack_documents(documents, _tokenizer("byte_bpe_50k.json"), capacity=2048, end_id=0)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tokens does every document have, and does decoding give its text back?"""
    return chunk_encoding.encode_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list, from them, where each document starts and its checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of one another, by fingerprints of three-word shingles?"""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words_a_shingle=3)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least 85% of their five-word shingles, and which of each group stays?"""
    return minhash.similar_documents(_table(spark, tables_dir, "documents"), similarity=0.85, words_a_shingle=5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document remains once passages of 100 bytes that occur earlier are gone?"""
    trimmed = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return trimmed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and other random strings?"""
    documents = _table(spark, tables_dir, "documents")
    model = secrets.train_model(secrets.labelled_samples(documents))
    return secrets.secret_digests(secrets.find_secrets(documents.select("doc_id", "text"), model))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like are each document, its edited version and the document after it, by their hash trees?"""
    return merkle.edited_fingerprints(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which 20 vectors are nearest to each twentieth one?"""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document, judged by a model that has not seen the labels of a fifth of them?"""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = quality.train_quality_model(documents, labels.where(~held_out))
    scored = quality.score_quality(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
