"""The corpus operators with production parameters, over the tables of one folder.

Each job takes a SparkSession and a folder that holds ``documents.parquet`` and, where named,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, and returns its whole result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, decontamination, katz, licences, personal_data, phrases, piece_bpe, quality, secrets, sharding,
               simhash, weighted_sampling, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes they decode to."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, with a fifth of the labels held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = quality.held_out(F.col("doc_id"))
    scored = quality.score(docs.select("doc_id", "text"), quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item's shingles they hold."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id it is linked to."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's e-mail addresses, IP addresses, card and phone numbers."""
    return personal_data.span_lists(_table(spark, data_dir, "documents"))


def weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weighted fingerprint, and how it changes with an edit."""
    return weighted_sampling.edited_likeness(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes; equal texts stay together."""
    placed = sharding.shard(_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, with a seventh of the documents held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return katz.score(_table(spark, data_dir, "documents"), held_out)


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices by family."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's passwords, access keys and other secrets."""
    return secrets.secret_spans(_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_bpe.round_trip_digests(_table(spark, data_dir, "documents"), piece_bpe.read_model())


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of 2 to 3 words that stick together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four leading components, with unit variance and no correlation.

    A deviation too large for a long is NULL.
    """
    white = whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
