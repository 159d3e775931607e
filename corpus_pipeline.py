"""From raw documents to token ids for language-model training, in five stages.

Each stage takes all that the one before kept, as written to Parquet, and returns the columns of
``documents``; the last returns token ids. Documents with NULL or empty texts pass every stage that their
score allows, as near-duplicates of each other; of repeated rows one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewledger.llm import bpe, decontamination, personal_data, quality, simhash
from brewledger.llm.storage import stored, unused


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = quality.train(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    score = unused(docs, "score")
    return quality.score(docs, weights, score).where(F.col(score) >= 0.3).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, and a digest of the bytes that they decode to."""
    decoded = bpe.encode_and_decode(docs, bpe.read_vocabulary())
    return decoded.select("doc_id", "ids", F.sha2("octets", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_items", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written and read again before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
