"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, store_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents, so a lost executor costs no more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.llm import decontamination, language, near_duplicates, packing, secrets
from formcast.llm.reports import tokenizer_file
from formcast.session import scratch_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Drop documents without a main language."""
    return language.keep_identified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the store's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{store_dir}/benchmark.parquet"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, store_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place these in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("secrets", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply all stages to the store's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{store_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, store_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
