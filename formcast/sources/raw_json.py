"""Folders of saved API documents, read into the three response tables.

For stores that keep each API response as its own JSON document instead of in the
crawler's tables:

* ``<root>/bootstrap/league_id=<n>/*.json`` -- game-state documents
  (``elements``, ``teams``, ``events``); teams and events are kept as JSON text;
* ``<root>/summaries/player_id=<id>/*.json`` -- player-summary documents
  (``history``); the player id comes from the folder, i.e. from the request;
* ``<root>/fixtures/league_id=<n>/*.json`` -- fixture lists (a top-level array),
  kept as text so that a cut-short document is quarantined rather than dropped.

A saved document is a successful response (status 200). Its fetch time is the
file's modification time, and its response id a 64-bit hash of its path, so the
same tables come out of every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast import schemas
from formcast.sources.responses import ResponseStore

_BOOTSTRAP_DOC = T.StructType(
    [
        T.StructField("elements", T.ArrayType(schemas.BOOTSTRAP_ELEMENT)),
        T.StructField("teams", T.ArrayType(T.StringType())),
        T.StructField("events", T.ArrayType(T.StringType())),
        T.StructField("league_id", T.LongType()),
    ]
)

_SUMMARY_DOC = T.StructType(
    [
        T.StructField("history", T.ArrayType(schemas.HISTORY_ELEMENT)),
        T.StructField("player_id", T.LongType()),
    ]
)


def _file_columns() -> list:
    return [
        F.xxhash64(F.col("_metadata.file_path")).alias("_doc_id"),
        F.col("_metadata.file_modification_time").alias("_fetched_at"),
    ]


def read_bootstrap_documents(spark: SparkSession, path: str) -> DataFrame:
    """Game-state documents that list players; a cut-short one would empty its league."""
    docs = spark.read.schema(_BOOTSTRAP_DOC).option("multiLine", True).json(path).where(F.col("elements").isNotNull())
    return docs.select("*", *_file_columns()).select(
        F.col("_doc_id").alias("snapshot_id"),
        "league_id",
        F.col("_fetched_at").alias("fetched_at"),
        "elements",
        "teams",
        "events",
    )


def read_summary_documents(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.schema(_SUMMARY_DOC).option("multiLine", True).json(path)
    return docs.select("*", *_file_columns()).select(
        "player_id",
        F.col("_fetched_at").alias("fetched_at"),
        F.lit(200).alias("status"),
        "history",
    )


def read_fixture_documents(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.schema("value STRING, league_id BIGINT").option("wholetext", True).text(path)
    return docs.select("*", *_file_columns()).select(
        F.col("_doc_id").alias("feed_id"),
        "league_id",
        F.col("_fetched_at").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )


def open_document_store(spark: SparkSession, root: str) -> ResponseStore:
    """The three response tables of a folder of saved documents."""
    base = root.rstrip("/")
    return ResponseStore(
        summaries=read_summary_documents(spark, f"{base}/summaries"),
        snapshots=read_bootstrap_documents(spark, f"{base}/bootstrap"),
        feeds=read_fixture_documents(spark, f"{base}/fixtures"),
    )
