"""Scans over stored API responses.

A response store is a folder holding three tables, each written by the crawler:

* ``element_summaries``   -- one row per player-summary request
* ``bootstrap_snapshots`` -- one row per league and crawl (game state)
* ``fixture_feeds``       -- one row per league and crawl (fixture list)

Each table is Parquet (``<name>.parquet``, a file or a folder of part files) or
JSON lines (``<name>.json``). Both are read with the declared schemas of
``formcast.schemas``. A folder of saved API documents can stand in for the three
tables (``formcast.sources.raw_json``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from formcast import schemas

TABLES = {
    "element_summaries": schemas.ELEMENT_SUMMARIES,
    "bootstrap_snapshots": schemas.BOOTSTRAP_SNAPSHOTS,
    "fixture_feeds": schemas.FIXTURE_FEEDS,
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported response format: {fmt}")


def read_element_summaries(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(source_dir, "element_summaries", fmt), schemas.ELEMENT_SUMMARIES, fmt)


def read_bootstrap_snapshots(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(source_dir, "bootstrap_snapshots", fmt), schemas.BOOTSTRAP_SNAPSHOTS, fmt)


def read_fixture_feeds(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(source_dir, "fixture_feeds", fmt), schemas.FIXTURE_FEEDS, fmt)


@dataclass(frozen=True)
class ResponseStore:
    """The three response tables of one store, read lazily with declared schemas."""

    summaries: DataFrame
    snapshots: DataFrame
    feeds: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, fmt: str | None = None) -> "ResponseStore":
        """Open a store; ``fmt`` is ``parquet``, ``json`` or ``documents`` (folders of
        saved API documents, see ``formcast.sources.raw_json``), detected when omitted."""
        fmt = fmt or detect_format(spark, source_dir)
        if fmt == "documents":
            from formcast.sources.raw_json import open_document_store

            return open_document_store(spark, source_dir)
        return cls(
            summaries=read_element_summaries(spark, source_dir, fmt),
            snapshots=read_bootstrap_snapshots(spark, source_dir, fmt),
            feeds=read_fixture_feeds(spark, source_dir, fmt),
        )


def detect_format(spark: SparkSession, source_dir: str) -> str:
    """``parquet`` or ``json`` tables when present, else ``documents`` folders."""
    for fmt in ("parquet", "json"):
        if _exists(spark, table_path(source_dir, "element_summaries", fmt)):
            return fmt
    if _exists(spark, f"{source_dir.rstrip('/')}/summaries"):
        return "documents"
    return "parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored Parquet table as an append-only file stream.

    New part files that land in ``<source_dir>/<name>.parquet/`` (or, when the table
    is a single file, files named like it in ``source_dir``) become new micro-batches.
    """
    schema = TABLES[name]
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
