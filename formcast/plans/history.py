"""The history build job: stored responses to the flat player-by-match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.bootstrap import current_players
from formcast.operators.summaries import build_history, failed_summary_fetches
from formcast.session import store_columns
from formcast.schemas import HISTORY
from formcast.sources.history_csv import read_history_csv, write_history_csv
from formcast.sources.responses import ResponseStore
from formcast.sources.tables import write_table


def history_from_store(store: ResponseStore) -> DataFrame:
    """The history, computed lazily from the stored responses."""
    return build_history(store.summaries, current_players(store.snapshots))


def stored_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history computed from the responses and stored once.

    Feature jobs read the history several times (windows, club strengths,
    imputation means); storing it keeps the latest-response aggregation from
    running once per branch.
    """
    return store_columns(history_from_store(ResponseStore.open(spark, source_dir)))


def load_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """The history for the feature jobs.

    With ``history_path`` the saved history is read back (a Parquet table, or the CSV
    folder when the path ends in ``csv``) with its declared schema; otherwise it is
    computed from the responses and stored.
    """
    if not history_path:
        return stored_history(spark, source_dir)
    if history_path.rstrip("/").endswith("csv"):
        return read_history_csv(spark, history_path)
    return spark.read.schema(HISTORY).parquet(history_path)


def run_build_history(spark: SparkSession, source_dir: str, output_dir: str) -> int:
    """Build and save the history; return its row count.

    Writes ``<output_dir>/player_history`` (Parquet, overwritten), the same rows as
    ``<output_dir>/player_history_csv`` (CSV with a header, quotes doubled) and the
    unusable summary responses to ``<output_dir>/quarantine/failed_summary_fetches``.
    """
    store = ResponseStore.open(spark, source_dir)
    history = history_from_store(store)
    out = output_dir.rstrip("/")
    write_table(history, f"{out}/player_history")
    saved = spark.read.parquet(f"{out}/player_history")
    write_history_csv(saved, f"{out}/player_history_csv")
    write_table(failed_summary_fetches(store.summaries), f"{out}/quarantine/failed_summary_fetches")
    return saved.count()
