"""Streaming and incremental jobs over a response store folder.

Each runs its stream (or merge) over every stored response into fresh tables under
the shared checkpoint folder and returns the resulting state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.session import scratch_path
from formcast.sources.responses import read_element_summaries
from formcast.streaming import fixtures, players, prices, summaries


def stream_fixture_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "fixture-stream")
    q = fixtures.start_fixture_stream(spark, source_dir, f"{root}/fixtures", f"{root}/quarantine", f"{root}/_checkpoint")
    q.awaitTermination()
    return fixtures.read_fixtures_table(spark, f"{root}/fixtures")


def stream_bootstrap_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "player-stream")
    q = players.start_snapshot_stream(spark, source_dir, f"{root}/players", f"{root}/_checkpoint")
    q.awaitTermination()
    return players.read_players_table(spark, f"{root}/players")


def stream_price_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "price-stream")
    q = prices.start_price_stream(spark, source_dir, f"{root}/alerts", f"{root}/_checkpoint")
    q.awaitTermination()
    return prices.read_alerts(spark, f"{root}/alerts")


def stream_player_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "summary-stream")
    q = summaries.start_summary_stream(spark, source_dir, f"{root}/history", f"{root}/_checkpoint")
    q.awaitTermination()
    return summaries.read_history_table(spark, f"{root}/history")


def upsert_player_history(spark: SparkSession, source_dir: str, cut=None) -> DataFrame:
    """Store the history of responses fetched before ``cut``, then merge the rest.

    ``cut`` defaults to the midpoint of the fetch times.
    """
    responses = read_element_summaries(spark, source_dir)
    if cut is None:
        cut = responses.select(
            F.timestamp_micros(((F.unix_micros(F.min("fetched_at")) + F.unix_micros(F.max("fetched_at"))) / 2).cast("long"))
        ).first()[0]
    table = f"{scratch_path(spark, 'history-upsert')}/history"
    before = responses.where(F.col("fetched_at") < F.lit(cut))
    after = responses.where(F.col("fetched_at") >= F.lit(cut))
    summaries.merge_summaries(spark, before, table)
    summaries.merge_summaries(spark, after, table)
    return summaries.read_history_table(spark, table)
