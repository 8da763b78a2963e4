"""Keep each league's latest valid fixture list current from a stream of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.fixtures import FIXTURE_COLUMNS, explode_fixtures, invalid_fixture_feeds, latest_valid_feed_keys
from formcast.sources.responses import stream_table
from formcast.streaming.tables import add_version, read_state, replace_partitions

STATE = T.StructType(
    [
        T.StructField("fixture_seq", T.IntegerType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("feed_fetched_at", T.TimestampType()),
        T.StructField("fixture_id", T.LongType()),
        T.StructField("event", T.IntegerType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("kickoff_time", T.TimestampType()),
        T.StructField("team_h", T.LongType()),
        T.StructField("team_a", T.LongType()),
        T.StructField("team_h_score", T.IntegerType()),
        T.StructField("team_a_score", T.IntegerType()),
        T.StructField("league_id", T.LongType()),
    ]
)


KEY, VERSION = "league_id", ["feed_fetched_at", "feed_id"]


def apply_fixture_batch(batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Apply one batch of feeds: quarantine invalid ones, replace leagues with newer lists.

    A league whose newest valid list is empty keeps one marker row (null
    ``fixture_seq``) so its version is remembered.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        bad = invalid_fixture_feeds(batch).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(bad, quarantine, "batch_id")
        cand = latest_valid_feed_keys(batch)
        # Versions in use: marker rows of the batch's leagues only.
        current = (
            read_state(spark, table, STATE, KEY, VERSION)
            .join(cand.select("league_id"), "league_id", "left_semi")
            .where(F.col("fixture_seq").isNull())
            .groupBy("league_id")
            .agg(F.max(F.struct("feed_fetched_at", "feed_id")).alias("cur"))
        )
        newer = cand.join(current, "league_id", "left").where(
            F.col("cur").isNull() | (F.struct("fetched_at", "feed_id") > F.col("cur"))
        ).select("feed_id", F.col("fetched_at").alias("feed_fetched_at"), "league_id")
        winners = batch.join(newer.select("feed_id"), "feed_id", "left_semi")
        rows = explode_fixtures(winners).join(newer.drop("league_id"), "feed_id")
        marker = newer.select(
            "league_id", "feed_id", "feed_fetched_at", *[F.lit(None).cast(STATE[c].dataType).alias(c) for c in
                                                         ["fixture_seq", "fixture_id", "event", "finished", "kickoff_time",
                                                          "team_h", "team_a", "team_h_score", "team_a_score"]]
        )
        add_version(rows.unionByName(marker).select(*STATE.fieldNames()), table, KEY, VERSION)
    finally:
        batch.unpersist()


def read_fixtures_table(spark: SparkSession, table: str) -> DataFrame:
    """The current fixtures of every league, in the columns of the batch parser."""
    return read_state(spark, table, STATE, KEY, VERSION).where(F.col("fixture_seq").isNotNull()).select(*FIXTURE_COLUMNS)


def start_fixture_stream(spark: SparkSession, source_dir: str, table: str, quarantine: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; with ``available_now`` it stops once every stored feed is applied."""
    feeds = stream_table(spark, source_dir, "fixture_feeds", max_files_per_trigger)
    writer = feeds.writeStream.foreachBatch(lambda df, i: apply_fixture_batch(df, table, quarantine, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
