"""Keep the current player table up to date from a stream of game-state snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.bootstrap import current_snapshot_keys, scan_bootstrap
from formcast.sources.responses import stream_table
from formcast.streaming.tables import add_version, read_state

STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("second_name", T.StringType()),
        T.StructField("element_type", T.IntegerType()),
        T.StructField("team", T.LongType()),
        T.StructField("now_cost", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
    ]
)

KEY, VERSION = "league_id", ["fetched_at", "snapshot_id"]
PLAYER_COLUMNS = ["id", "first_name", "second_name", "element_type", "team", "now_cost", "league_id", "fetched_at"]


def apply_snapshot_batch(batch: DataFrame, table: str) -> None:
    """Replace a league's players when the batch holds a newer snapshot of it.

    Players who left disappear with the replacement. A marker row (null ``id``)
    records the snapshot in use, also for a snapshot that lists nobody.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        cand = current_snapshot_keys(batch)
        # Versions in use: marker rows of the batch's leagues only.
        current = (
            read_state(spark, table, STATE, KEY, VERSION)
            .join(cand.select("league_id"), "league_id", "left_semi")
            .where(F.col("id").isNull())
            .groupBy("league_id")
            .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("cur"))
        )
        newer = (
            cand
            .join(current, "league_id", "left")
            .where(F.col("cur").isNull() | (F.struct("fetched_at", "snapshot_id") > F.col("cur")))
            .select("snapshot_id", "league_id", "fetched_at")
        )
        listed = scan_bootstrap(batch.join(newer.select("snapshot_id"), "snapshot_id", "left_semi"))
        first = listed.groupBy("player_id").agg(
            F.min_by(
                F.struct("first_name", "second_name", "element_type", "team", "now_cost", "fetched_at", "snapshot_id", "league_id"),
                "element_pos",
            ).alias("e")
        ).select(F.col("player_id").alias("id"), "e.*").where(F.col("id").isNotNull())
        marker = newer.select(
            F.lit(None).cast("long").alias("id"),
            *[F.lit(None).cast(STATE[c].dataType).alias(c) for c in ["first_name", "second_name", "element_type", "team", "now_cost"]],
            "fetched_at",
            "snapshot_id",
            "league_id",
        )
        add_version(first.unionByName(marker).select(*STATE.fieldNames()), table, KEY, VERSION)
    finally:
        batch.unpersist()


def read_players_table(spark: SparkSession, table: str) -> DataFrame:
    return read_state(spark, table, STATE, KEY, VERSION).where(F.col("id").isNotNull()).select(*PLAYER_COLUMNS)


def start_snapshot_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    snaps = stream_table(spark, source_dir, "bootstrap_snapshots", max_files_per_trigger)
    writer = snaps.writeStream.foreachBatch(lambda df, i: apply_snapshot_batch(df, table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
