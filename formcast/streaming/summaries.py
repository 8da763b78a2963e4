"""Keep each player's current match rows up to date from a stream of summaries,
and merge new summaries into a stored history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.summaries import explode_history, latest_usable_responses
from formcast.session import materialize
from formcast.sources.responses import stream_table
from formcast.streaming.tables import add_version, read_state

STATE = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("match_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("total_points", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("was_home", T.BooleanType()),
        T.StructField("opponent_team", T.LongType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("clean_sheets", T.IntegerType()),
    ]
)

MATCH_COLUMNS = STATE.fieldNames()
KEY, VERSION = "player_id", ["fetched_at"]


def state_rows(responses: DataFrame) -> DataFrame:
    """Match rows of the given responses plus one marker row (null ``match_seq``)
    per player recording the response in use, also for an empty history."""
    rows = explode_history(responses).select(*MATCH_COLUMNS)
    marker = responses.select(
        "player_id",
        F.lit(None).cast("long").alias("match_seq"),
        "fetched_at",
        *[F.lit(None).cast(STATE[c].dataType).alias(c) for c in MATCH_COLUMNS[3:]],
    )
    return rows.unionByName(marker)


def merge_summaries(spark: SparkSession, new_summaries: DataFrame, table: str) -> None:
    """Merge responses into the state table by player.

    A player is replaced when the newest usable response among ``new_summaries`` is
    strictly newer than the one in use; all their rows are replaced, so rows may
    change or disappear. Other players are untouched, and re-running the same merge
    changes nothing.
    """
    state = read_state(spark, table, STATE, KEY, VERSION)
    in_use = state.where(F.col("match_seq").isNull()).select("player_id", F.col("fetched_at").alias("in_use_at"))
    newer = (
        latest_usable_responses(new_summaries)
        .join(in_use, "player_id", "left")
        .where(F.col("in_use_at").isNull() | (F.col("fetched_at") > F.col("in_use_at")))
        .select("player_id", "fetched_at", "history")
    )
    add_version(state_rows(materialize(newer)), table, KEY, VERSION)


def read_history_table(spark: SparkSession, table: str) -> DataFrame:
    return read_state(spark, table, STATE, KEY, VERSION).where(F.col("match_seq").isNotNull()).select(*MATCH_COLUMNS)


def start_summary_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    src = stream_table(spark, source_dir, "element_summaries", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_summaries(batch.sparkSession, batch, table)

    writer = src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
