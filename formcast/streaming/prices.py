"""Announce changes of players' prices as game-state snapshots arrive, each change once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from formcast.operators.bootstrap import scan_bootstrap
from formcast.sources.responses import stream_table

LISTING = "player_id long, league_id long, snapshot_id long, at long, previous_cost int, now_cost int"
LAST_SEEN = "at long, snapshot_id long, now_cost int"
ALERTS = "player_id long, league_id long, snapshot_id long, fetched_at timestamp, previous_cost int, now_cost int, change int"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The price changes among a player's new listings, continuing from the last one seen."""
    rows = pd.concat(batches).sort_values(["at", "snapshot_id", "element_pos"]).drop_duplicates("snapshot_id")
    previous = None
    if state.exists:
        at, snapshot, previous = state.get
        rows = rows[(rows["at"] > at) | ((rows["at"] == at) & (rows["snapshot_id"] > snapshot))]
    if rows.empty:
        return
    newest = rows.iloc[-1]
    state.update((int(newest["at"]), int(newest["snapshot_id"]), int(newest["now_cost"])))
    rows = rows.assign(previous_cost=rows["now_cost"].shift(fill_value=rows["now_cost"].iloc[0] if previous is None else previous))
    yield rows.loc[rows["previous_cost"] != rows["now_cost"], ["player_id", "league_id", "snapshot_id", "at", "previous_cost", "now_cost"]]


def price_alerts(snapshots: DataFrame) -> DataFrame:
    """A stream of the changes in players' listed prices.

    The state holds one row per player. The first listing in a snapshot counts; listings
    without a price are skipped, and so are snapshots older than the player's last one.
    """
    listed = scan_bootstrap(snapshots).where(F.col("now_cost").isNotNull() & F.col("player_id").isNotNull())
    listed = listed.select("player_id", "league_id", "snapshot_id", "element_pos", "now_cost", F.unix_micros("fetched_at").alias("at"))
    changed = listed.groupBy("player_id").applyInPandasWithState(_follow, LISTING, LAST_SEEN, "append", GroupStateTimeout.NoTimeout)
    return changed.select(
        "player_id", "league_id", "snapshot_id", F.timestamp_micros("at").alias("fetched_at"),
        "previous_cost", "now_cost", (F.col("now_cost") - F.col("previous_cost")).alias("change"),
    )


def start_price_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append alerts to the folder ``table``; a restarted stream goes on where ``checkpoint`` ends."""
    snapshots = stream_table(spark, source_dir, "bootstrap_snapshots", max_files_per_trigger)
    writer = price_alerts(snapshots).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(table)
