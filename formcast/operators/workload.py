"""How much each player had played shortly before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def match_workload(matches: DataFrame, days: int = 14) -> DataFrame:
    """Minutes and appearances in the ``days`` before each match, and the days since the last appearance.

    ``matches`` has one row per match of a player (``player_id``, ``fixture``, ``gameweek``,
    ``kickoff_time``, ``minutes``). The period starts exactly ``days`` days before kick-off and
    excludes matches that kick off at the same time. Missing minutes count as none; a match
    without a kick-off time has no place in the order and is left out.
    """
    at = F.unix_seconds("kickoff_time")
    player = Window.partitionBy("player_id").orderBy("_at")
    recent = player.rangeBetween(-days * DAY, -1)
    earlier = player.rangeBetween(Window.unboundedPreceding, -1)
    appeared = F.col("minutes") > 0
    return matches.where(F.col("kickoff_time").isNotNull()).withColumn("_at", at).select(
        "player_id", "fixture", "gameweek", "kickoff_time", "minutes",
        F.coalesce(F.sum("minutes").over(recent), F.lit(0)).cast("long").alias("recent_minutes"),
        F.count(F.when(appeared, 1)).over(recent).alias("recent_appearances"),
        ((F.col("_at") - F.max(F.when(appeared, F.col("_at"))).over(earlier)) / DAY).alias("rest_days"),
    )
