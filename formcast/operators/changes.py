"""What changed between stored responses: players' clubs and prices, and published points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.bootstrap import scan_bootstrap
from formcast.operators.summaries import is_usable


def player_timeline(snapshots: DataFrame) -> DataFrame:
    """Each player's club, position, price and availability, one row per period without change.

    A period is a run of consecutive snapshots of a league that list the player alike; it
    ends with the league's next snapshot, or is open. Of snapshots with equal fetch times
    the one with the greatest id counts, and of repeated listings the first.
    """
    crawls = snapshots.groupBy("league_id", "fetched_at").agg(F.max("snapshot_id").alias("snapshot_id"))
    order = Window.partitionBy("league_id").orderBy("fetched_at")
    crawls = crawls.select("snapshot_id", F.row_number().over(order).alias("crawl"), F.lead("fetched_at").over(order).alias("next_at"))
    listed = scan_bootstrap(snapshots).where(F.col("player_id").isNotNull())
    state = F.struct("team", "element_type", "now_cost", "status")
    states = listed.groupBy("league_id", "player_id", "snapshot_id", "fetched_at").agg(F.min_by(state, "element_pos").alias("state"))
    series = Window.partitionBy("league_id", "player_id").orderBy("crawl")
    continued = (F.lag("crawl").over(series) == F.col("crawl") - 1) & F.lag("state").over(series).eqNullSafe(F.col("state"))
    runs = states.join(crawls, "snapshot_id").withColumn("starts", F.when(continued, 0).otherwise(1))
    periods = runs.withColumn("period", F.sum("starts").over(series)).groupBy("league_id", "player_id", "period")
    return periods.agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "crawl").alias("valid_to"), F.first("state").alias("s")
    ).select(
        "league_id", "player_id", "valid_from", "valid_to",
        F.col("s.team").alias("team_id"), F.col("s.element_type").alias("position"), "s.now_cost", "s.status",
    )


def points_corrections(summaries: DataFrame) -> DataFrame:
    """Every change of a match's published points between consecutive responses of a player.

    A player who is polled all day has many responses, so these are compared within periods
    of four weeks first; across periods only the first and last of each are. The listed
    matches are divided by match and period once, which serves all steps within a period.
    """
    period = F.floor(F.unix_seconds("fetched_at") / (28 * 86_400)).cast("int").alias("period")
    listed = summaries.where(is_usable()).select("player_id", "fetched_at", period, F.posexplode("history").alias("pos", "m"))
    match = ["player_id", "fixture"]
    published = (
        listed.where(F.col("m.fixture").isNotNull() & F.col("m.total_points").isNotNull())
        .select("player_id", "fetched_at", "period", "pos", "m.fixture", F.col("m.total_points").alias("points"), F.col("m.round").alias("gameweek"))
        .repartition(*match, "period")
        .groupBy(*match, "period", "fetched_at")
        .agg(F.max_by(F.struct("fetched_at", "points", "gameweek"), "pos").alias("now"))
    )
    within = Window.partitionBy(*match, "period").orderBy("fetched_at")
    same_period = published.select(*match, "now", F.lag("now").over(within).alias("before"))
    periods = published.groupBy(*match, "period").agg(F.min_by("now", "fetched_at").alias("now"), F.max_by("now", "fetched_at").alias("last"))
    next_period = periods.select(*match, "now", F.lag("last").over(Window.partitionBy(*match).orderBy("period")).alias("before"))
    return same_period.unionByName(next_period).where(F.col("now.points") != F.col("before.points")).select(
        *match,
        F.col("now.fetched_at").alias("corrected_at"),
        F.col("before.fetched_at").alias("previous_at"),
        "now.gameweek",
        F.col("before.points").alias("old_points"),
        F.col("now.points").alias("new_points"),
    )
