"""Game-state snapshots: listed players, clubs and the gameweek calendar.

Every crawl stores one game-state response per league. The *current* snapshot of a
league is its newest response (greatest ``fetched_at``, then greatest
``snapshot_id``); players listed only in older snapshots have left.

The current snapshot of each league is found from a one-row-per-league key table
(a small aggregate of two scalar columns) and a semi-join on ``snapshot_id``, so
the large ``elements`` arrays are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast import schemas


def scan_bootstrap(snapshots: DataFrame) -> DataFrame:
    """One row per listed element of every stored snapshot, repeats included.

    ``element_pos`` is the 0-based feed position. Strings are kept byte for byte.
    """
    return snapshots.select(
        "snapshot_id", "league_id", "fetched_at", F.posexplode("elements").alias("element_pos", "e")
    ).select(
        "snapshot_id",
        F.col("element_pos").cast("int").alias("element_pos"),
        "league_id",
        "fetched_at",
        F.col("e.id").alias("player_id"),
        "e.first_name",
        "e.second_name",
        "e.web_name",
        "e.element_type",
        "e.team",
        "e.now_cost",
        "e.status",
    )


def current_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """One row per league: the id and fetch time of its newest snapshot."""
    return (
        snapshots.groupBy("league_id")
        .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("k"))
        .select("league_id", F.col("k.snapshot_id").alias("snapshot_id"), F.col("k.fetched_at").alias("fetched_at"))
    )


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot row of every league."""
    keys = current_snapshot_keys(snapshots).select("snapshot_id")
    return snapshots.join(keys, "snapshot_id", "left_semi")


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The single newest snapshot over all leagues (they share one calendar)."""
    newest = snapshots.select(F.max(F.struct("fetched_at", "snapshot_id")).alias("k")).select("k.snapshot_id")
    return snapshots.where(F.col("snapshot_id") == newest.scalar())


def current_players(snapshots: DataFrame) -> DataFrame:
    """The current player table: elements of each league's newest snapshot.

    A player listed twice in that snapshot keeps the first listing. ``now_cost`` is
    the raw price in tenths of a million.
    """
    return first_listings(scan_bootstrap(current_snapshots(snapshots)))


def first_listings(listed: DataFrame) -> DataFrame:
    """One row per player of :func:`scan_bootstrap` rows: the first listing of the newest snapshot."""
    first = (
        listed.groupBy("player_id")
        .agg(
            F.min_by(
                F.struct("first_name", "second_name", "element_type", "team", "now_cost", "league_id", "fetched_at"),
                F.struct(-F.unix_micros("fetched_at"), "element_pos"),
            ).alias("e")
        )
    )
    return first.select(
        F.col("player_id").alias("id"),
        "e.first_name",
        "e.second_name",
        "e.element_type",
        "e.team",
        "e.now_cost",
        "e.league_id",
        "e.fetched_at",
    ).where(F.col("id").isNotNull())


def project_players(players: DataFrame) -> DataFrame:
    """Player attributes as stamped on every match row of the history.

    ``player_name`` is first name, one space, second name, both untouched (an empty
    first name leaves a leading space).
    """
    return players.select(
        F.col("id").alias("player_id"),
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("second_name", F.lit(""))).alias("player_name"),
        F.col("element_type").alias("position"),
        F.col("team").alias("team_id"),
    )


def bootstrap_teams(snapshots: DataFrame) -> DataFrame:
    """Clubs of every league, parsed from the ``teams`` JSON text of its current snapshot.

    Elements that are not objects with an integer id are skipped; an id listed twice
    keeps its first listing.
    """
    cur = current_snapshots(snapshots).select(
        "league_id", "fetched_at", F.posexplode("teams").alias("pos", "t")
    )
    parsed = cur.select("league_id", "fetched_at", "pos", F.from_json("t", schemas.TEAM_JSON).alias("j"))
    return (
        parsed.where(F.col("j.id").isNotNull())
        .groupBy(F.col("j.id").alias("team_id"))
        .agg(
            F.min_by(
                F.struct("league_id", "j.name", "j.short_name", "j.strength"),
                F.struct(-F.unix_micros("fetched_at"), "pos"),
            ).alias("e")
        )
        .select("team_id", "e.league_id", "e.name", "e.short_name", "e.strength")
    )


def bootstrap_gameweeks(snapshots: DataFrame) -> DataFrame:
    """The gameweek calendar from the ``events`` JSON text of the newest snapshot."""
    ev = newest_snapshot(snapshots).select(F.posexplode("events").alias("pos", "t"))
    parsed = ev.select("pos", F.from_json("t", schemas.GAMEWEEK_JSON).alias("j"))
    return (
        parsed.where(F.col("j.id").isNotNull())
        .groupBy(F.col("j.id").alias("gameweek"))
        .agg(F.min_by(F.struct("j.name", "j.deadline_time", "j.finished", "j.is_current", "j.is_next"), "pos").alias("e"))
        .select(
            "gameweek",
            "e.name",
            F.try_to_timestamp("e.deadline_time").alias("deadline_time"),
            "e.finished",
            "e.is_current",
            "e.is_next",
        )
    )


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Each change of a player's listed price between consecutive snapshots.

    A player's price series is their first listing in every stored snapshot with a
    non-null price, in fetch order (then snapshot id). A row is emitted where the
    price differs from the previous one, with both prices in tenths and the change.
    A player's series is bounded by the number of crawls, so the window over it is
    small; repeated responses repeat a price and so add no change.
    """
    listed = scan_bootstrap(snapshots).where(F.col("now_cost").isNotNull() & F.col("player_id").isNotNull())
    firsts = listed.groupBy("snapshot_id", "player_id").agg(
        F.min_by(F.struct("league_id", "fetched_at", "now_cost"), "element_pos").alias("e")
    ).select("player_id", "snapshot_id", "e.league_id", "e.fetched_at", "e.now_cost")
    series = Window.partitionBy("player_id").orderBy("fetched_at", "snapshot_id")
    with_prev = firsts.withColumn("previous_cost", F.lag("now_cost").over(series))
    return with_prev.where(F.col("previous_cost").isNotNull() & (F.col("previous_cost") != F.col("now_cost"))).select(
        "player_id",
        "league_id",
        "snapshot_id",
        "fetched_at",
        "previous_cost",
        "now_cost",
        (F.col("now_cost") - F.col("previous_cost")).alias("change"),
    )
