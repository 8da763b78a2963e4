"""Player-summary responses: choosing the authoritative response and flattening it.

``element_summaries`` is the largest table and is skewed: a monitoring probe polls
one player all season, so one key can hold a large share of all rows. Every step
here therefore groups with partial (map-side) aggregation, which collapses a hot
key to one row per map task before the shuffle, and never gathers a player's
responses into one task with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators.bootstrap import current_snapshots, project_players
from formcast.schemas import HISTORY_COLUMNS

PLAYER_BUCKETS = 1 << 18


def is_usable() -> Column:
    """A response is usable when it succeeded and carries a history (maybe empty)."""
    # One field of the history is as null as the whole, and quicker to read.
    return (F.col("status") == 200) & F.col("history.fixture").isNotNull()


def without_superseded(usable: DataFrame, buckets: int = PLAYER_BUCKETS) -> DataFrame:
    """``usable`` responses without most of those that a newer one of the same player replaces.

    Players are hashed into buckets. What is older than the newest response of every player
    in its bucket goes before histories are sorted or shuffled. The times are read without
    the histories, and however many players there are, at most one row per bucket is broadcast.
    """
    bucket = F.pmod(F.xxhash64("player_id"), F.lit(buckets))
    newest = usable.groupBy("player_id").agg(F.max("fetched_at").alias("newest"))
    needed = newest.groupBy(bucket.alias("_bucket")).agg(F.min("newest").alias("_needed"))
    kept = usable.join(F.broadcast(needed), bucket == F.col("_bucket")).where(F.coalesce(F.col("fetched_at") >= F.col("_needed"), F.lit(True)))
    return kept.select(*usable.columns)


def latest_usable_responses(summaries: DataFrame) -> DataFrame:
    """Each player's newest usable response: ``player_id, fetched_at, history``.

    Rows equal in ``player_id`` and ``fetched_at`` are copies, so any of them will do.
    ``max_by`` aggregates partially on the map side; arrival order and late rows do
    not matter.
    """
    return (
        without_superseded(summaries.where(is_usable()))
        .groupBy("player_id")
        .agg(F.max_by(F.struct("fetched_at", "history"), "fetched_at").alias("r"))
        .select("player_id", "r.fetched_at", "r.history")
    )


def latest_player_summaries(summaries: DataFrame) -> DataFrame:
    """Summary of the authoritative response per player: match count and last round."""
    latest = latest_usable_responses(summaries)
    return latest.select(
        "player_id",
        "fetched_at",
        F.size("history").cast("int").alias("n_matches"),
        F.array_max(F.transform("history", lambda m: m["round"])).alias("max_round"),
    )


def failed_summary_fetches(summaries: DataFrame) -> DataFrame:
    """Unusable responses (failed, or no history), once each, and whether a later
    usable response of the same player replaced them.

    Both sides of the join are reduced first: distinct failures, and one row per
    player with the time of its newest usable response.
    """
    failed = (
        summaries.where(~is_usable())
        .select("player_id", "fetched_at", "status")
        .dropDuplicates(["player_id", "fetched_at"])
    )
    newest_ok = (
        summaries.where(is_usable())
        .groupBy("player_id")
        .agg(F.max("fetched_at").alias("newest_usable_at"))
    )
    return failed.join(newest_ok, "player_id", "left").select(
        "player_id",
        "fetched_at",
        "status",
        F.coalesce(F.col("newest_usable_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def fetch_health(summaries: DataFrame) -> DataFrame:
    """Crawl health per UTC day: stored responses, usable ones, failures, and how
    many failures a later usable response of the same player recovered.

    Copies count once. The day is computed from epoch microseconds, so it does not
    depend on the session time zone. Both sides of the recovery join are keyed by
    (player, fetch time), which spreads a hot player over many tasks.
    """
    responses = summaries.select("player_id", "fetched_at", is_usable().alias("usable")).dropDuplicates(
        ["player_id", "fetched_at"]
    )
    recovered = failed_summary_fetches(summaries).select("player_id", "fetched_at", "recovered")
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        responses.join(recovered, ["player_id", "fetched_at"], "left")
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count(F.when(F.col("usable"), F.lit(1))).alias("n_usable"),
            F.count(F.when(~F.col("usable"), F.lit(1))).alias("n_failed"),
            F.count(F.when(F.col("recovered"), F.lit(1))).alias("n_recovered"),
        )
        .withColumn("failure_share", F.col("n_failed") / F.col("n_responses"))
    )


MATCH_FIELDS = [
    ("round", "gameweek"),
    ("total_points", "total_points"),
    ("minutes", "minutes"),
    ("was_home", "was_home"),
    ("opponent_team", "opponent_team"),
    ("goals_scored", "goals_scored"),
    ("assists", "assists"),
    ("clean_sheets", "clean_sheets"),
    ("fixture", "fixture"),
    ("kickoff_time", "kickoff_time"),
    ("bonus", "bonus"),
    ("value", "value"),
]


def explode_history(responses: DataFrame) -> DataFrame:
    """One row per history element of the given responses; ``match_seq`` is the
    element's 0-based position. Elements keep feed order and are not deduplicated."""
    rows = responses.select("player_id", "fetched_at", F.posexplode("history").alias("match_seq", "m"))
    return rows.select(
        "player_id",
        F.col("match_seq").cast("long").alias("match_seq"),
        "fetched_at",
        *[F.col(f"m.{src}").alias(dst) for src, dst in MATCH_FIELDS],
    )


def scan_player_history(summaries: DataFrame) -> DataFrame:
    """Every stored response's history, one row per element, copies and superseded
    responses included; ``status`` is kept so callers can tell responses apart.
    The player id comes from the request, not the body. Null or empty histories give
    no rows."""
    rows = summaries.select("player_id", "fetched_at", "status", F.posexplode("history").alias("match_seq", "m"))
    return rows.select(
        "player_id",
        "fetched_at",
        "status",
        F.col("match_seq").cast("long").alias("match_seq"),
        *[F.col(f"m.{src}").alias(dst) for src, dst in MATCH_FIELDS],
    )


def flatten_history(summaries: DataFrame) -> DataFrame:
    """Explode each player's latest usable response into one row per match."""
    return explode_history(latest_usable_responses(summaries))


def build_history(summaries: DataFrame, players: DataFrame) -> DataFrame:
    """The flat player-by-match history.

    Match rows of current players only, stamped with today's name, position and club
    (``players`` is the current player table). Players without a usable response or
    with an empty history get no rows. The join is left to the planner: AQE
    broadcasts the player table when its measured size allows, and otherwise
    shuffles both sides on ``player_id``.
    """
    return stamp_players(flatten_history(summaries), players)


def stamp_players(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Match rows of the given players, with each one's name, position and club."""
    return matches.join(project_players(players), "player_id", "inner").select(*HISTORY_COLUMNS)


def first_listed_player(snapshots: DataFrame) -> Column:
    """Scalar: the first listed player of the current snapshot of the smallest league."""
    cur = current_snapshots(snapshots)
    smallest = cur.select(F.min("league_id")).scalar()
    return cur.where(F.col("league_id") == smallest).select(F.get(F.col("elements"), 0)["id"]).scalar()


def player_history_preview(
    summaries: DataFrame, players: DataFrame, player_id: int | Column, n_first: int = 3
) -> DataFrame:
    """One player's match count and first ``n_first`` matches in feed order.

    The player filter sits on the grouping key, so Catalyst pushes it below the
    aggregation and into the scan.
    """
    pid = player_id if isinstance(player_id, Column) else F.lit(player_id)
    one = summaries.where(F.col("player_id") == pid)
    latest = latest_usable_responses(one)
    names = players.select(
        F.col("id").alias("player_id"),
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("second_name", F.lit(""))).alias("player_name"),
    )
    first = latest.select(
        "player_id",
        F.size("history").cast("int").alias("n_matches"),
        F.posexplode(F.slice("history", 1, n_first)).alias("match_seq", "m"),
    )
    return first.join(names, "player_id", "left").select(
        "player_id",
        F.col("match_seq").cast("long").alias("match_seq"),
        "player_name",
        "n_matches",
        F.col("m.round").alias("gameweek"),
        F.col("m.total_points").alias("total_points"),
        F.col("m.minutes").alias("minutes"),
        F.col("m.opponent_team").alias("opponent_team"),
    )
