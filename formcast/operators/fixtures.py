"""Fixture-list responses: validation, the latest valid list per league, and the
next gameweek's fixture map.

A feed is valid when it succeeded and its body is a JSON array whose elements are
all objects. Invalid feeds are quarantined with a reason instead of being dropped
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast import schemas

FIXTURE_COLUMNS = [
    "league_id",
    "fixture_seq",
    "feed_id",
    "fixture_id",
    "event",
    "finished",
    "kickoff_time",
    "team_h",
    "team_a",
    "team_h_score",
    "team_a_score",
]


_FIXTURE_ARRAY = "array<" + schemas.FIXTURE_JSON.simpleString() + ">"


def _body_is_object_array() -> Column:
    """True when ``body`` is a JSON array of objects (``[]`` included).

    ``json_array_length`` rejects text that is not an array (a lone object, cut-short
    JSON, an HTML page); ``from_json`` into an array of structs is null when an
    element is not an object. Both ignore text after the array, so the body must also
    be the only element of an array around it, and a value within an object.
    """
    parsed = F.from_json("body", _FIXTURE_ARRAY)
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    within = F.json_object_keys(F.concat(F.lit('{"a":'), "body", F.lit("}"))).isNotNull()
    valid = F.json_array_length("body").isNotNull() & alone & within & F.forall(parsed, lambda x: x.isNotNull())
    return F.coalesce(valid, F.lit(False))


def feed_reason() -> Column:
    """Why a feed cannot be used, or null when it is valid."""
    return (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull(), F.lit("empty"))
        .when(~_body_is_object_array(), F.lit("malformed"))
    )


def invalid_fixture_feeds(feeds: DataFrame) -> DataFrame:
    """Quarantine side output: each unusable feed with its reason."""
    return (
        feeds.select("feed_id", "league_id", "fetched_at", "status", feed_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_valid_feed_keys(feeds: DataFrame) -> DataFrame:
    """One row per league: the newest valid feed (greatest ``fetched_at``, then ``feed_id``)."""
    return (
        feeds.where(feed_reason().isNull())
        .groupBy("league_id")
        .agg(F.max(F.struct("fetched_at", "feed_id")).alias("k"))
        .select("league_id", F.col("k.feed_id").alias("feed_id"), F.col("k.fetched_at").alias("fetched_at"))
    )


def explode_fixtures(feeds: DataFrame, *kept: str) -> DataFrame:
    """One row per fixture of the given (valid) feeds, with the feed's ``kept`` columns;
    ``fixture_seq`` is the feed position."""
    rows = feeds.select(
        "league_id", "feed_id", *kept, F.posexplode(F.from_json("body", _FIXTURE_ARRAY)).alias("fixture_seq", "f")
    )
    return rows.select(
        "league_id",
        F.col("fixture_seq").cast("int").alias("fixture_seq"),
        "feed_id",
        F.col("f.id").alias("fixture_id"),
        F.col("f.event").alias("event"),
        F.col("f.finished").alias("finished"),
        F.try_to_timestamp(F.col("f.kickoff_time")).alias("kickoff_time"),
        F.col("f.team_h").alias("team_h"),
        F.col("f.team_a").alias("team_a"),
        F.col("f.team_h_score").alias("team_h_score"),
        F.col("f.team_a_score").alias("team_a_score"),
        *kept,
    )


def scan_fixtures(feeds: DataFrame) -> DataFrame:
    """Every valid stored fixture list, one row per fixture with its feed position and
    the feed's fetch time (older lists included)."""
    return explode_fixtures(feeds.where(feed_reason().isNull()), "fetched_at")


def parse_fixture_feeds(feeds: DataFrame) -> DataFrame:
    """Each league's latest valid fixture list, one row per fixture.

    Validity is decided on scalar columns; only the winning feed of each league (one
    row per league, semi-joined on ``feed_id``) has its body exploded.
    """
    keys = latest_valid_feed_keys(feeds).select("feed_id")
    return explode_fixtures(feeds.join(keys, "feed_id", "left_semi"))


def upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures scheduled to a gameweek and not finished (a null ``finished`` counts as not)."""
    return fixtures.where(F.col("event").isNotNull() & ~F.coalesce(F.col("finished"), F.lit(False)))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` is empty (runs a one-row probe, not a count)."""
    if df.isEmpty():
        raise RuntimeError(f"no {what} found")
    return df


def next_gameweek_fixtures(upcoming: DataFrame) -> DataFrame:
    """Upcoming fixtures of the smallest upcoming gameweek over all leagues together."""
    next_gw = upcoming.select(F.min("event")).scalar()
    return upcoming.where(F.col("event") == next_gw).select(
        "league_id", "fixture_seq", "fixture_id", "event", "team_h", "team_a"
    )


def next_fixture_map(next_fixtures: DataFrame) -> DataFrame:
    """Each club's opponent and venue next gameweek.

    Every fixture yields a home side and an away side; a club with two fixtures keeps
    the side from the fixture listed last in its league's feed.
    """
    sides = next_fixtures.select(
        "league_id",
        "fixture_seq",
        "fixture_id",
        "event",
        F.inline(
            F.array(
                F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opponent_team"), F.lit(True).alias("was_home")),
                F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opponent_team"), F.lit(False).alias("was_home")),
            )
        ),
    ).where(F.col("team_id").isNotNull())
    return (
        sides.groupBy("team_id")
        .agg(
            F.max_by(
                F.struct("opponent_team", "was_home", F.col("event").alias("next_gw"), "fixture_id"),
                F.struct("league_id", "fixture_seq"),
            ).alias("s")
        )
        .select("team_id", "s.opponent_team", "s.was_home", "s.next_gw", "s.fixture_id")
    )
