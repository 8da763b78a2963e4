"""What was known at each gameweek's deadline, for all deadlines at once.

A key of the replayed tables is a pair of gameweek and id, so that the operators which
aggregate, rank and join by player or club work on every replayed gameweek in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.columns import as_double_or_zero
from formcast.operators import bootstrap, fixtures, form, scoring, strength, summaries
from formcast.schemas import FEATURE_COLUMNS
from formcast.session import store_columns

AS_OF = "as_of"


def known_at(responses: DataFrame, source: str, version: Column, kept: Column, deadlines: DataFrame) -> DataFrame:
    """The newest response of each ``source`` fetched before each deadline: ``source, as_of, kept``.

    ``deadlines`` (``gameweek, deadline_time``) is bounded by the calendar. A response is
    first assigned to the next deadline only; the newest one of each interval then serves
    until a later interval has another. So every response is read and sent once, whatever
    the number of deadlines, and a source with many responses is reduced before the shuffle.
    """
    calendar = [tuple(r) for r in deadlines.select(F.unix_micros("deadline_time"), "gameweek").dropna().collect()]
    times, weeks = (F.lit([row[i] for row in sorted(calendar)]).cast(f"array<{kind}>") for i, kind in enumerate(("bigint", "int")))
    interval = F.size(F.filter(times, lambda t: t <= F.unix_micros("fetched_at")))
    newest = (
        responses.select(source, interval.alias("first"), version.alias("version"), kept.alias("kept"))
        .where(F.col("first") < len(calendar))
        .groupBy(source, "first")
        .agg(F.max_by("kept", "version").alias("kept"))
    )
    until = F.lead("first", 1, len(calendar)).over(Window.partitionBy(source).orderBy("first"))
    served = newest.withColumn("until", until)
    return served.select(source, F.explode(F.slice(weeks, F.col("first") + 1, F.col("until") - F.col("first"))).alias(AS_OF), "kept")


def replay_key(name: str) -> Column:
    """The id in column ``name`` within its replayed gameweek; null if the id is."""
    return F.when(F.col(name).isNotNull(), F.struct(AS_OF, F.col(name).alias("id"))).alias(name)


def players_at(snapshots: DataFrame, deadlines: DataFrame) -> DataFrame:
    """:func:`bootstrap.current_players` at every deadline, with replay keys."""
    version = F.struct("fetched_at", "snapshot_id")
    keys = known_at(snapshots, "league_id", version, F.col("snapshot_id"), deadlines)
    listed = bootstrap.scan_bootstrap(snapshots).join(keys.select(F.col("kept").alias("snapshot_id"), AS_OF), "snapshot_id")
    return bootstrap.first_listings(listed.withColumns({c: replay_key(c) for c in ("player_id", "team")}))


def history_at(responses: DataFrame, players: DataFrame, deadlines: DataFrame) -> DataFrame:
    """The match history at every deadline, with replay keys."""
    usable = responses.where(summaries.is_usable())
    version = F.struct("fetched_at", "history")
    known = known_at(usable, "player_id", F.col("fetched_at"), version, deadlines)
    matches = summaries.explode_history(known.select(replay_key("player_id"), "kept.fetched_at", "kept.history"))
    opponent = F.struct(F.col("player_id")[AS_OF].alias(AS_OF), F.col("opponent_team").alias("id"))
    keyed = matches.withColumn("opponent_team", F.when(F.col("opponent_team").isNotNull(), opponent))
    return summaries.stamp_players(keyed, players)


def fixtures_at(feeds: DataFrame, deadlines: DataFrame) -> DataFrame:
    """:func:`fixtures.next_fixture_map` of every deadline's own gameweek, with replay keys."""
    valid = feeds.where(fixtures.feed_reason().isNull())
    keys = known_at(valid, "league_id", F.struct("fetched_at", "feed_id"), F.col("feed_id"), deadlines)
    versions = keys.select(F.col("kept").alias("feed_id"), AS_OF)
    needed = fixtures.explode_fixtures(valid.join(versions, "feed_id", "left_semi"))
    listed = fixtures.upcoming_fixtures(needed).join(versions, "feed_id").where(F.col("event") == F.col(AS_OF))
    return fixtures.next_fixture_map(listed.withColumns({c: replay_key(c) for c in ("team_h", "team_a")}))


def replay_scoring_rows(responses: DataFrame, snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """The scoring rows of every finished gameweek as they stood at its deadline.

    Responses fetched later count for nothing but the calendar and ``actual_points``, the
    points that the player then scored in the gameweek (null without any). A club without a
    known fixture in the gameweek has no opponent. ``expected_points_baseline`` is that of
    the last match known, ``league_id`` the player's league at the time.
    """
    finished = store_columns(bootstrap.bootstrap_gameweeks(snapshots).where("finished"))
    players = store_columns(players_at(snapshots, finished))
    history = store_columns(history_at(responses, players, finished))
    latest = scoring.latest_state_per_player(form.add_form_features(history))
    latest = strength.premium_tag(strength.position_one_hot(strength.add_cost(latest, players)))
    leagues = players.select(F.col("id").alias("player_id"), "league_id")
    latest = scoring.baseline_expected_points(latest).join(leagues, "player_id")
    placed = scoring.apply_next_fixture_context(latest, fixtures_at(feeds, finished), history)
    attack = strength.team_attack_strength(history).select(F.col("team_id").alias("opponent_team"), F.col("attack").alias("opp_att_strength"))
    # One row per gameweek each: the largest leak, and the means that stand in for unknown strengths.
    most = strength.team_leak(history).groupBy(F.col("opponent_team")[AS_OF].alias(AS_OF)).agg(F.max("leak").alias("most"))
    strong = (
        placed.join(attack, "opponent_team", "left")
        .withColumn(AS_OF, F.col("player_id")[AS_OF])
        .join(F.broadcast(most), AS_OF, "left")
        .withColumn("opp_def_strength", F.try_divide("fixture_difficulty", "most"))
    )
    strong = store_columns(strong)
    names = ["opp_att_strength", "opp_def_strength"]
    means = strong.groupBy(AS_OF).agg(*[F.avg(c).alias(f"mean_{c}") for c in names])
    filled = strong.join(F.broadcast(means), AS_OF).withColumns({c: F.coalesce(c, f"mean_{c}") for c in names})
    actual = (
        summaries.flatten_history(responses).groupBy("player_id", "gameweek").agg(F.sum("total_points").alias("actual_points"))
    )
    plain = {c: F.col(c)["id"] for c in ("player_id", "team_id", "opponent_team")}
    rows = filled.select(
        F.col(AS_OF).alias("gameweek"),
        plain["player_id"].alias("player_id"),
        "player_name",
        "position",
        *[plain[c].alias(c) for c in ("team_id", "opponent_team")],
        "fixture_difficulty",
        (F.col("now_cost") / 10.0).alias("now_cost"),
        *[as_double_or_zero(c) for c in FEATURE_COLUMNS],
        "expected_points_baseline",
        "league_id",
    )
    return rows.join(actual, ["gameweek", "player_id"], "left")
