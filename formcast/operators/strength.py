"""Club strength lookups and the joins that attach them to match rows.

Strengths are aggregated from the raw history (not the window output), so the
window stage runs once. The lookup tables have one row per club; the joins are left
to AQE, which broadcasts them when their measured size is small and falls back to a
shuffle join otherwise. Global scalars (the largest leak, imputation means) are
scalar subqueries: one value is computed and inlined, with no cross join.

The established feature names mislead a little: attack is goals per
*player row* of the club, and a higher defence value means a *weaker* defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import flag


def team_attack_strength(history: DataFrame) -> DataFrame:
    """Mean goals per player row of each club's current players."""
    return (
        history.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.avg("goals_scored").alias("attack"))
    )


def team_leak(history: DataFrame) -> DataFrame:
    """Mean points scored against each club (its leak), per opponent row."""
    return (
        history.where(F.col("opponent_team").isNotNull())
        .groupBy("opponent_team")
        .agg(F.avg("total_points").alias("leak"))
    )


def team_defence_strength(history: DataFrame) -> DataFrame:
    """Leak scaled by the largest club leak; null when that maximum is 0 or null."""
    leak = team_leak(history)
    top = leak.select(F.max("leak")).scalar()
    return leak.select("opponent_team", "leak", F.try_divide(F.col("leak"), top).alias("defence"))


def add_cost(frame: DataFrame, players: DataFrame) -> DataFrame:
    """Attach today's raw price (tenths) to every row; unknown players get null."""
    price = players.select(F.col("id").alias("player_id"), "now_cost")
    return frame.join(price, "player_id", "left").select(*frame.columns, "now_cost")


def opponent_strength_lookup(frame: DataFrame, history: DataFrame) -> DataFrame:
    """``frame`` with the opponent's raw attack and defence (null where unmatched)."""
    keep = [c for c in frame.columns if c not in ("opp_att_strength", "opp_def_strength")]
    att = team_attack_strength(history).select(
        F.col("team_id").alias("opponent_team"), F.col("attack").alias("opp_att_strength")
    )
    dfn = team_defence_strength(history).select("opponent_team", F.col("defence").alias("opp_def_strength"))
    joined = frame.select(*keep).join(att, "opponent_team", "left").join(dfn, "opponent_team", "left")
    return joined.select(*keep, "opp_att_strength", "opp_def_strength")


def impute_opponent_strength(looked_up: DataFrame) -> DataFrame:
    """Fill unmatched strengths with the row-weighted mean of the matched values of
    this frame, and flag the filled rows. If nothing matched, nulls remain."""
    means = looked_up.agg(F.avg("opp_att_strength").alias("att"), F.avg("opp_def_strength").alias("dfn"))
    keep = [c for c in looked_up.columns if c not in ("opp_att_strength", "opp_def_strength")]
    return looked_up.select(
        *keep,
        F.coalesce("opp_att_strength", means.select("att").scalar()).alias("opp_att_strength"),
        F.coalesce("opp_def_strength", means.select("dfn").scalar()).alias("opp_def_strength"),
        F.col("opp_att_strength").isNull().alias("att_imputed"),
        F.col("opp_def_strength").isNull().alias("def_imputed"),
    )


def add_opponent_strength(frame: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the opponent's attack and defence, computed from ``history``.

    Gaps (null opponent, unknown club, null value) take the row-weighted mean of the
    matched values over ``frame`` itself; if nothing matched, nulls remain.
    """
    return impute_opponent_strength(opponent_strength_lookup(frame, history)).drop("att_imputed", "def_imputed")


def add_fixture_difficulty(frame: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the unnormalised mean points scored against the row's opponent."""
    diff = team_leak(history).select("opponent_team", F.col("leak").alias("fixture_difficulty"))
    keep = [c for c in frame.columns if c != "fixture_difficulty"]
    return frame.select(*keep).join(diff, "opponent_team", "left").select(*keep, "fixture_difficulty")


def position_one_hot(frame: DataFrame) -> DataFrame:
    """``is_gk, is_def, is_mid, is_fwd`` from position codes 1-4; other codes give zeros."""
    return frame.withColumns(
        {name: flag(F.col("position") == code) for code, name in enumerate(["is_gk", "is_def", "is_mid", "is_fwd"], start=1)}
    )


def premium_tag(frame: DataFrame, threshold: float = 11.0) -> DataFrame:
    """1 when the raw price is at least ``threshold``.

    The default compares tenths of a million with 11.0, so nearly every player is
    premium, which is the established behaviour; ``threshold=110`` tags players priced
    11.0 million or more.
    """
    return frame.withColumn("premium_tag", flag(F.col("now_cost") >= F.lit(threshold)))
