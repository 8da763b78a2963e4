"""Scoring frame for the next gameweek, the model-free baseline, and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import as_double_or_zero, no_negative_zero, player_order_desc
from formcast.functions.ranking import global_rank, top_k
from formcast.operators.strength import add_fixture_difficulty, add_opponent_strength
from formcast.schemas import FEATURE_COLUMNS


def baseline_expected_points(frame: DataFrame) -> DataFrame:
    """Recent form scaled by the share of a full match played lately.

    ``form_last3 * minutes_last5 / 90``; the ratio is 1 when ``minutes_last5`` is null.
    """
    ratio = F.coalesce(F.col("minutes_last5") / F.lit(90.0), F.lit(1.0))
    return frame.withColumn("expected_points_baseline", no_negative_zero(F.col("form_last3") * ratio))


def evaluate_baseline(frame: DataFrame) -> DataFrame:
    """Mean absolute error of the baseline against next-match points, in one row."""
    rows = frame.where(F.col("target_next_points").isNotNull() & F.col("expected_points_baseline").isNotNull())
    return rows.agg(
        F.avg(F.abs(F.col("target_next_points") - F.col("expected_points_baseline"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_state_per_player(frame: DataFrame) -> DataFrame:
    """Each player's last row in player order (a null gameweek sorts last).

    ``row_number() == 1`` over the player window plans as a per-group limit, so
    each task keeps one row per player before the final pick.
    """
    return (
        frame.withColumn("_latest_rn", F.row_number().over(player_order_desc()))
        .where(F.col("_latest_rn") == 1)
        .drop("_latest_rn")
    )


def apply_next_fixture_context(latest: DataFrame, fixture_map: DataFrame, history: DataFrame) -> DataFrame:
    """Replace each player's opponent and venue by their club's next fixture.

    Clubs without a next-gameweek fixture get null opponent and venue. The new
    opponent's historical difficulty comes from the full history.
    """
    keep = [c for c in latest.columns if c not in ("opponent_team", "was_home")]
    nxt = fixture_map.select("team_id", "opponent_team", "was_home")
    replaced = latest.select(*keep).join(nxt, "team_id", "left").select(*keep, "opponent_team", "was_home")
    return add_fixture_difficulty(replaced, history)


def add_current_cost(latest: DataFrame, players: DataFrame) -> DataFrame:
    """Replace ``now_cost`` by today's price in millions (raw tenths / 10)."""
    keep = [c for c in latest.columns if c != "now_cost"]
    price = players.select(F.col("id").alias("player_id"), (F.col("now_cost") / F.lit(10.0)).alias("now_cost"))
    return latest.select(*keep).join(price, "player_id", "left").select(*keep, "now_cost")


def fill_missing_features(frame: DataFrame, keys: tuple[str, ...] = ("player_id", "match_seq")) -> DataFrame:
    """The model inputs as doubles with missing values as 0.0 (``was_home``: 1.0 / 0.0)."""
    return frame.select(*keys, *[as_double_or_zero(c) for c in FEATURE_COLUMNS])


SCORING_ID_COLUMNS = ["player_id", "player_name", "position", "team_id", "opponent_team", "fixture_difficulty", "now_cost"]


def scoring_rows(feature_frame: DataFrame, fixture_map: DataFrame, players: DataFrame, history: DataFrame) -> DataFrame:
    """Model input for next-gameweek scoring, one row per player.

    Latest state, next opponent and venue, the new opponent's strength (gaps take
    the mean over these scoring rows), today's price, and the inputs filled. Every
    other input stays as on the last played row, ``premium_tag`` and ``home_avg``
    included.
    """
    latest = latest_state_per_player(feature_frame)
    ctx = apply_next_fixture_context(latest, fixture_map, history)
    ctx = add_opponent_strength(ctx, history)
    ctx = add_current_cost(ctx, players)
    return ctx.select(*SCORING_ID_COLUMNS, *[as_double_or_zero(c) for c in FEATURE_COLUMNS])


def ranking_order(score: str) -> list:
    return [F.col(score).desc_nulls_last(), F.col("player_id").asc()]


def rank_predictions(scored: DataFrame) -> DataFrame:
    """Every scored player ranked by predicted points (ties to the smaller id)."""
    out = scored.select("player_id", "player_name", "position", "team_id", "now_cost", "predicted_points")
    ranked = global_rank(out, ranking_order("predicted_points"))
    return ranked.select("rank", "player_id", "player_name", "position", "team_id", "now_cost", "predicted_points")


def top_predictions(scored: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` players with the highest predicted points."""
    out = scored.select("player_id", "player_name", "position", "team_id", "now_cost", "predicted_points")
    head = top_k(out, ranking_order("predicted_points"), k)
    return head.select("rank", "player_id", "player_name", "position", "team_id", "now_cost", "predicted_points")


def baseline_top_form(feature_frame: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` players with the highest baseline score on their latest row."""
    latest = baseline_expected_points(latest_state_per_player(feature_frame))
    out = latest.select("player_id", "player_name", "position", "team_id", "expected_points_baseline")
    head = top_k(out, ranking_order("expected_points_baseline"), k)
    return head.select("rank", "player_id", "player_name", "position", "team_id", "expected_points_baseline")
