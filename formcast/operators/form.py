"""Per-player form, minutes and season features over the match history.

All features share one hash partitioning on ``player_id``: the ordered frames use
:func:`player_order` and the season aggregates the unordered window over the same
key, so the plan has one exchange and one sort for all of them. A player's group is
bounded by the matches of a season, so no task ever holds an unbounded group.

Frames count rows, not gameweeks: they include the current row, accept partial
frames at a player's start and skip gaps. Season values use all of a player's rows,
including later ones, so they see the future; errors measured on them are
optimistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.columns import flag, player_order, player_season, trailing, zero_if_null
from formcast.schemas import FORM_COLUMNS, HISTORY_COLUMNS


def start_flag() -> Column:
    """1 when the player played 60 minutes or more, else 0 (null minutes give 0)."""
    return flag(F.col("minutes") >= 60)


def appearance_flag() -> Column:
    """1 when the player played at all, else 0."""
    return flag(F.col("minutes") > 0)


def points_per_90() -> Column:
    """Points per 90 minutes; 0 when minutes is 0 or either value is null."""
    return F.coalesce(F.try_divide(F.col("total_points"), F.col("minutes")) * F.lit(90.0), F.lit(0.0))


def last_points() -> Column:
    return F.lag("total_points").over(player_order())


def future_target() -> Column:
    """The label: points of the player's next match row."""
    return F.lead("total_points").over(player_order())


def rolling_mean(col: str, rows: int) -> Column:
    return F.avg(col).over(trailing(rows))


def rolling_sum(col: str | Column, rows: int) -> Column:
    return F.sum(col).over(trailing(rows))


def season_avg() -> Column:
    return F.avg("total_points").over(player_season())


def home_avg() -> Column:
    """Mean home points on home rows; 0 on away rows and where undefined."""
    home_mean = F.avg(F.when(F.col("was_home"), F.col("total_points"))).over(player_season())
    return F.coalesce(F.when(F.col("was_home"), home_mean), F.lit(0.0))


def season_total(col: str | Column) -> Column:
    """Season sum over all the player's rows; 0 when there are no values."""
    return zero_if_null(F.sum(col).over(player_season()))


def per_appearance(col: str) -> Column:
    """Season sum divided by appearances, with a denominator of 1 for no appearances."""
    apps = F.sum(appearance_flag()).over(player_season())
    denom = F.when(apps == 0, F.lit(1)).otherwise(apps)
    return season_total(col).cast("double") / denom


def form_feature_columns() -> dict[str, Column]:
    """Every form feature as a column expression over the history columns."""
    return {
        "last_points": last_points(),
        "form_last3": rolling_mean("total_points", 3),
        "form_last5": rolling_mean("total_points", 5),
        "minutes_last5": rolling_mean("minutes", 5),
        "starts_last5": rolling_sum(start_flag(), 5),
        "goals_last3": rolling_sum("goals_scored", 3),
        "goals_last5": rolling_sum("goals_scored", 5),
        "assists_last3": rolling_sum("assists", 3),
        "assists_last5": rolling_sum("assists", 5),
        "season_avg": season_avg(),
        "home_avg": home_avg(),
        "points_per_90": points_per_90(),
        "season_points_total": season_total("total_points"),
        "season_points_per_appearance": per_appearance("total_points"),
        "season_goal_rate": per_appearance("goals_scored"),
        "season_assist_rate": per_appearance("assists"),
        "start_flag": start_flag(),
        "appearances": appearance_flag(),
    }


def add_form_features(history: DataFrame, with_target: bool = False) -> DataFrame:
    """History columns plus all form features (and the next-match label if asked).

    Computing the label here keeps it in the same window stage as the features.
    """
    cols = form_feature_columns()
    extra = [cols[name].alias(name) for name in FORM_COLUMNS]
    if with_target:
        extra.append(future_target().alias("target_next_points"))
    return history.select(*[F.col(c) for c in HISTORY_COLUMNS], *extra)


def sort_history(history: DataFrame) -> DataFrame:
    """Number each player's matches 1..n in the order every window feature uses."""
    return history.select(
        "player_id", "match_seq", "gameweek", F.row_number().over(player_order()).cast("int").alias("match_index")
    )


def feature_subset(history: DataFrame, names: list[str]) -> DataFrame:
    """Key columns and the named form features only (Catalyst prunes the rest)."""
    cols = form_feature_columns()
    cols["target_next_points"] = future_target()
    return history.select("player_id", "match_seq", *[cols[n].alias(n) for n in names])
