"""The training frame: every model input, the raw price and the next-match label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formcast.operators.form import add_form_features
from formcast.operators.strength import add_cost, add_opponent_strength, position_one_hot, premium_tag
from formcast.schemas import FEATURE_TABLE_COLUMNS


def feature_table(history: DataFrame, players: DataFrame, premium_threshold: float = 11.0) -> DataFrame:
    """One row per history row with all 27 model inputs and ``target_next_points``.

    The window stage (form features and label) shuffles once on ``player_id``; the
    club strength lookups are aggregated from the raw history; the price join
    comes last. Opponent strength and season values use every row, so
    they see the future. ``history`` is read several times, so pass a stored or
    stored table.
    """
    frame = add_form_features(history, with_target=True)
    # Strength first: its imputation means then aggregate over history-derived rows
    # only, without re-running the price join inside the scalar subqueries.
    frame = add_opponent_strength(frame, history)
    frame = add_cost(frame, players)
    frame = position_one_hot(frame)
    frame = premium_tag(frame, premium_threshold)
    return frame.select(*FEATURE_TABLE_COLUMNS)
