"""Small column-expression helpers. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """1 where ``condition`` is true, 0 where it is false or null (INT)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def player_order() -> WindowSpec:
    """A player's rows in match order: gameweek ascending with nulls last, then feed position."""
    return Window.partitionBy("player_id").orderBy(
        F.col("gameweek").asc_nulls_last(), F.col("match_seq").asc()
    )


def player_order_desc() -> WindowSpec:
    """The reverse of :func:`player_order`: the latest match first."""
    return Window.partitionBy("player_id").orderBy(
        F.col("gameweek").desc_nulls_first(), F.col("match_seq").desc()
    )


def player_season() -> WindowSpec:
    """All rows of a player, unordered (season-wide aggregates)."""
    return Window.partitionBy("player_id")


def trailing(rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` rows before it, in player order."""
    return player_order().rowsBetween(-(rows - 1), Window.currentRow)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def no_negative_zero(c: Column) -> Column:
    """Adding 0.0 turns -0.0 into 0.0 and leaves every other double unchanged."""
    return c + F.lit(0.0)


def as_double_or_zero(name: str) -> Column:
    """Cast to double with nulls as 0.0; booleans become 1.0 / 0.0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
