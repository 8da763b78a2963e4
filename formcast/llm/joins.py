"""Joining rows with a table about their keys when some keys hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_KEYS = 1 << 17


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], common_keys: int = COMMON_KEYS) -> DataFrame:
    """``rows`` joined with ``counted``, which holds each key once and in ``n`` at least its number of rows.

    Keys with more than one in ``common_keys`` of all counted rows, of which there can't be
    more than that number, are broadcast. The rows of the others, none of them frequent, are
    joined by a shuffle. ``counted`` is read several times, so pass a stored table.
    """
    common = F.col("n") * common_keys > counted.select(F.sum("n")).scalar()
    frequent, rare = counted.where(common), counted.where(~common)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(rare, keys))
