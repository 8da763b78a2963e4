"""Column helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, and tab to carriage return.
SPACES = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def rest(array: Column, skip: int) -> Column:
    """``array`` without its first ``skip`` elements."""
    return F.slice(array, skip + 1, F.greatest(F.size(array) - skip, F.lit(0)))


def running(array: Column, start: Column, step: Callable[[Column, Column], Column], chunk: int = 100) -> Column:
    """The values of ``step(value so far, element)`` after each element, beginning with ``start``.

    Elements are taken in chunks, since each appended value copies the array that it joins.
    """
    last = lambda values: F.element_at(values, -1)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(array) / chunk).cast("int")), lambda i: F.slice(array, i * chunk + 1, chunk))
    within = lambda first, part: F.aggregate(part, F.array(first), lambda values, x: F.concat(values, F.array(step(last(values), x))))
    found = F.aggregate(chunks, F.array(F.array(start)), lambda done, part: F.concat(done, F.array(within(last(last(done)), part))))
    return F.flatten(F.transform(rest(found, 1), lambda values: rest(values, 1)))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``table`` has such a column."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name = f"_{name}"
    return name
