"""Finding benchmark passages inside training documents.

Every run of ``WINDOW`` consecutive words of a benchmark item (the whole item when
it is shorter) is a pattern of one Aho-Corasick automaton. Texts are normalised to
folded words between single spaces and scanned once; each match marks its words, and
the marked runs are mapped back to character offsets of the original text.

The automaton is broadcast, so its size is bounded: benchmark items are taken in
blocks of at most ``max_block_chars`` characters, and further blocks are scanned in
further passes over the documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.expressions import free_name
from formcast.session import materialize

WINDOW = 10
MAX_BLOCK_CHARS = 500_000

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters. In UTF-8 the
# latter are the bytes from 0x80 on, so folding a text is one byte-wise translation.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_MATCH = "words long, runs array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def folded_words(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; none for null."""
    return text.encode("utf-8").translate(_FOLDED).split() if text else []


def _line(words: list[bytes]) -> str:
    """The words with a space before, between and after, so that matches keep to whole words."""
    return f" {b' '.join(words).decode('utf-8')} "


def build_automaton(items: list[tuple[str | None, str | None]]) -> ahocorasick.Automaton:
    """One automaton over the windows of all items; each carries its length and item ids."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = folded_words(text)
        for i in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
            window = words[i : i + WINDOW]
            owners.setdefault(_line(window), (len(window), set()))[1].update([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for window, owner in owners.items():
        automaton.add_word(window, owner)
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
    """Word count, marked runs (first and last word, character span) and matched items."""
    words = folded_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    line, spaces, marks, items = _line(words), None, None, set()
    for end, (length, found) in automaton.iter(line):
        if marks is None:
            spaces = [m.start() for m in re.finditer(" ", line)]
            marks = bytearray(len(words))
        last = bisect_left(spaces, end)
        marks[last - length : last] = b"\1" * length
        items |= found
    if marks is None:
        return len(words), [], []
    spans = [m.span() for m in _WORD.finditer(text)]
    runs = [(m.start(), m.end() - 1, spans[m.start()][0], spans[m.end() - 1][1]) for m in re.finditer(b"\1+", marks)]
    return len(words), runs, sorted(items)


def _scanner(items: list[tuple[str | None, str | None]], df: DataFrame):
    shared = df.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(_MATCH)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(shared.value)
        for texts in batches:
            yield pd.DataFrame([scan(t, automaton) for t in texts], columns=["words", "runs", "items"])

    return matches


def _blocks(benchmark: DataFrame, max_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, chars = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and chars + len(text or "") > max_chars:
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text or "")
    yield block


def marked_words(runs: Column) -> Column:
    """Number of distinct words covered by ``runs``, which may overlap."""
    step = lambda seen, run: F.struct(
        F.greatest(seen["last"], run["last"]).alias("last"),
        (seen["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(seen["last"], run["first"] - 1))).alias("n"),
    )
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("int").alias("n"))
    return F.aggregate(F.sort_array(runs), start, step, lambda seen: seen["n"].cast("long"))


def find_passages(docs: DataFrame, benchmark: DataFrame, max_block_chars: int = MAX_BLOCK_CHARS, column: str = "benchmark_match") -> DataFrame:
    """``docs`` with a new ``column``: ``words``, ``runs`` and ``items``.

    ``runs`` are the document's words inside any occurrence of a benchmark window, as
    word positions and as character offsets of the original text (end exclusive);
    ``items`` are the ids of the items matched. Null or wordless texts have no runs.
    Benchmark rows without words match nothing; rows without an id mark words but are
    not listed. Repeated rows are matched alike, and an input column of that name is replaced.
    """
    found, more = docs, free_name(docs, "more_matches")
    for i, block in enumerate(_blocks(benchmark, max_block_chars)):
        matches = _scanner(block, docs)(F.col("text"))
        if i == 0:
            found = found.withColumn(column, matches)
            continue
        found = materialize(found).withColumn(more, matches)
        both = lambda name: F.concat(F.col(column)[name], F.col(more)[name])
        merged = F.struct(
            F.col(more)["words"].alias("words"), both("runs").alias("runs"), F.array_distinct(both("items")).alias("items")
        )
        found = found.withColumn(column, merged).drop(more)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    column = free_name(docs, "benchmark_match")
    found = find_passages(docs, benchmark, column=column)
    return found.where(F.size(F.col(column)["runs"]) == 0).drop(column)
