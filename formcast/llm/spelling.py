"""Grouping the spelling variants of a vocabulary.

Two words are near when one inserted, deleted or replaced character turns one into the
other. Every word's deletions and replacements are generated and probed against blocked
Bloom filters of the vocabulary, one for each word length. Only the few that pass are
joined with the vocabulary, which removes false positives. The filters have a fixed
greatest size, so they can be broadcast however large the vocabulary is; beyond it more
edits pass and are removed by the join.

A word's form is its most frequent near word, if that is clearly more frequent; following
forms to the last gives the word's root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.session import materialize

# Bits of a filter for each word, and the 64-bit blocks of all filters together at most.
WORD_BITS = 24
MAX_BLOCKS = 1 << 22
BLOCK_HASHES = 5
# Letters of words that are edited at once.
PROBE_LETTERS = 500_000

_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _letter_hash(letters: np.ndarray, position: np.ndarray | int) -> np.ndarray:
    """A hash of a letter at a position; a word's hash is the sum over its letters."""
    return _mixed((letters.astype(np.uint64) << _U(32)) + np.asarray(position, dtype=np.uint64) + _U(0x9E3779B97F4A7C15))


def _code_points(words: list[str]) -> np.ndarray:
    """A matrix of the code points of words of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    return _letter_hash(letters, np.arange(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits that it sets there."""
    mixed = _mixed(hashes)
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(BLOCK_HASHES):
        bits |= _U(1) << ((mixed >> _U(6 * i)) & _U(63))
    return (mixed >> _U(32)) % _U(blocks), bits


@dataclass(frozen=True)
class LengthFilters:
    """Blocked Bloom filters by word length, and the letters of all words."""

    blocks: dict[int, np.ndarray]
    letters: np.ndarray

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Which hashes of words of ``length`` may be in the vocabulary."""
        if length not in self.blocks:
            return np.zeros(len(hashes), dtype=bool)
        block, bits = _place(hashes, len(self.blocks[length]))
        return self.blocks[length][block] & bits == bits


def build_filters(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> LengthFilters:
    """The filters of column ``word``. Tasks turn words into blocks and Spark merges equal
    blocks, so the driver gets at most ``max_blocks`` small rows."""
    length = F.char_length("word").alias("length")
    sizes = {r["length"]: r["n"] for r in words.groupBy(length).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = {k: 1 + n * WORD_BITS // 64 for k, n in sizes.items()}
    room = min(1.0, max_blocks / max(1, sum(wanted.values())))
    blocks = {k: max(1, int(n * room)) for k, n in wanted.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["word"].str.len())["word"]:
                block, bits = _place(word_hashes(_code_points(group.to_list())), blocks[size])
                yield pd.DataFrame({"length": size, "block": block.astype(np.int64), "bits": bits.view(np.int64)})

    placed = words.select("word").mapInPandas(place, "length int, block long, bits long")
    filters = {k: np.zeros(n, dtype=np.uint64) for k, n in blocks.items()}
    merged = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    for size, part in merged.groupby("length"):
        filters[size][part["block"]] = part["bits"].to_numpy().view(np.uint64)
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().where(F.col("letter") != "")
    return LengthFilters(filters, np.array(sorted(ord(r["letter"]) for r in letters.collect()), dtype=np.uint32))


def probable_neighbours(words: list[str], filters: LengthFilters) -> tuple[np.ndarray, list[str]]:
    """The deletions and replacements of words of one length that pass the filters: the
    position of each one's word, and the edit. Of two words that differ by a replacement,
    only the one with the smaller letter gives the other, so that each pair comes once."""
    letters = _code_points(words)
    length = letters.shape[1]
    here = _letter_hash(letters, np.arange(length))
    whole = here.sum(axis=1, dtype=np.uint64)
    # A deletion moves the letters behind it one place to the left.
    moved = np.zeros_like(here)
    moved[:, 1:] = _letter_hash(letters[:, 1:], np.arange(length - 1))
    shorter = here.cumsum(axis=1) - here + moved.sum(axis=1, dtype=np.uint64)[:, None] - moved.cumsum(axis=1)
    # Deleting any letter of a run of equal ones gives the same word: the first is enough.
    first = np.ones(letters.shape, dtype=bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    of, edits = [], []

    def keep(row: np.ndarray, at: np.ndarray, hashes: np.ndarray, size: int, letter: str) -> None:
        passed = filters.holds(size, hashes)
        of.append(row[passed])
        edits.extend(words[i][:k] + letter + words[i][k + 1 :] for i, k in zip(row[passed].tolist(), at[passed].tolist()))

    row, at = np.nonzero(first)
    keep(row, at, shorter[row, at], length - 1, "")
    for letter in filters.letters:
        row, at = np.nonzero(letters < letter)
        keep(row, at, whole[row] - here[row, at] + _letter_hash(letter, np.arange(length))[at], length, chr(letter))
    return np.concatenate(of), edits


def near_words(vocabulary: DataFrame, filters: LengthFilters) -> DataFrame:
    """Every ordered pair of near words, with both counts: ``word, n, near, near_n``."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["word"].str.len()):
                step = max(1, PROBE_LETTERS // size)
                for start in range(0, len(group), step):
                    words = group["word"].iloc[start : start + step].to_list()
                    of, edits = probable_neighbours(words, shared.value)
                    n = group["n"].to_numpy()[start : start + step]
                    if edits:
                        yield pd.DataFrame({"word": [words[i] for i in of], "n": n[of], "near": edits})

    probable = vocabulary.select("word", "n").mapInPandas(probe, "word string, n long, near string")
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = probable.join(known, "near")
    side = lambda *names: F.struct(*[F.col(c).alias(alias) for c, alias in zip(names, ("word", "n", "near", "near_n"))])
    return pairs.select(F.inline(F.array(side("word", "n", "near", "near_n"), side("near", "near_n", "word", "n"))))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The distinct values of ``word`` with their count ``n``, without short and rare ones."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def group_variants(vocabulary: DataFrame, ratio: int = 2, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Each word of ``vocabulary`` (distinct ``word`` and its count ``n``) with its spelling form.

    ``form`` is the near word with the greatest count, ties going to the first in
    code-point order, if it has at least ``ratio`` times the word's count; else null.
    ``root`` is the last word that following forms leads to, or the word itself.
    ``n_near`` counts near words and ``form_n`` is the form's count. Rows with a null or
    empty word are left out; other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    words = materialize(vocabulary.where(F.col("word") != "").select("word", F.col("n").cast("long").alias("n")))
    pairs = near_words(words, build_filters(words, max_blocks))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.order") >= ratio * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(clear, -F.col("best.order")).alias("form_n"),
        )
    )
    return formed.join(find_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_roots(formed: DataFrame) -> DataFrame:
    """The last word of each chain of forms, for words with a form.

    Every step joins the chains with themselves and so doubles their reach. Counts grow
    along a chain by a constant factor, so a handful of steps is enough.
    """
    chains = materialize(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(chains.join(further, "root", "left"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return chains
        chains = joined.select("word", F.coalesce("further", "root").alias("root"))
