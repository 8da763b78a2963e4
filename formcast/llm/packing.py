"""Packing tokenized documents into training sequences of equal capacity.

A document is its token ids followed by an end mark. Full windows are cut off as they
are; what remains of each document is cut into pieces of at most half a window, and
batches of pieces are dealt to windows by the Karmarkar-Karp differencing method: each
piece starts as a partial partition of its own, and the two partitions with the largest
imbalance are merged, the fullest window of one with the emptiest of the other, until
one partition is left. If its fullest window exceeds the capacity, the batch is dealt
again to one window more.

Each task packs the documents of its own partition, so nothing is shuffled and no batch
grows with the data; a task leaves at most one window mostly unfilled.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.byte_tokenizer import ByteTokenizer

CAPACITY = 1024
END_MARK = 0
BATCH_WINDOWS = 256
BATCH_PIECES = 16_384
# Share of a batch's windows to fill: room for the differences that remain between them.
FILL = 0.995

_PIECES = 16_384
# Share of a batch's windows to fill: room for the differences that remain between them.
FILL = 0.995

# How this vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(lengths: list[int], windows: int) -> tuple[np.ndarray, int]:
    """Deal ``lengths`` to ``windows`` with near-equal sums: each item's window, and the largest sum."""
    # A merge keeps its two parts and how their paired windows were reordered by sum.
    merges: list[tuple[int, int, np.ndarray] | None] = [None] * len(lengths)
    partial = [(-n, i, np.pad([n], (0, windows - 1))) for i, n in enumerate(lengths)]
    heapq.heapify(partial)
    while len(partial) > 1:
        _, a, sums_a = heapq.heappop(partial)
        _, b, sums_b = heapq.heappop(partial)
        sums = sums_a + sums_b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(partial, (int(sums[-1] - sums[0]), len(merges), sums))
        merges.append((a, b, order))
    _, root, sums = partial[0]
    window_of = np.zeros(len(lengths), dtype=np.int64)
    open_merges = [(root, np.arange(windows))]
    while open_merges:
        node, labels = open_merges.pop()
        if merges[node] is None:
            window_of[node] = labels[0]
            continue
        a, b, order = merges[node]
        paired = np.empty_like(labels)
        paired[order] = labels
        open_merges += [(a, paired), (b, paired[::-1])]
    return window_of, int(sums[0])


def fit_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """Each item's window, over as few windows as differencing fills within ``capacity``."""
    windows = max(1, math.ceil(sum(lengths) / capacity))
    while True:
        window_of, fullest = difference(lengths, windows)
        if fullest <= capacity:
            return window_of
        windows += 1


def _cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: full windows, then halves and the rest."""
    start = tokens - tokens % capacity
    yield from ((i, capacity) for i in range(0, start, capacity))
    half = max(1, capacity // 2)
    yield from ((i, min(half, tokens - i)) for i in range(start, tokens, half))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``start`` and ``length`` locate the piece in its document's ``doc_tokens`` ids,
    ``offset`` in its sequence; ``ids`` holds them as little-endian unsigned 32-bit
    integers. Every id lies in exactly one piece and no sequence exceeds ``capacity``.
    Null and empty texts are packed as their end mark alone; repeated rows are packed
    each time; other columns are ignored. Sequence ids are unique but not gapless.
    The byte-level tokenizer in ``tokenizer_path`` is read here and broadcast to the tasks.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(vocabulary.value)
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        tokens = 0

        def deal(pieces: list[tuple]) -> pd.DataFrame:
            nonlocal next_sequence
            window_of = fit_windows([p[2] for p in pieces], capacity)
            filled: dict[int, int] = {}
            rows = []
            for piece, window in zip(pieces, window_of.tolist()):
                offset = filled.get(window, 0)
                filled[window] = offset + piece[2]
                rows.append((*piece, next_sequence + window, offset))
            next_sequence += max(filled) + 1
            return pd.DataFrame(rows, columns=columns)

        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            whole: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = array("I", tokenizer.encode(text or "", special=True))
                ids.append(END_MARK)
                for start, length in _cut(len(ids), capacity):
                    piece = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids))
                    if length == capacity:
                        whole.append((*piece, next_sequence, 0))
                        next_sequence += 1
                        continue
                    if tokens + length > FILL * BATCH_WINDOWS * capacity or len(waiting) == BATCH_PIECES:
                        yield deal(waiting)
                        waiting, tokens = [], 0
                    waiting.append(piece)
                    tokens += length
            if whole:
                yield pd.DataFrame(whole, columns=columns)
        if waiting:
            yield deal(waiting)

    keyed = docs.select("doc_id", "text")
    return keyed.mapInPandas(pack, _PIECES.format(keyed.schema["doc_id"].dataType.simpleString()))


def join_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per sequence: its ids as one binary value, padded with end marks to ``capacity``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    padding = F.expr(f"unhex(repeat('00000000', {capacity} - sum(length)))")
    return pieces.groupBy("sequence_id").agg(F.concat(ids, padding).alias("ids"), F.sum("length").alias("n_tokens"))
