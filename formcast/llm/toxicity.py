"""Scoring toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic text. Both
hold the words that most documents use; the toxic one adds what is typical of toxic
documents, where the ordinary one has filler of the same length, so that the two differ
in nothing else. A text is cut into windows of a few words, and a window that the toxic
dictionary compresses better than the ordinary one is evidence. Logistic regression
turns the savings of all windows of a text into a calibrated score.

Training reads a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.session import materialize

WINDOW_WORDS = 8
# Labelled documents to learn each class from, at most about this many.
SAMPLE_PER_CLASS = 4000
COMMON_BYTES = 8000
TYPICAL_BYTES = 4000

GRAM = 5
# A character sequence is typical of toxic text if this share of the toxic documents has
# it, no fewer than MIN_DOCUMENTS, and their share is this many times that of the ordinary documents.
MIN_SUPPORT = 0.03
MIN_DOCUMENTS = 5
MIN_LIFT = 12.0

_WORD = re.compile(r"\w+")
_FEATURES = 6


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and the weights of the windows' savings."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=15, chain_log=15, search_log=5, min_match=4, strategy=zstandard.STRATEGY_LAZY2,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def savings(text: str | None, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """For each window of ``text``, the bytes that the toxic dictionary saves over the ordinary one."""
    words = _WORD.findall((text or "").lower())
    windows = [f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]
    return np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows], dtype=np.float64)


def summarize(saved: np.ndarray) -> np.ndarray:
    """What the classifier sees of a text: level, peaks and frequency of its windows' savings."""
    if not len(saved):
        return np.zeros(_FEATURES)
    peaks = np.sort(saved)[::-1][:3]
    return np.array(
        [saved.mean(), peaks[0], peaks[1:].sum(), np.log1p((saved >= 3).sum()), (saved >= 3).mean(), np.log1p(len(saved))]
    )


def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))]


def _document_frequency(sample: DataFrame, terms) -> DataFrame:
    """In how many toxic and ordinary documents of ``sample`` each of the ``terms(words)`` occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found[label == 1].update(terms(set(_WORD.findall((text or "").lower()))))
        keys = list(found[True] | found[False])
        if keys:
            yield pd.DataFrame({"term": keys, "toxic": [found[True][k] for k in keys], "ordinary": [found[False][k] for k in keys]})

    counted = sample.select("text", "toxic").mapInPandas(count, "term string, toxic long, ordinary long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _filled(terms: list[str], size: int) -> bytes:
    """The leading ``terms`` that fit in ``size`` bytes, the first one last: nearest to the text."""
    content = b""
    for term in terms:
        if len(content) + len(term.encode()) > size:
            break
        content = term.encode() + content
    return content


def _typical_parts(typical: set[str]):
    """The longest parts of words made up of ``typical`` grams."""

    def parts(words: set[str]) -> set[str]:
        found = set()
        for word in words:
            start = None
            grams = _grams(word)
            for i, gram in enumerate([*grams, None]):
                if gram in typical:
                    start = i if start is None else start
                elif start is not None:
                    found.add(f" {word} "[start : i + GRAM - 1])
                    start = None
        return found

    return parts


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) by Newton steps on the penalised likelihood."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def _class_sizes(labelled: DataFrame) -> dict[int, int]:
    sizes = {int(r["toxic"]): r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {label: sizes.get(label, 0) for label in (0, 1)}


def _sample(docs: DataFrame, labels: DataFrame, sizes: dict[int, int], per_class: int) -> DataFrame:
    """``text`` and ``toxic`` of up to about ``per_class`` labelled documents of each class."""
    draw = F.pmod(F.xxhash64(F.col("_labelled").cast("string")), F.lit(1 << 20)) / F.lit(1 << 20)
    share = F.when(F.col("toxic") == 1, per_class / max(1, sizes[1])).otherwise(per_class / max(1, sizes[0]))
    # The draw bounds this side of the join, so it can be broadcast.
    chosen = F.broadcast(labels.where(draw < share))
    return docs.join(chosen, docs["doc_id"] == chosen["_labelled"]).select("text", "toxic")


def _scorer(df: DataFrame, ordinary: bytes, toxic: bytes, finish, returns: str):
    """A column function applying ``finish`` to the matrix of summaries of a batch of texts."""
    shared = df.sparkSession.sparkContext.broadcast((ordinary, toxic))

    @F.pandas_udf(returns)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = [_compressor(content) for content in shared.value]
        for texts in batches:
            rows = [summarize(savings(t, *compressors)) for t in texts]
            yield pd.Series(finish(np.array(rows).reshape(-1, _FEATURES)))

    return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train the dictionaries and the classifier on ``docs`` labelled by ``labels.toxic`` (0 or 1).

    Rows with another label or none are ignored. Without labelled documents every text
    scores 0.5.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int"))
    sizes = _class_sizes(labels)
    sample = materialize(_sample(docs, labels, sizes, per_class))
    sampled = _class_sizes(sample)
    n_toxic, n_ordinary = sampled[1], sampled[0]
    by_count = lambda column: [F.desc(column), "term"]

    grams = _document_frequency(sample, lambda words: {g for w in words for g in _grams(w)})
    lift = (F.col("toxic") + 0.5) / (n_toxic + 1) * (n_ordinary + 1) / (F.col("ordinary") + 0.5)
    typical = {r["term"] for r in grams.where((F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SUPPORT * n_toxic)) & (lift > MIN_LIFT)).collect()}
    parts = _document_frequency(sample, _typical_parts(typical)).orderBy(*by_count("toxic")).limit(TYPICAL_BYTES)
    uncovered, chosen = set(typical), []
    for part in [r["term"] for r in parts.collect()]:
        covered = {part[i : i + GRAM] for i in range(max(1, len(part) - GRAM + 1))}
        if covered & uncovered:
            chosen.append(f"{part}|")
            uncovered -= covered
    words = _document_frequency(sample, lambda words: words).orderBy(*by_count("ordinary")).limit(COMMON_BYTES)
    common = _filled([f" {r['term']}" for r in words.collect()], COMMON_BYTES)
    special = _filled(chosen, TYPICAL_BYTES)
    ordinary, toxic = common + b"\1" * len(special) + b" ", common + special + b" "

    summaries = _scorer(docs, ordinary, toxic, list, "array<double>")
    rows = sample.select(summaries(F.col("text")).alias("x"), "toxic").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, _FEATURES)
    weights = _fit_logistic(x, np.array([r["toxic"] for r in rows], dtype=np.float64))
    if n_toxic and n_ordinary:
        # The sample has the classes in other proportions than the labels; the intercept puts that right.
        weights[0] += np.log(sizes[1] / sizes[0]) - np.log(n_toxic / n_ordinary)
    return ToxicityModel(ordinary, toxic, weights)


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """The probability (0 to 1) that ``text`` of ``docs`` is toxic; null and empty texts are scored as having no evidence."""
    weights = model.weights

    def probability(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))

    return _scorer(docs, model.ordinary, model.toxic, probability, "double")(text)
