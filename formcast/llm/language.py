"""Identifying the languages of a text and their shares.

A text is modelled as a mixture: each short run of its letter trigrams comes from one
language, and expectation-maximisation estimates the share of every language from the
trigrams' likelihoods. Languages join the mixture one at a time, as long as the
likelihood gained exceeds a penalty that grows with the length of the text, so a
monolingual text keeps one language.

Trigram likelihoods are counted over a bounded sample of labelled documents, into a
fixed number of hash buckets: the model's size depends on the number of languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.expressions import free_name

BUCKET_BITS = 16
RUN_TRIGRAMS = 24
EM_STEPS = 25
UNDETERMINED = "und"
# Labelled documents to learn each language from, at most.
SAMPLE_PER_LANGUAGE = 5000

_SPACE = 32
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed trigrams: one row per language, one column per bucket."""

    languages: list[str]
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000)


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the letter trigrams of ``text``: lower case, one space between words."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(_SPACE))
    codes = codes[letter | np.concatenate(([True], letter[:-1]))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint32)
    a, b, c = (codes[i : len(codes) - 2 + i] * m for i, m in enumerate(_MULTIPLIERS))
    mixed = a ^ (b + (a >> np.uint32(15))) ^ (c << np.uint32(5))
    return (mixed * _MULTIPLIERS[0]) >> np.uint32(32 - BUCKET_BITS)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Count the trigrams of each ``lang`` over at most about ``sample`` of its documents.

    Rows without a language are ignored. The sample is chosen by a hash of ``doc_id``,
    so it does not depend on how the table is stored.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), dtype=np.float32))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])])[F.col("lang")]
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / F.lit(1 << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                total += np.bincount(trigram_buckets(text), minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            if len(seen):
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counted = labelled.where(draw < share).select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    for lang, bucket, n in counted.groupBy("lang", "bucket").agg(F.sum("n")).collect():
        counts[languages.index(lang), bucket] += n
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM shares of the languages in the rows of ``runs``, and each run's log-likelihood."""
    shares = np.full(len(runs), 1 / len(runs))
    top = runs.max(axis=0)
    scaled = np.exp(runs - top)
    for _ in range(EM_STEPS):
        mixed = shares @ scaled
        updated = shares * (scaled / mixed).mean(axis=1)
        settled = np.abs(updated - shares).max() < 1e-3
        shares = updated
        if settled:
            break
    return shares, np.log(shares @ scaled) + top


def mixture(text: str | None, model: LanguageModel) -> dict[str, float]:
    """The languages of ``text`` and their shares; empty without letters or languages."""
    buckets = trigram_buckets(text)
    if not len(buckets) or not model.languages:
        return {}
    starts = np.arange(0, len(buckets), RUN_TRIGRAMS)
    runs = np.add.reduceat(model.log_likelihood[:, buckets], starts, axis=1, dtype=np.float64)
    chosen = [int(runs.sum(axis=1).argmax())]
    shares, likelihood = np.ones(1), runs[chosen[0]]
    penalty = np.log(len(buckets))
    while len(chosen) < len(runs):
        # What a language could add at most: the runs that it explains better.
        gains = np.maximum(runs - likelihood, 0).sum(axis=1)
        gains[chosen] = 0
        candidate = int(gains.argmax())
        if gains[candidate] <= penalty:
            break
        wider, wider_likelihood = _fit(runs[[*chosen, candidate]])
        if wider_likelihood.sum() - likelihood.sum() <= penalty:
            break
        chosen.append(candidate)
        shares, likelihood = wider, wider_likelihood
    return {model.languages[i]: float(s) for i, s in zip(chosen, shares)}


def identify(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a new ``column``: the main ``lang``, its ``share`` and the ``mixture``.

    Null texts and texts without letters are ``und`` with share 0, as is every text when
    the model has no language. Ties go to the language that explains the text best
    alone. An input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, share double, mixture array<struct<lang:string,share:double>>")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            found = [mixture(t, known) for t in texts]
            main = [max(m, key=m.get, default=UNDETERMINED) for m in found]
            yield pd.DataFrame(
                {
                    "lang": main,
                    "share": [min(m.get(lang, 0.0), 1.0) for m, lang in zip(found, main)],
                    "mixture": [[{"lang": k, "share": v} for k, v in m.items()] for m in found],
                }
            )

    return docs.withColumn(column, languages(F.col("text")))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in known languages, however many they mix, with their columns unchanged.

    The languages are learned from the labelled documents themselves.
    """
    column = free_name(docs, "language")
    found = identify(docs, learn_languages(docs), column)
    return found.where(F.col(column)["lang"] != UNDETERMINED).drop(column)
