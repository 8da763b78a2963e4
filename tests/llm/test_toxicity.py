"""Held-out accuracy of the toxicity score on made-up texts with invented insults."""

import random

import numpy as np
from pyspark.sql import functions as F

from formcast.llm import toxicity

INSULTS = ["grumfuzz", "snorkwit", "blatherpox", "dunglewort"]


def text(toxic, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ta", "ri", "mon", "le", "sku", "ven"]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(30, 120))]
    for _ in range(4 * toxic):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, text(i % 4 == 0, i), int(i % 4 == 0)) for i in range(600)]
    odd = [(600, None), (601, ""), (602, "?!"), (603, "ta " * 50_000), (None, "x"), (0, rows[0][1])]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(600, 1), (401, None), (None, 0)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.withColumn("score", toxicity.toxicity(F.col("text"), model, docs)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held_out = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean(held_out) > 0.95


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model, docs)).collect()} == {0.5}
