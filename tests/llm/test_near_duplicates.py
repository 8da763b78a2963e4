"""Components of made-up near copies against comparing every pair."""

import random

import pytest

from formcast.llm import near_duplicates as nd


def made_up_texts():
    """Families of texts that differ in more and more words, with copies and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n", "one two", "One TWO", "one two three four", "é è ê ë ü"]
    for _ in range(8):
        words = [word() for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
    return texts + texts[-3:]


def brute(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent, block", [(5, 80, 1500), (4, 85, 1500), (4, 85, 4)])
def test_components_equal_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK_SIZE", block)
    monkeypatch.setattr(nd, "GROUP_SIZE", 3)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, size, percent).collect()}
    assert found == brute(texts, size, percent)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (1, "A B C D E F"), (None, "a b c d e f"), (4, "other words in this one here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.component_id for r in nd.near_duplicates(docs).collect()) == [1, 1, 1, 1, 4]
    assert sorted((r.doc_id or 0) for r in nd.drop_near_duplicates(docs).collect()) == [0, 1, 4]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_a_repeated_document_is_kept(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, "other"), (None, ""), (None, "")]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3]
