"""Spelling variants against comparing all pairs of words."""

import numpy as np
import pytest

from formcast.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, ratio=2):
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        out[word] = [best if best and counts[best] >= ratio * n else None, None, n, len(others), None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1], row[4] = root, counts[row[0]] if row[0] else None
    return {w: tuple(r) for w, r in out.items()}


def vocabulary():
    """Made-up words over few letters, so that many are near each other, ties included."""
    rng = np.random.default_rng(5)
    letters = np.array(list("abcé🙂"))
    words = {"".join(rng.choice(letters, rng.integers(1, 7))) for _ in range(600)}
    counts = {w: int(2 ** rng.integers(0, 8)) for w in sorted(words)}
    return counts | {"a" * 3000: 9, "a" * 2999: 4, "a" * 2998 + "b": 90, "alone words": 3}


@pytest.mark.parametrize("max_blocks", [spelling.MAX_BLOCKS, 3])
def test_groups_equal_comparing_all_pairs(spark, max_blocks):
    counts = vocabulary()
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 5, 1), ("", 7, 1)]
    words = spark.createDataFrame(rows, "word string, n int, near int").repartition(3)
    found = spelling.group_variants(words, max_blocks=max_blocks).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(counts)
    assert len(found) == len(counts)


def test_filters_pass_few_words_they_do_not_hold(spark):
    words = spark.range(20_000).selectExpr("lpad(conv(id * 7919, 10, 26), 8, '0') AS word")
    filters = spelling.build_filters(words)
    known = spelling._code_points([r.word for r in words.collect()])
    assert filters.holds(8, spelling.word_hashes(known)).all()
    assert filters.holds(8, spelling.word_hashes(known + 500)).mean() < 0.02


def test_rare_and_short_words_are_not_counted(spark):
    rows = [(w,) for w in ["spell"] * 3 + ["rare1"] * 2 + ["abcd"] * 9 + [None]]
    assert [tuple(r) for r in spelling.count_words(spark.createDataFrame(rows, "word string")).collect()] == [("spell", 3)]


def test_empty_vocabulary(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
