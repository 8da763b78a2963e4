"""Text measures against plain Python, and verdicts on made-up good and bad texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from formcast.llm import quality

ODD = [None, "", " \t\n", "one", "a b c a b c", "x y x y x y x", "l\nl\n\n \nl", "a b \x0bc\x1fd", "# * | < >", "w " * 20_000, "same line\nsame line\n" * 30]


def sentences(n, seed, mark=""):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeginorstu") for _ in range(rng.randint(3, 9))) for _ in range(n)]
    return " ".join(w + mark for w in words).capitalize() + "."


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def judged(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return sorted(quality.judge_quality(docs).collect())


def test_measures_equal_brute_force(spark):
    texts = [*ODD, *(sentences(80, i) for i in range(10))]
    for r in judged(spark, texts):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_bad_texts_go_and_good_ones_stay(spark):
    good = [sentences(100, i) for i in range(60)]
    bad = [sentences(100, 100 + i, mark="###") for i in range(8)]
    kept = [r.kept for r in judged(spark, good + bad + ODD)]
    assert all(kept[:60]) and not any(kept[60:])


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string").withColumn("x", F.lit(1))).count() == 0
