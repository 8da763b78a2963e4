"""Benchmark passages against a search that compares every window."""

import re

from formcast.llm import decontamination as d

# Made-up items: a long one, one of three words, one without words, a repeated row.
ITEMS = [(1, "a b c d e f g h i j k"), (2, "Short item, here"), (3, "..."), (2, "Short item, here"), (None, "x1 y1 z1"), (4, None)]
TEXTS = [
    (1, "Zero A-B c; d e F g\nh i J, and then more"),
    (2, "a b c d e f g h i"),
    (3, "ü short item here ü"),
    (4, "shorter item here"),
    (5, None),
    (6, ""),
    (7, "x1 y1 z1 x1 y1 z1"),
    (8, "É" * 50_000 + " short ITEM here"),
    (8, "short item here short item here"),
]


def brute(text):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, items = words(text), set(), set()
    for item, benchmark in ITEMS:
        w = words(benchmark)
        for i in range(max(len(w) - 10, 0) + 1 if w else 0):
            window = w[i : i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(items)


def found(spark, max_chars):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in TEXTS], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = d.find_passages(docs, benchmark, max_chars)
    n = d.marked_words(rows["benchmark_match.runs"]).alias("n")
    return rows.select("doc_id", "text", "words", "benchmark_match", n).collect()


def test_matches_equal_brute_force_in_one_and_many_passes(spark):
    for max_chars in (d.MAX_BLOCK_CHARS, 10):
        for r in found(spark, max_chars):
            match = r.benchmark_match
            assert (match["words"], r.n, sorted(match["items"])) == brute(r.text)
            assert r.words == "kept"


def test_runs_point_into_the_original_text(spark):
    runs = {r.doc_id: [r.text[x["start"] : x["end"]] for x in r.benchmark_match["runs"]] for r in found(spark, 10**6)}
    assert runs[1] == ["A-B c; d e F g\nh i J"]
    assert runs[3] == ["short item here"]


def test_empty_tables_and_dropping(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.drop_contaminated(docs, none).count() == len(TEXTS)
    assert d.find_passages(docs.limit(0), none).count() == 0
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert sorted(r.doc_id for r in d.drop_contaminated(docs, benchmark).collect()) == [2, 4, 5, 6]
