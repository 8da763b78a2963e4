"""Judging document quality by weak supervision.

Rules look at simple measures of a text and vote for good or bad, or abstain. No rule
decides alone: expectation-maximisation estimates from the votes over all documents how
accurate each rule is, and a document is kept if its posterior probability of being good
is at least one half. The estimate needs only how often each combination of votes
occurs, a table whose size depends on the number of rules alone.

Everything is DataFrame expressions; the words of a text never leave its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.expressions import SPACES, let, rest
from formcast.session import materialize

# A word or number with nothing but punctuation around it.
PLAIN_WORD = r"""(?<![^ \t-\r])["'(\[]?[\p{L}\p{N}'’-]++[.,;:!?"')\]]*+(?![^ \t-\r])"""

MIN_WORDS = 50
MAX_REPEATED = 0.5
EM_STEPS = 15
# Where estimation starts, and how far a rule's accuracy may go: always better than chance.
START_PRIOR, START_ACCURACY = 0.8, 0.8
LEAST_ACCURACY, MOST_ACCURACY = 0.6, 0.98


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in windows of three words that occur at least twice in the text."""
    windows = F.slice(F.arrays_zip(words.alias("a"), rest(words, 1).alias("b"), rest(words, 2).alias("c")), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.transform(windows, lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("hash"), i.alias("at")))
    # Equal windows are neighbours once sorted; both of a pair are repeats.
    neighbours = let(F.sort_array(hashed), lambda s: F.arrays_zip(s.alias("a"), rest(s, 1).alias("b")))
    pairs = F.filter(neighbours, lambda p: p["a"]["hash"] == p["b"]["hash"])
    starts = F.flatten(F.transform(pairs, lambda p: F.array(p["a"]["at"], p["b"]["at"])))
    # A window adds three words, less those that the window before it has covered.
    step = lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"))
    first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(F.array_distinct(starts)), first, step, lambda seen: seen["n"])


def measures(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated words; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.when(F.size(w) > 3, _words_in_repeats(w)).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return F.struct(
        let(words, of_words).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
        F.size(lines).cast("long").alias("n_lines"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
    )


def rules() -> dict[str, Column]:
    """Each rule's vote on a row of measures: 1 for good, -1 for bad, 0 to abstain.

    Most rules know only one sign of bad text and abstain where it is missing.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    plain, length = F.col("n_plain_words") / words, F.col("word_chars") / words
    bad_if = lambda sign: F.when(sign, -1).otherwise(0)
    return {
        "plain_words": F.when(plain < 0.75, -1).when(plain > 0.9, 1).otherwise(0),
        "symbols": bad_if(F.col("n_symbols") > 0.1 * words),
        "capitals": bad_if(F.col("n_capital_runs") > 0.5 * words),
        "repeated_words": bad_if(F.col("n_repeat_words") > 0.3 * words),
        "repeated_lines": bad_if(F.col("n_dup_lines") > 0.3 * lines),
        "word_length": bad_if((length < 2) | (length > 20)),
    }


def posterior(votes: dict[str, Column], prior: float, accuracy: dict[str, float]) -> Column:
    """The probability of a good document, given each rule's vote and accuracy."""
    weigh = lambda p: math.log(p / (1 - p))
    odds = sum((v * weigh(accuracy[name]) for name, v in votes.items()), F.lit(weigh(prior)))
    return F.lit(1.0) / (1 + F.exp(-odds))


def estimate_accuracies(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, float]]:
    """The share of good documents and each rule's accuracy, by expectation-maximisation.

    A rule that never votes keeps its starting accuracy, and so does every rule of an
    empty table.
    """
    patterns = materialize(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    prior, accuracy = START_PRIOR, dict.fromkeys(names, START_ACCURACY)
    for _ in range(EM_STEPS):
        good = posterior({name: F.col(name) for name in names}, prior, accuracy)
        agrees = lambda name: F.when(F.col(name) == 1, F.col("good")).when(F.col(name) == -1, 1 - F.col("good")).otherwise(0)
        sums = patterns.withColumn("good", good).agg(
            (F.sum(F.col("n") * F.col("good")) / F.sum("n")).alias("prior"),
            *[(F.sum(F.col("n") * agrees(n)) / F.nullif(F.sum(F.col("n") * F.abs(n)), F.lit(0))).alias(n) for n in names],
        ).first()
        if sums["prior"] is None:
            break
        prior = min(max(sums["prior"], 0.5), MOST_ACCURACY)
        accuracy = {n: min(max(sums[n] or START_ACCURACY, LEAST_ACCURACY), MOST_ACCURACY) for n in names}
    return prior, accuracy


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, the measures, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED`` of their words in repeats; these are never kept. Null and empty
    texts have no words and fail. Repeated rows are judged alike.
    """
    measured = docs.select(F.col(key), measures(F.col("text")).alias("m")).select(key, "m.words.*", "m.*")
    measured = materialize(measured.drop("words"))
    votes = rules()
    prior, accuracy = estimate_accuracies(measured.select(*[v.alias(n) for n, v in votes.items()]), list(votes))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("quality", posterior(votes, prior, accuracy))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
    )
