"""Language mixtures of made-up texts in small invented vocabularies."""

import random

from pyspark.sql import functions as F

from formcast.llm import language

VOCABULARIES = {
    "aa": "banto kelima orupa tasimo wenuko ladira pomeki".split(),
    "bb": "schrink gloft zwern knarpf stremp drulz pfonk".split(),
    "cc": "éauli cêtroi ouvèle naiçon quiré louant beauxi".split(),
}


def text(lang, words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARIES[lang]) for _ in range(words))


def labelled(spark):
    rows = [(i, text(lang, 60, i), lang) for i, lang in enumerate(list(VOCABULARIES) * 30)]
    return spark.createDataFrame(rows + [(999, "x y", None), (None, None, "aa")], "doc_id long, text string, lang string")


def identified(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    return [r.language for r in language.identify(docs, language.learn_languages(labelled(spark))).orderBy("doc_id").collect()]


def test_held_out_texts_and_odd_rows(spark):
    texts = [text(lang, 30, 1000 + i) for i, lang in enumerate(list(VOCABULARIES) * 5)]
    found = identified(spark, [*texts, texts[1].upper(), None, "", "123 ... !?", "a", "banto " * 50_000])
    assert [f["lang"] for f in found[:15]] == list(VOCABULARIES) * 5
    assert [f["lang"] for f in found[15:]] == ["bb", "und", "und", "und", found[19]["lang"], "aa"]
    assert found[19]["lang"] in VOCABULARIES
    assert all(0 <= f["share"] <= 1 for f in found)


def test_mixture_shares(spark):
    (found,) = identified(spark, [f"{text('aa', 150, 1)} {text('bb', 50, 2)}"])
    shares = {m["lang"]: m["share"] for m in found["mixture"]}
    assert set(shares) == {"aa", "bb"} and found["lang"] == "aa"
    assert abs(shares["aa"] - 0.75) < 0.12


def test_filter_keeps_columns_and_empty_tables_work(spark):
    docs = labelled(spark)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == docs.where(F.col("text").isNotNull()).count()
    mixed = " ".join(text(lang, 60, 7) for lang in VOCABULARIES)
    more = docs.unionByName(docs.limit(1).withColumn("text", F.lit(mixed)).withColumn("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType)))
    assert not language.keep_identified(more).where("doc_id = -1").isEmpty()
    assert language.keep_identified(docs.limit(0)).count() == 0
