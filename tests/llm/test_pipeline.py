"""The whole pipeline over a sample store with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd_store):
    docs = spark.read.parquet(f"{odd_store}/documents.parquet")
    # Columns named like those that the stages work with.
    kept = ["language", "benchmark_match", "spans", "doc"]
    docs = docs.select("*", *[F.col("doc_id").alias(c) for c in kept])
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_store)
        assert docs.columns == columns
        assert docs.where(" OR ".join(f"{c} <> doc_id" for c in kept)).isEmpty()
    packed = corpus_pipeline.run(spark, odd_store)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left == {r.doc_id for r in docs.select("doc_id").collect()} and left < ids
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in sizes) <= 1024
