"""Laws of weighted rendezvous sharding."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from formcast.llm import sharding


def test_growth_moves_records_only_into_the_new_shard(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("replaced"))
    rows = sharding.assign_shards(docs, [1.0] * 8).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {8}
    assert 0.07 < len(moved) / len(rows) < 0.16
    nine = sharding.assign_shards(docs, [1.0] * 9).collect()
    assert {r.doc_id: r.grown_shard for r in rows} == {r.doc_id: r.shard for r in nine}


def test_shares_follow_weights(spark):
    docs = spark.range(9000).withColumnRenamed("id", "doc_id")
    share = Counter(r.shard for r in sharding.assign_shards(docs, [1.0, 2.0, 3.0]).collect())
    assert [round(share[i] / 1500) for i in range(3)] == [1, 2, 3]


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    keys = [None, None, 5, 5, 5, *range(300)]
    docs = spark.createDataFrame([(k,) for k in keys], "doc_id long")
    slots = defaultdict(list)
    for r in sharding.number_slots(sharding.assign_shards(docs, [1.0] * 4)).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(keys)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0), [1.0])).count() == 0


def test_written_shards_hold_every_document_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "s"), [1.0, 1.0], files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "s"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(50))
    assert {r.doc_id: r.shard for r in back.collect()} == {r.doc_id: r.shard for r in sharding.assign_shards(docs, [1.0, 1.0]).collect()}
