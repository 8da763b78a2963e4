"""Dealing records to weighted shards by rendezvous hashing.

Each record scores every shard with a hash of its own key and the shard's number and
goes to the shard with the highest score. Adding a shard adds one score and changes no
other, so the only records that move are those that the new shard wins. Everything is
a column expression; no record needs to know about any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_BITS = 53
SLOT_BUCKETS = 256


def _score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)`` for u uniform in (0, 1): wins in proportion to the weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 64 - _MANTISSA_BITS)
    uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << _MANTISSA_BITS))
    return F.struct((F.lit(-weight) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))


def winning_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``; null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = [_score(key, i, w) for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"].cast("int")


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard``, and ``grown_shard``: the shard if one more of mean weight were added.

    The result depends on the key and the weights alone, so repeated keys stay
    together and nothing else about a record matters. Columns of these names are
    replaced.
    """
    grown = [*weights, sum(weights) / len(weights)]
    return docs.withColumns({"shard": winning_shard(F.col(key), weights), "grown_shard": winning_shard(F.col(key), grown)})


def number_slots(assigned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``: each record's gapless position (from 0) within its shard.

    A shard may hold too many records for one task to number. Its records are numbered
    within ``SLOT_BUCKETS`` hash buckets, and each bucket starts after the ones before
    it; the table of starts has one row per shard and bucket, which bounds its broadcast.
    """
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(SLOT_BUCKETS)).cast("int")
    rows = assigned.withColumn("_bucket", bucket)
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_bucket").orderBy(key)
    return (
        rows.withColumn("slot", F.row_number().over(within).cast("long") - 1)
        .join(F.broadcast(starts), ["shard", "_bucket"])
        .withColumn("slot", F.col("slot") + F.col("_start"))
        .drop("_bucket", "_start")
    )


def write_shards(docs: DataFrame, path: str, weights: list[float], files_per_shard: int = 1, key: str = "doc_id") -> None:
    """Write the documents as Parquet below ``path``, one ``shard=<n>`` folder per shard."""
    spread = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(files_per_shard))
    assigned = docs.withColumn("shard", winning_shard(F.col(key), weights))
    assigned.repartition(len(weights) * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)
