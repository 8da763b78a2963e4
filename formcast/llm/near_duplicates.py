"""Finding near-duplicate documents by an n-gram Jaccard join.

A document is the set of its word n-grams. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold, and documents connected by links form a
component. The join works in four steps:

1. Documents with equal sets are represented by the one with the smallest id.
2. Representatives that agree on a band of min-hashes are candidates. With the settings
   below, a pair at the threshold misses every band with a probability near 1e-12, so
   candidate search loses no link in practice. Connected candidates form families.
3. Within a family, a token-group matrix finds the links: documents are put into groups
   of similar ones, each with the union of its members' tokens. A document is compared
   with a group's members only if its overlap with that union could reach the threshold.
   Large families are cut into blocks, and every pair of blocks is a task of its own.
4. The links found are connected into components.

Pairs are never written out: each task returns a spanning tree of the links it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.session import materialize

BANDS, ROWS_PER_BAND = 47, 5
GROUP_SIZE = 64
BLOCK_SIZE = 1500

_LOWER = bytes(range(256)).lower()
_random = np.random.default_rng(20240229)
_SHINGLE_WEIGHTS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_MIN_HASH_WEIGHTS = _random.integers(1, 1 << 63, (BANDS * ROWS_PER_BAND, 1), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words of ``text``, A-Z in lower case.

    A text of fewer words is one shingle; null and wordless texts have none.
    """
    words = (text or "").encode("utf-8").translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if len(words) < size:
        size = len(words)
    last = len(hashes) - size + 1
    mixed = sum(hashes[i : last + i] * _SHINGLE_WEIGHTS[i] for i in range(size)) + np.uint64(size)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _SHINGLE_WEIGHTS[-1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def band_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-hashes of ``tokens``; similar sets share some."""
    least = np.full(len(_MIN_HASH_WEIGHTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(tokens), 2048):
        np.minimum(least, (tokens[start : start + 2048] * _MIN_HASH_WEIGHTS).min(axis=1), out=least)
    bands = least.reshape(BANDS, ROWS_PER_BAND)
    mixed = (bands * _SHINGLE_WEIGHTS[:ROWS_PER_BAND]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(31))).astype(np.int64)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set (null if it is empty) and its ``bands``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "bands": [band_hashes(s) if len(s) else None for s in sets],
                }
            )

    kept = docs.select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInPandas(sketch, f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>")


def connect(edges: DataFrame) -> DataFrame:
    """The ``component`` (its smallest node) of every ``node`` of the links ``a`` - ``b``.

    Alternates two steps that hang each node's neighbours on the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. A node's smallest
    neighbour is aggregated in each task first, so a node may have any number of links.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(hung.unionByName(least.withColumnRenamed("least", "b")).distinct())
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _links(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of linked queries and members, by a token-group matrix over the members."""
    # Sets that share small tokens are similar, so neighbours in this order make good groups.
    order = sorted(range(len(members)), key=lambda i: members[i][:4].tolist())
    for start in range(0, len(order), GROUP_SIZE):
        group = order[start : start + GROUP_SIZE]
        sizes = np.array([len(members[i]) for i in group])
        union, where = np.unique(np.concatenate([members[i] for i in group]), return_inverse=True)
        held = np.zeros((len(union), len(group)), dtype=np.uint8)
        held[where, np.repeat(np.arange(len(group)), sizes)] = 1
        for q, tokens in enumerate(queries):
            at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
            at = at[union[at] == tokens]
            # A link needs this share of the query's own tokens, so of the union at least.
            if 100 * len(at) < percent * len(tokens):
                continue
            common = held[at].sum(axis=0, dtype=np.int64)
            for i in np.flatnonzero(100 * common >= percent * (len(tokens) + sizes - common)):
                yield q, group[i]


def _link_blocks(families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a`` - ``b`` within each task's rows: ``doc_id``, ``text`` and which ``side`` they are on."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sides = rows["doc_id"].tolist(), rows["side"].to_numpy()
        sets = [shingle_set(text, size) for text in rows["text"]]
        queries, members = (np.flatnonzero((sides == side) | (sides == 2)).tolist() for side in (0, 1))
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        tree = []
        for q, m in _links([sets[i] for i in queries], [sets[i] for i in members], percent):
            a, b = find(queries[q]), find(members[m])
            if a != b:
                root[a] = b
                tree.append((ids[queries[q]], ids[members[m]]))
        return pd.DataFrame(tree, columns=["a", "b"])

    id_type = families.schema["doc_id"].dataType.simpleString()
    return families.groupBy("family", "left", "right").applyInPandas(link, f"a {id_type}, b {id_type}")


def _blocks(families: DataFrame) -> DataFrame:
    """Each document of a family once for every pair of blocks (``left``, ``right``) that its block is in."""
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SIZE).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1)
    return others.select(
        "doc_id", "family", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), side.alias("side")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id that
    links lead to, the document's own included. Null and wordless texts are linked with
    nothing. Rows sharing an id count as one document; rows without an id have no
    component. Other columns are ignored.
    """
    sketches = materialize(_sketch(docs, size))
    copies = sketches.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = materialize(copies.where(F.col("first_id").isNotNull()))

    firsts = sketches.join(copies, (sketches["digest"] == copies["digest"]) & (sketches["doc_id"] == copies["first_id"]), "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    candidates = bands.join(shared, "band").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    families = connect(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    tasks = _blocks(materialize(families)).join(docs.select("doc_id", "text"), "doc_id")
    components = connect(_link_blocks(tasks, size, percent))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(copies, "digest", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Of rows sharing an id one is kept; rows without an id all stay.
    """
    dropped = near_duplicates(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    own_row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_row", own_row).dropDuplicates(["doc_id", "_row"]).select(*docs.columns)
