"""The operations of this subpackage applied to whole tables of a store.

Each function takes ``(spark, store_dir)`` and returns one row per document, page or
piece. Texts are condensed to counts, digests and spans; the operations themselves
return the texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import alignment, decontamination, language, licenses, near_duplicates, packing, page_text, quality, secrets, sharding, toxicity, warc
from formcast.session import materialize, scratch_path

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/{name}.parquet")


def _joined_digest(ids: Column) -> Column:
    """SHA-256 of the strings in ``ids``, sorted and joined by commas."""
    return F.sha2(F.array_join(F.sort_array(ids), ","), 256)


def _held_out() -> Column:
    """A fixed fifth of the documents, from whose labels no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def benchmark_contamination(spark: SparkSession, store_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of benchmark items."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, store_dir, "benchmark"))
    match = F.col("benchmark_match")
    return found.select(
        "doc_id",
        match["words"].alias("n_words"),
        decontamination.marked_words(match["runs"]).alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        _joined_digest(match["items"]).alias("items_sha256"),
        (F.size(match["runs"]) > 0).alias("contaminated"),
        F.transform(match["runs"], lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
    )


def document_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    """The shard of each document, its position there, and its shard after growth by one."""
    docs = _table(spark, store_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.number_slots(sharding.assign_shards(docs, [1.0] * SHARDS))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, store_dir: str) -> DataFrame:
    """The main language of each document, by a model that has not seen the held-out ones."""
    docs = _table(spark, store_dir, "documents")
    model = language.learn_languages(docs.where(~_held_out()))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"), F.col("language.mixture").alias("mixture"),
    )


def packed_pieces(spark: SparkSession, store_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, store_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, store_dir: str) -> DataFrame:
    """The toxicity of each document, by a model that has not seen the held-out ones' labels."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "text")
    labels = _table(spark, store_dir, "labels").where(~_held_out())
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, store_dir, "pages").select("page_id", "url", page_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """The measures of each document, and whether its quality suffices to keep it."""
    judged = quality.judge_quality(_table(spark, store_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_secrets(spark: SparkSession, store_dir: str) -> DataFrame:
    """The secrets found in each document, by kind and as ``kind:start:end`` spans."""
    docs = _table(spark, store_dir, "documents").select("doc_id", "source", secrets.find_spans(F.col("text")).alias("spans"))
    spans = F.col("spans")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.judge_spans(docs).select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(F.filter(spans, lambda s: s["kind"] != secrets.CANDIDATE)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_components(spark: SparkSession, store_dir: str) -> DataFrame:
    """The near-duplicate component of each document, by 4-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, store_dir, "documents"), size=4, percent=85)


def document_licenses(spark: SparkSession, store_dir: str) -> DataFrame:
    """The known licence that each document is, and those that its lines name."""
    return licenses.find_licenses(_table(spark, store_dir, "documents"), licenses.known_licenses(spark))


def document_alignments(spark: SparkSession, store_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer overlap in each document."""
    docs = _table(spark, store_dir, "documents")
    aligned = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    path = scratch_path(spark, "alignment")
    aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    weights = alignment.weigh_links(stored, materialize(alignment.count_links(stored)))
    return stored.drop("links").join(weights, "doc_id", "left").na.fill(0, ["n_best", "count_sum"])


def archived_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write all web pages to WARC archives that store each payload once, and describe the records read back."""
    pages, path = _table(spark, store_dir, "pages"), scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    key = pages.schema["page_id"].dataType
    # The digest of a stored payload is taken anew.
    digest = F.coalesce(warc.payload_digest(F.col("payload")), "payload_digest")
    return records.select(
        F.col("page_id").cast(key).alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )
