"""Finding secrets in texts, and telling live ones from copied examples.

Patterns find credentials, and candidates: long mixed strings of letters and digits. The
hashes of all found values are aggregated over the whole corpus by the distinct owners
(sources) that hold them. A value that many owners have is a copied example; one that few
have looks live, which also turns a candidate into a finding.

Everything is DataFrame expressions. Only spans and hashes are shuffled, never texts
without a finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.expressions import let, running
from formcast.session import materialize, scratch_path

# A value held by this many distinct owners is taken for a copied example.
EXAMPLE_OWNERS = 5
REDACTED = "[secret]"

# Each kind's pattern, the group that holds the value, and the value's least length.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 2, 12),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
    "key": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
CANDIDATE = "key"


def _spans(text: Column, kind: str) -> Column:
    """The matches of one kind: ``start``, ``rank`` (of the kind), ``end``, ``kind`` and ``hash`` of the value.

    Splitting at the pattern gives the text between matches, whose lengths place them.
    """
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    matches = F.filter(
        F.arrays_zip(F.split(text, pattern).alias("before"), found.alias("found"), values.alias("value")), lambda m: m["found"].isNotNull()
    )
    ends = lambda ms: running(ms, F.lit(0), lambda end, m: end + F.length(m["before"]) + F.length(m["found"]))
    span = lambda m, end: F.struct(
        (end - F.length(m["found"])).alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
        F.xxhash64(m["value"]).alias("hash"), (F.length(m["value"]) >= least).alias("long"),
    )
    placed = F.filter(let(matches, lambda ms: F.zip_with(ms, ends(ms), span)), lambda s: s["long"])
    spans = F.transform(placed, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "hash")]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,hash:bigint>>"))


def find_spans(text: Column) -> Column:
    """All spans of ``text`` by start, then kind, in characters with exclusive ends; none for null.

    Matches of one kind do not overlap; those of different kinds may.
    """
    return F.sort_array(F.concat(*[_spans(F.coalesce(text, F.lit("")), kind) for kind in KINDS]))


def judge_spans(found: DataFrame, owner: str = "source") -> DataFrame:
    """``found`` (rows with ``spans``) with ``live`` added to every span, and copied candidates removed.

    Null owners count as one owner. A value that holds a large share of all rows is
    aggregated in each task first, and the join back can be split at it.
    """
    found = materialize(found.withColumn("_row", F.monotonically_increasing_id()))
    each = found.select("_row", F.coalesce(owner, F.lit("")).alias("_owner"), F.explode("spans").alias("span"))
    owned = each.groupBy(F.col("span.hash").alias("hash"), "_owner").agg(F.lit(1).alias("one"))
    owners = owned.groupBy("hash").agg(F.count("one").alias("owners"))
    live = F.col("owners") < EXAMPLE_OWNERS
    judged = (
        each.join(owners, each["span.hash"] == owners["hash"])
        .where(live | (F.col("span.kind") != CANDIDATE))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.rank", "span.end", "span.kind", live.alias("live")))).alias("_judged"))
    )
    none = F.array().cast(judged.schema["_judged"].dataType)
    return found.join(judged, "_row", "left").withColumn("spans", F.coalesce("_judged", none)).drop("_row", "_judged")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with its live spans replaced; overlapping ones are replaced together."""
    live = F.filter(spans, lambda s: s["live"])
    # Before each span, and behind the last, the text since the furthest end so far.
    reached = lambda found: F.concat(F.array(F.lit(0)), running(found, F.lit(0), lambda end, s: F.greatest(end, s["end"])))
    starts = lambda found: F.concat(F.transform(found, lambda s: s["start"]), F.array(F.length(text)))
    between = lambda end, start: F.when(start >= end, text.substr(end + 1, start - end))
    return let(live, lambda found: F.array_join(F.filter(F.zip_with(reached(found), starts(found), between), lambda part: part.isNotNull()), REDACTED))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with live-looking secrets replaced in ``text``, and ``n_chars``, if there is such a column, following it.

    ``source`` names the owner. The texts are scanned once and stored with their spans;
    only documents with a finding are judged. Other columns are unchanged.
    """
    path = scratch_path(docs.sparkSession, "scanned")
    docs.select(F.struct(*docs.columns).alias("doc"), "source", find_spans(F.col("text")).alias("spans")).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    text = redact(F.col("doc.text"), F.col("spans"))
    judged = judge_spans(scanned.where(F.size("spans") > 0)).select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    changed = judged.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    return changed.unionByName(scanned.where(F.size("spans") == 0).select("doc.*"))
