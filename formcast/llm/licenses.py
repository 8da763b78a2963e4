"""Recognising known licences by digest.

A text is brought into a canonical form (case, punctuation, copyright lines and
equivalent spellings do not count) and its digest is looked up among those of known
licences. Two units of a document are looked up: the whole text, and each line of it,
since a one-line notice is an entire text of its own. In a whole text, its title, the
numbering of conditions and the names of holders do not count either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.expressions import let
from formcast.llm.license_texts import LICENSE_DIGESTS, LICENSE_NOTICES, LICENSE_TEXTS

# Spellings that make no difference, in folded text, and what they are replaced by.
EQUIVALENT_SPELLINGS = [
    ("licenc", "licens"),
    ("sub licens", "sublicens"),
    ("merchantib", "merchantab"),
    ("non infringement", "noninfringement"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("honour", "honor"),
    ("https", "http"),
]
# Lines that name a holder, or a place for one, and the reservation that follows them.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n]*(?:(?:©|(?:portions )?copyright *(?:\(c\)|©|[\[<{])|(?:copyright|\(c\))(?=[^\n]*\b(?:19|20)[0-9]{2}))[^\n]*"
    r"|all rights reserved[^\p{L}\p{N}\n]*)$"
)
# The words of a title other than "license". Runs of them are matched possessively (*+), without
# a stack frame for each word, so that a text of nothing else may be of any length.
_TITLE_WORD = "(?:the|a|mit|expat|x11|isc|0bsd|bsd|new|modified|revised|simplified|original|freebsd|or|zero|two|three|clause|style|[023]|software) "
# The usual ways to speak of holders. A name of their own is taken from the text's copyright line.
_HOLDER = (
    "(?:(?:the|a|any|all|other|above|named|listed|its|their|his|her|this|of|and|or|holder|holders|copyright|owner|owners|author|authors"
    "|contributor|contributors|regents|university|california|company|foundation|project|organization|institute) ){1,12}"
)
# What stands before a holder's name: in a folded copyright line, and in the terms.
_BEFORE_NAME = "^ *(?:portions )?(?:copyright )?(?:c )?(?:[0-9]+ )*(?:by )?"
_BEFORE_HOLDER = "(?<=neither the name of |provided by |as is and |in no event shall )"
# Parts of a whole folded text that make no difference, and what they are replaced by.
REPLACEABLE_PARTS = [
    (rf"^(?:{_TITLE_WORD})*+license (?:{_TITLE_WORD}|license )*+", ""),
    (r"^copyright .{1,80}? (?=permission is hereby|permission to use|redistribution and use)", ""),
    (r"\b(?:[1-4]|[a-d]|i{1,3}) (?=redistributions |neither the name |the names? )", ""),
    (rf"\bneither the names? {_HOLDER}nor the names of (?:its |their |his |her |any |the |other )*contributors", "neither holder nor contributors"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bsub licens", "sublicens"),
    (rf"\bprovided by {_HOLDER}as is and any express", "provided by holder as is and any express"),
    (rf"\bas is and {_HOLDER}disclaims? all warranties", "as is and holder disclaims all warranties"),
    (rf"\bin no event shall {_HOLDER}be liable", "in no event shall holder be liable"),
    (r"\bpermission notice including the next paragraph shall", "permission notice shall"),
    # Changes that the Free Software Foundation made to its addresses, links and examples.
    (r"\b(?:51 franklin|59 temple|675 mass)[a-z0-9 ]{1,40}? (?:boston|cambridge) ma [0-9 ]{5,10} ?usa ", ""),
    (r"\bhttp fsf org (?=everyone is permitted)", ""),
    (r"\bif not (?:see http www gnu org licenses|write to the free software foundation inc)\b", "if not see the foundation"),
    (r"\bmoe ghoul\b", "ty coon"),
    (r"\buse the gnu library general public license instead\b", "use the gnu lesser general public license instead"),
    (r"\bgnu org philosophy why not lgpl\b", "gnu org licenses why not lgpl"),
]


def _folded(text: Column) -> Column:
    folded = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for other, spelling in EQUIVALENT_SPELLINGS:
        folded = F.replace(folded, F.lit(other), F.lit(spelling))
    return folded


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form, without empty and copyright lines."""
    lines = F.split(_folded(F.regexp_replace(text, COPYRIGHT_LINE, "")), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def whole_digest(lines: Column, text: Column) -> Column:
    """The digest of the canonical ``lines`` of ``text`` as a whole."""
    name = F.trim(F.regexp_replace(_folded(F.regexp_extract(text, COPYRIGHT_LINE, 0)), _BEFORE_NAME, ""))
    whole = F.array_join(lines, " ")
    named = F.concat(F.lit(_BEFORE_HOLDER), name, F.lit(" "))
    whole = F.when(name != "", F.regexp_replace(whole, named, F.lit("holder "))).otherwise(whole)
    for part, replacement in REPLACEABLE_PARTS:
        whole = F.regexp_replace(whole, part, replacement)
    return F.sha2(whole, 256)


def known_licenses(spark, texts=LICENSE_TEXTS, notices=LICENSE_NOTICES, digests=LICENSE_DIGESTS) -> DataFrame:
    """``known_digest`` and ``license`` of each known text (with and without its title) and notice."""
    rows = [(name, text) for name, _, text in texts] + [(name, f"{title}\n{text}") for name, title, text in texts] + list(notices)
    known = spark.createDataFrame(rows, "license string, text string")
    known = known.select("license", whole_digest(canonical_lines(F.col("text")), F.col("text")).alias("known_digest"))
    return known.unionByName(spark.createDataFrame(digests, "license string, known_digest string")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``license`` and ``notices``.

    ``digest`` is that of the whole canonical text, ``license`` the known licence that it
    is (else null) and ``notices`` the licences that its lines name. Null and empty texts
    have the digest of an empty text and match nothing. ``known`` is a hand-kept
    catalogue, small enough to broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    lines = canonical_lines(text)
    unit = lambda digest, whole: F.struct(digest.alias("digest"), F.lit(whole).alias("whole"))
    units = let(lines, lambda ls: F.concat(F.array(unit(whole_digest(ls, text), True)), F.transform(ls, lambda line: unit(F.sha2(line, 256), False))))
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", units.alias("units"))
    each = rows.select("_row", "doc_id", F.explode("units").alias("unit"))
    found = each.join(F.broadcast(known), each["unit.digest"] == known["known_digest"], "left")
    whole = F.col("unit.whole")
    return (
        found.where(whole | F.col("license").isNotNull())
        .groupBy("_row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max(F.when(whole, F.col("unit.digest"))).alias("digest"),
            F.max(F.when(whole, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~whole, F.col("license")))).alias("notices"),
        )
        .drop("_row")
    )
