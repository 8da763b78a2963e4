"""Aligning the tokens of two tokenizers over the same texts.

Both sides cut a text's bytes into tokens. Every token's first byte lies in exactly one
token of the other side, which an as-of merge of the start positions finds. The union of
both directions holds each pair of overlapping tokens, and positions where tokens of both
sides end cut the text into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formcast.llm.byte_tokenizer import ByteTokenizer
from formcast.llm.joins import COMMON_KEYS, join_counted

# Characters of text that are aligned at once; a longer text is aligned alone.
BATCH_CHARACTERS = 1_000_000

_ALIGNED = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


class Encoder:
    """Turns a text into token ids; ``token_bytes`` holds the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], token_bytes: dict[int, bytes]) -> None:
        self.encode = encode
        self.token_bytes = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.lengths = np.array([len(token) for token in self.token_bytes])

    def join(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def byte_level_encoder(tokenizer_json: str) -> Encoder:
    """A byte-level tokenizer, for the text behind one space."""
    tokenizer = ByteTokenizer(tokenizer_json)
    return Encoder(lambda text: tokenizer.encode(" " + text), tokenizer.token_bytes)


def piece_encoder(model: bytes) -> Encoder:
    """A SentencePiece model, which puts a space before the text itself."""
    pieces = SentencePieceProcessor(model_proto=model)

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Encoder(pieces.encode, {i: piece_bytes(i) for i in range(pieces.vocab_size())})


def _positions(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch with their document and byte range, counted over the joined texts."""
    token = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=sum(map(len, ids)))
    end = lengths[token].cumsum()
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(found) for found in ids]), "token": token, "start": end - lengths[token], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of tokens that share a byte: ``doc, token_a, token_b``."""
    covered = [["doc", "token", "start"], ["doc", "token"]]
    by_a = pd.merge_asof(a[covered[0]], b[covered[0]], on="start", by="doc", suffixes=("_a", "_b"))
    # Tokens that start together are found from both sides: here only those that start within one of the other.
    inner = b.loc[~b["start"].isin(a["start"]), covered[0]]
    by_b = pd.merge_asof(inner, a[covered[0]], on="start", by="doc", suffixes=("_b", "_a"))
    return pd.concat([by_a, by_b])


def _count_pairs(links: pd.DataFrame, a: Encoder, b: Encoder) -> tuple[np.ndarray, pa.StructArray]:
    """The distinct id pairs of each document with their frequencies, and the document of each."""
    key = (links["doc"].to_numpy() * len(a.lengths) + links["token_a"].to_numpy()) * len(b.lengths) + links["token_b"].to_numpy()
    key, times = np.unique(key, return_counts=True)
    key, token_b = np.divmod(key, len(b.lengths))
    doc, token_a = np.divmod(key, len(a.lengths))
    return doc, pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (token_a, token_b, times)], fields=list(_LINK))


def _lists(starts: np.ndarray, total: int, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, total), pa.int32()), values)


def align_texts(texts: list[str], a: Encoder, b: Encoder) -> list[pa.Array]:
    """Per text: number of tokens on each side, of groups and of links, then groups and links."""
    ids_a, ids_b = [], []
    for text in texts:
        pieces = b.encode(text)
        # The byte-level side keeps every byte of a text; the other can change it.
        exact = text and b.join(pieces) == (" " + text).encode()
        ids_a.append(a.encode(text) if exact else [])
        ids_b.append(pieces if exact else [])
    tokens_a, tokens_b = _positions(ids_a, a.lengths), _positions(ids_b, b.lengths)
    docs = np.arange(len(texts))
    links = overlaps(tokens_a, tokens_b)
    pair_doc, pairs = _count_pairs(links, a, b)
    ends = np.intersect1d(tokens_a["end"], tokens_b["end"], assume_unique=True)
    sides = []
    for side in (tokens_a, tokens_b):
        last = np.searchsorted(side["end"], ends, side="right")
        ids = pa.array(side["token"].to_numpy()).cast(pa.string())
        sides.append(pc.binary_join(_lists(np.append(0, last[:-1])[: len(ends)], len(side), ids), ","))
    group_doc = tokens_a["doc"].to_numpy()[np.searchsorted(tokens_a["end"], ends)]
    groups = _lists(np.searchsorted(group_doc, docs), len(ends), pc.binary_join_element_wise(*sides, "|"))
    return [
        pa.array([len(ids) for ids in ids_a], pa.int64()),
        pa.array([len(ids) for ids in ids_b], pa.int64()),
        groups.value_lengths().cast(pa.int64()),
        pa.array(np.bincount(links["doc"], minlength=len(texts)), pa.int64()),
        pc.binary_join(groups, ";"),
        _lists(np.searchsorted(pair_doc, docs), len(pairs), pairs),
    ]


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """The tokens of each document by a byte-level and a SentencePiece tokenizer, aligned.

    ``groups`` lists the ids of both sides between two common ends, written as in
    ``7,8|9;5|6`` for ids 7 and 8 beside 9, then 5 beside 6. ``n_links`` is the number of pairs
    of overlapping tokens, and ``links`` says how many ``times`` each id pair is among them. A text that is null,
    empty or changed by a tokenizer has no tokens. Texts of any length are aligned whole;
    repeated rows are aligned each time; other columns are ignored. The vocabularies are
    read here and broadcast.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level_path).read_text("utf-8"), Path(piece_path).read_bytes()))
    keyed = docs.select("doc_id", "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level_encoder(files.value[0]), piece_encoder(files.value[1])
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            size, first = 0, 0
            for i, text in enumerate([*texts, None]):
                if text is None or (i > first and size + len(text) > BATCH_CHARACTERS):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:i], *align_texts(texts[first:i], *encoders)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
                    )
                    size, first = 0, i
                size += len(text or "")

    return keyed.mapInArrow(align, _ALIGNED.format(keyed.schema["doc_id"].dataType.simpleString()))


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair: ``a, b, n``, and whether no pair
    of the same ``b`` has more (``best``)."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_KEYS) -> DataFrame:
    """Per document with links: how many have the best pair of their ``b``, and the sum of their pairs' counts.

    ``aligned`` and ``counts`` (of :func:`count_links`) are read several times, so pass stored tables.
    """
    links = join_counted(aligned.select("doc_id", F.inline("links")), counts, ["a", "b"], common_pairs)
    return links.groupBy("doc_id").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
