"""A byte-level BPE tokenizer read from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

# How such a tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's splitter gives up on white space of several hundred thousand characters.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable Latin-1 characters
    for themselves, and code points from 256 on for the other bytes in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids as the ``tokenizers`` library gives them, mostly by the quicker ``tiktoken``.

    ``token_bytes`` holds the bytes of each id.
    """

    def __init__(self, tokenizer_json: str) -> None:
        model, letters = json.loads(tokenizer_json), byte_letters()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self._quick = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._json = tokenizer_json

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    def encode(self, text: str, special: bool = False) -> list[int]:
        """The ids of ``text``; with ``special``, special tokens written in it get their own ids."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            self._exact.encode_special_tokens = not special
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._quick.encode(text, allowed_special="all") if special else self._quick.encode_ordinary(text)
