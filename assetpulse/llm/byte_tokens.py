"""Byte-level vocabularies: their tokens as bytes, and a fast encoder made of them."""

from __future__ import annotations

import json

import tiktoken

#: Where byte-level vocabularies cut a text before they merge bytes within the parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable characters of Latin-1 stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or (0xA1 <= b and b != 0xAD)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_level_encoding(tokenizer_json: bytes) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level ``tokenizer.json``.

    Its special tokens are left out: their strings inside a text are plain text.
    """
    spec = json.loads(tokenizer_json)
    letters = byte_letters()
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def vocabulary_size(tokenizer_json: bytes) -> int:
    """How many ids the vocabulary takes, its special tokens included."""
    spec = json.loads(tokenizer_json)
    return 1 + max([*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"])])
