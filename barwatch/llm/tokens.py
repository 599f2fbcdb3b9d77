"""Byte-level BPE ids of whole texts, from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART = 1 << 20
#: The pattern never joins a word with what stands before its single leading space.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_encoding(model_json: str) -> tiktoken.Encoding:
    """The vocabulary's encoder. A special token's string within a text is ordinary text."""
    model = json.loads(model_json)
    special = {t["content"] for t in model.get("added_tokens", [])}
    symbols = _byte_of_symbol()
    ranks = {
        bytes(symbols[c] for c in token): rank
        for token, rank in model["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_parts(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    """The ids of a text; very long texts come in several parts, cut between words."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + _PART) if len(text) - at > _PART else None
        end = cut.start() if cut else len(text)
        yield encoding.encode_to_numpy(text[at:end], disallowed_special=())
        at = end
