"""Words of many texts at once, as numpy arrays.

A word is a run of ASCII letters and digits and of all characters beyond ASCII; ASCII
letters count as lower case. Texts stay in Arrow's UTF-8 buffers: one pass over the bytes
finds every word and its 64-bit hash, without creating a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 19
_SEGMENT = 1 << 15

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
IS_WORD = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)


def codes_of(is_word: np.ndarray) -> np.ndarray:
    """A number for every byte that can be part of a word, and 0 for the others; A-Z count as a-z."""
    codes = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256).astype(np.uint64)[_LOWER]
    codes[~is_word] = 0
    return codes


CODES = codes_of(IS_WORD)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, _SEGMENT + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` (byte positions) of all words; those of text i are
    ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, table: np.ndarray = CODES) -> Words:
    """All words of all texts, in order; ``table`` (see ``codes_of``) says what a word consists of."""
    data, bounds = text_bytes(texts)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = _break_behind(data, min(len(data), at + _SEGMENT), table)
        codes = table[data[at:end]]
        inside = np.zeros(len(codes) + 2, bool)
        np.not_equal(codes, 0, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        joints = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end)] - at
        joints = np.unique(joints[inside[joints] & inside[joints + 1]])
        if len(joints):  # a text ends and the next begins within a run of word bytes
            edges = np.sort(np.concatenate([edges, joints, joints]))
        first, last = edges[::2], edges[1::2]
        codes *= _power(_BASE, len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power(_INVERSE, len(codes))[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    begun = np.concatenate(starts)
    return Words(np.concatenate(hashes), begun, np.concatenate(ends), np.searchsorted(begun, bounds))


def _break_behind(data: np.ndarray, end: int, table: np.ndarray) -> int:
    """The first place from ``end`` on that is not within a word."""
    while end < len(data) and table[data[end - 1]]:
        gaps = np.flatnonzero(table[data[end : end + 256]] == 0)
        end = end + int(gaps[0]) + 1 if len(gaps) else min(len(data), end + 256)
    return end


def hash_of(words: str) -> np.ndarray:
    """The hashes of the words of one text."""
    return words_of(pa.array([words])).hashes


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where those of each text begin.

    A text of fewer words, but at least one, has one shingle of all it has.
    """
    count = np.diff(words.first)
    kept = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(kept)])
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], kept)
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(count < size, kept)
    length = np.repeat(count, kept)
    for k in range(size):
        part = padded[at + k]
        if short.any():
            part = np.where(short & (k >= length), np.uint64(0), part)
        total = total * np.uint64(_BASE) + part
    return mix(total), first


def _cuts(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut: each slice has about ``SLICE_BYTES``, not counting texts of later columns that
    equal the one in the row before."""
    bounds = text_bytes(columns[0])[1]
    for texts in columns[1:]:
        sizes = np.diff(text_bytes(texts)[1])
        sizes[1:][pc.equal(texts[1:], texts[:-1]).fill_null(False).to_numpy(zero_copy_only=False)] = 0
        bounds = bounds + np.concatenate([[0], np.cumsum(sizes)])
    at, rows = 0, len(columns[0])
    while at < rows:
        end = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), rows)
        yield at, end - at
        at = end


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", *more: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one slice hold about ``SLICE_BYTES`` (one row at least).

    With more columns, all their texts count; runs of equal texts in a later column count once.
    """
    for batch in batches:
        for at, length in _cuts(*(batch.column(batch.schema.get_field_index(c)) for c in (column, *more))):
            yield batch.slice(at, length)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``slices`` for a column alone."""
    for at, length in _cuts(texts):
        yield texts.slice(at, length)
