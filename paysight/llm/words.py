"""Words of a text column, found and hashed for many documents at once.

Texts are handled as the UTF-8 bytes of an Arrow column. Every byte of a
character outside ASCII is 0x80 or more, so a table of 256 entries tells word
bytes from separators, and whole batches are split without a loop over
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
# Digits, letters and everything outside ASCII.
LETTERS_AND_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
# Everything but space, tab, line feed, vertical tab, form feed and return.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if n not in _POWERS:
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _POWERS.clear()
        _POWERS[n] = np.cumprod(up), np.cumprod(down)
    return _POWERS[n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is even."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of documents; those of document i are first[i]:first[i + 1]."""

    data: np.ndarray  # the texts' bytes, A-Z lower-cased
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Split texts into the longest runs of ``word_bytes``; A-Z count as a-z."""
    data = LOWER[data]
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    begin = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, begin, end, np.searchsorted(begin, offsets), _codes(data, begin, end))


def _codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over all bytes."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * down[begin])


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    return find_words(*text_bytes(texts), word_bytes)


def word_codes(text: str, word_bytes: np.ndarray) -> np.ndarray:
    """Hashes of the words of one short text."""
    return words_of(pa.array([text], pa.large_string()), word_bytes).code


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts reach ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
