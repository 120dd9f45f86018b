"""Words of UTF-8 text, cut and hashed for whole Arrow columns at once.

Both word rules used here only ever separate at ASCII characters, so words can
be found on the bytes: every byte from 0x80 up belongs to some non-ASCII
character and so to a word.  Hashes are the same on every executor and in every
run; null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; one longer text is still taken whole.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SPACED = np.ones(256, bool)
_SPACED[[0x20, *range(0x09, 0x0E)]] = False

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BYTE_VALUES = np.random.default_rng(20240517).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * SLICE_BYTES)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """So many powers of the hash's factor and of its inverse, modulo 2^64."""
    values = np.full((2, size), [[_STEP], [_UNSTEP]], np.uint64)
    values[:, 0] = 1
    return tuple(np.cumprod(values, axis=1, dtype=np.uint64, out=values))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts: bytes ``data[start[i]:end[i]]``; text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def of(self, text: int) -> slice:
        return slice(int(self.first[text]), int(self.first[text + 1]))

    def text(self, word: int) -> str:
        return self.data[self.start[word]:self.end[word]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line feed, and where each text starts (with the end appended)."""
    kind = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind), pa.scalar("\n", kind))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def segment_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    # Those for one longer text aren't kept, as a worker process lives on for other jobs.
    powers, inverse = _usual_powers() if len(data) < 2 * SLICE_BYTES else _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_VALUES[data], powers[:len(data)], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[end] - total[start]) * inverse[start])


def find_words(texts: pa.Array, *, spaced: bool, lower: bool = True) -> Words:
    """The words of each text: runs without white space (``spaced``), or runs of digits, letters and non-ASCII characters.

    ``lower`` turns A-Z into a-z first; the other rule always does.
    """
    data, starts = text_bytes(texts)
    if lower or not spaced:
        data = _LOWER[data]
    inside = (_SPACED if spaced else _ALNUM)[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, starts), segment_hashes(data, start, end))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words; none when there are fewer words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * _GRAM + words[j:j + n]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes of text, so that memory follows neither row count nor length."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
