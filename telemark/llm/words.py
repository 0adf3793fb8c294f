"""Words of whole Arrow text columns as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  All texts of a batch are handled at
once on their UTF-8 bytes, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive texts.

    ``first`` holds the index of each text's first word, with the total at
    the end; ``start``, ``end`` and the texts' bounds ``offsets`` are byte
    positions in ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept for later batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        with np.errstate(over="ignore"):
            have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            have[0] = 1
            have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order looks random."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def run_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit key for every run of ``n`` consecutive word keys."""
    if len(keys) < n:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out = np.zeros(len(keys) - n + 1, np.uint64)
        for i in range(n):
            out = out * np.uint64(0xD6E8FEB86659FD93) + keys[i : i + len(out)]
        return mix(out)


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit key of each byte span of ``data``, from one pass of sums over it."""
    if not len(start):
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        values = (_LOWER_VALUES if lower else _VALUES)[data] * _power(_BASE, len(data))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])


def split_words(texts: pa.Array, lower: bool = False, keys: bool = True) -> Words:
    """Words of a string array; null texts have none.

    ``lower`` gives words that differ only in the case of A-Z equal keys;
    without ``keys`` they are left out.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1 + texts.offset)[texts.offset :]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None and n else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    key = span_keys(data, start, end, lower) if keys else np.zeros(0, np.uint64)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), key)


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes at most."""
    texts = batch.column(column).cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield batch.slice(i, min(j, len(texts)) - i)
        i = j


def within(first: np.ndarray, n: int) -> np.ndarray:
    """Start indexes of the runs of ``n`` words that lie inside one text."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    total = int(counts.sum())
    skipped = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(total) + skipped
