"""Texts of an Arrow batch as flat numpy arrays: no loop runs over characters or words.

A batch's texts lie end to end in one byte array; ``offsets[i]:offsets[i + 1]``
is text ``i``. Long batches are cut between texts into chunks, so memory is
bounded by the chunk size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000

MIX = np.uint64(0xBF58476D1CE4E5B9)
STEP = np.uint64(0x9E3779B97F4A7C15)

SPACE, WORD, SYMBOL = 0, 1, 2


def byte_classes() -> np.ndarray:
    """White space, letters and digits (every byte of a non-ASCII character included), other symbols."""
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = WORD
    table[[i for i in range(128) if chr(i).isalnum()]] = WORD
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    return table


BYTE_CLASS = byte_classes()
ASCII_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, bytes, offsets)`` of runs of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


POWERS = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << 16) - 1, STEP, np.uint64))])


def token_hashes(data: np.ndarray, offsets: np.ndarray, symbols: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token and the index of its text, in reading order.

    Tokens end at white space; with ``symbols`` they also end where letters or
    digits meet other symbols. Tokens over 65,536 bytes reuse position weights.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kind = BYTE_CLASS[data] if symbols else (BYTE_CLASS[data] != SPACE).astype(np.uint8)
    begins = np.empty(len(data), bool)
    begins[0] = True
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * POWERS[place & 0xFFFF], starts)
    kept = kind[starts] != SPACE
    starts = starts[kept]
    return mixed(sums[kept]), np.searchsorted(offsets, starts, "right") - 1


def window_hashes(tokens: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of ``width`` tokens inside one text."""
    count = len(tokens) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = tokens[:count].copy()
    for i in range(1, width):
        value = value * STEP + tokens[i : i + count]
    inside = owner[:count] == owner[width - 1 :]
    return mixed(value[inside]), owner[:count][inside]


def distinct_sorted(keys: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    keys = np.sort(keys)
    return keys[np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))] if len(keys) else keys


def sums_by_text(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of ``values`` for each of ``count`` texts, ``rows`` holding each value's text."""
    return np.bincount(rows, weights=values, minlength=count).astype(np.float64)
