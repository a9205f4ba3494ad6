"""Texts of an Arrow column as flat byte arrays, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text worked on at a time, unless a single text is longer.
SLICE_BYTES = 2 << 20

_PRIME = 0x100000001B3
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offset into them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of whole texts of about SLICE_BYTES."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start byte, end byte and 64-bit hash of every word: a run without ASCII white space."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1] if len(data) else solid
    starts = np.flatnonzero(solid & ~before)
    after = np.concatenate((solid[1:], [False])) & ~edge[1:] if len(data) else solid
    ends = np.flatnonzero(solid & ~after) + 1
    if not len(starts):
        return starts, starts, ends, np.zeros(0, np.uint64)
    lengths = ends - starts
    chars = np.flatnonzero(solid)
    first = np.cumsum(lengths) - lengths
    depth = np.arange(len(chars)) - np.repeat(first, lengths)
    powers = np.concatenate(([1], np.full(int(lengths.max()), _PRIME, np.uint64))).astype(np.uint64).cumprod(dtype=np.uint64)
    hashes = mix(np.add.reduceat(BYTE_CODES[data[chars]] * powers[depth], first))
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends, hashes


def windows(rows: np.ndarray, hashes: np.ndarray, length: int, salt: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words inside one row."""
    count = len(rows) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, factor = np.zeros(count, np.uint64), 1
    for k in range(length):
        factor = factor * (_PRIME + 2 * salt) % 2**64
        total += hashes[k:k + count] * np.uint64(factor)
    first = np.flatnonzero(rows[:count] == rows[length - 1:])
    return first, mix(total[first])
