"""Vectorised hashing of UTF-8 text held in Arrow buffers.

Texts arrive as Arrow string columns, whose bytes lie in one buffer. They are processed in
blocks of a few MB, so memory does not depend on how many documents a task reads. All hashes
here are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
BLOCK_DOCS = 4096

# An odd base has an inverse modulo 2**64, which turns prefix sums into window hashes.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@dataclass(frozen=True)
class TextBlock:
    """Consecutive documents, or parts of documents: their ids, their bytes end to end, where
    each begins, and for parts their places in the documents."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    places: np.ndarray | None = None

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches with the columns (id, text), or (id, bytes, place), into blocks of about ``block_bytes`` and at most
    ``BLOCK_DOCS`` documents.

    A longer document makes a block of its own. A null text counts as empty.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        places = batch.column(2).to_numpy() if batch.num_columns > 2 else None
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), first + BLOCK_DOCS, len(texts))
            start = offsets[first]
            yield TextBlock(ids[first:last], data[start:offsets[last]], offsets[first:last + 1] - start,
                            None if places is None else places[first:last])
            first = last


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next block of a similar size."""
    return _powers(1 << max(16, int(size).bit_length()), base)[:size]


def forget_powers() -> None:
    """Free the kept powers, which are as long as the longest text so far."""
    _powers.cache_clear()


@lru_cache(maxsize=8)
def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit value for each byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def prefix_hash(data: np.ndarray, seed: int = 1) -> np.ndarray:
    """Running polynomial hash; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(seed)[data] * powers(len(data), BASE), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes [start, end) of each span; equal bytes give equal hashes."""
    shift = powers(len(prefix), BASE_INVERSE)
    return mix((prefix[ends] - prefix[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def window_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position that has so many after it."""
    n = len(prefix) - width
    return mix((prefix[width:] - prefix[:n]) * powers(len(prefix), BASE_INVERSE)[:n])
