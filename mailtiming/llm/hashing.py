"""Vectorised hashing of the bytes in Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time, which bounds a task's working memory.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
#: A random odd value for every byte.
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    out = np.full(n, pow(_BASE, sign, 2**64), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` bytes along the last axis; equal runs have equal hashes anywhere."""
    size = data.shape[-1]
    sums = np.zeros((*data.shape[:-1], size + 1), np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(size), axis=-1, out=sums[..., 1:])
    return mixed((sums[..., length:] - sums[..., :-length]) * powers(size - length + 1, -1))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each begins and ends; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[ends[0]:ends[-1]] if held else np.empty(0, np.uint8)
    return data, ends - ends[0]


def pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``PIECE_BYTES`` bytes."""
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
