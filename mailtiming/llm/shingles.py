"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mailtiming.llm.hashing import BYTE_VALUES, mixed, powers, text_bytes

#: Words are runs of bytes other than space and the controls from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_VALUES = BYTE_VALUES.copy()
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_VALUES[_SPACE] = 0


@dataclass
class ShingleSets:
    """The shingle sets of a run of texts, as (shingle, text) pairs in order of the shingle.

    ``sizes`` and ``keys`` have one entry per text; equal sets have equal keys.
    """

    shingles: np.ndarray
    texts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ignoring the case of A to Z, and the text that each is in."""
    space = _SPACE[data]
    first = np.ones(len(data), bool)
    first[1:] = space[:-1]
    begins = ends[:-1]
    first[begins[begins < len(data)]] = True
    starts = np.flatnonzero(first & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _VALUES[data[starts[0]:]] * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(ends, starts, side="right") - 1


def shingle_sets(texts: pa.Array, words: int = 5) -> ShingleSets:
    """Every text's distinct runs of ``words`` words.

    A text with fewer words has them all as its only shingle; one without
    words, or NULL, has an empty set of size 0.
    """
    data, ends = text_bytes(texts)
    hashes, owner = _word_hashes(data, ends)
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    count = np.bincount(owner, minlength=len(texts))
    whole = max(0, len(hashes) - words + 1)
    runs = np.zeros(whole, np.uint64)
    for k in range(words):
        runs += hashes[k:k + whole] * factors[k]
    inside = owner[:whole] == owner[words - 1:] if whole else np.empty(0, bool)
    runs, run_owner = runs[inside], owner[:whole][inside]
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        begin = (np.cumsum(count) - count)[short]
        sums = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            there = count[short] > k
            sums[there] += hashes[begin[there] + k] * factors[k]
        runs, run_owner = np.append(runs, sums + count[short].astype(np.uint64)), np.append(run_owner, short)
    runs = mixed(runs)
    order = np.lexsort((run_owner, runs))
    runs, run_owner = runs[order], run_owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (run_owner[1:] != run_owner[:-1])
    runs, run_owner = runs[new], run_owner[new]
    keys = np.zeros(len(texts), np.uint64)
    np.add.at(keys, run_owner, mixed(runs + np.uint64(1)))
    return ShingleSets(runs, run_owner, np.bincount(run_owner, minlength=len(texts)), keys)
