"""Find stretches of text that repeat with a short period, and collapse each to its first period.

A *run* is a stretch of words in which words one period apart are equal, that neither
neighbour extends, and that holds its smallest period at least ``REPEATS`` times. Runs
are found with string synchronising sets, one for each power of two t:

1. Of the hashes of all t-word windows, those at the ends of a stretch of t + 1 windows that
   are the smallest there mark its start as a position of the set. Whether a position is marked depends
   only on the 2t words after it, so equal contexts are marked alike.
2. In a run with a period from t to 2t - 1, the next marked position with the same 2t words lies
   exactly one period on. Such pairs propose periods, which are then extended word by word.
3. Windows inside runs of much smaller periods are left out of the hashes, as all of their positions would
   be marked. Those runs are known from smaller powers, and the shortest from comparing
   words a few places apart.

Many texts are searched at once: each ends in a word that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.hashing import BYTE_VALUES, mixed, pieces, powers, text_bytes

#: How often a run holds its period, at least, and how many words it has.
REPEATS, SHORTEST = 4, 6
#: Periods below this are found by comparing words; it is the first power searched with marked positions.
COMPARED = 4

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first byte, length in bytes and hash of every word; no word reaches over the end of its text."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1])[:len(data)] | edge[:-1]))
    stops = np.flatnonzero(inside & (np.append(~inside[1:], True)[:len(data)] | edge[1:])) + 1
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    lengths = stops - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = BYTE_VALUES[data[inside]] * powers(int(lengths.max()))[place]
    return starts, lengths, mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts and stops."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _marked(hashes: np.ndarray, size: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of windows of ``size`` words, whose hashes are given.

    Windows inside a known run that holds its period ``REPEATS`` times in ``size`` words take no part.
    """
    left_out = np.zeros(len(hashes) + 1, np.int64)
    inner = runs[(runs[:, 2] * REPEATS <= size) & (runs[:, 1] >= size)]
    np.add.at(left_out, inner[:, 0], 1)
    np.add.at(left_out, inner[:, 0] + inner[:, 1] - size + 1, -1)
    hashes = np.where(np.cumsum(left_out[:-1]) > 0, np.uint64(2**64 - 1), hashes)
    least = _window_minima(hashes, size + 1)
    return np.flatnonzero((least < np.uint64(2**64 - 1)) & ((least == hashes[:len(least)]) | (least == hashes[size:])))


def _extended(words: np.ndarray, start: int, stop: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` to ``stop`` in which words ``period`` apart are equal."""
    step = 2 * period
    while True:
        more = words[stop:stop + step] == words[stop - period:stop - period + len(words[stop:stop + step])]
        stop += len(more) if more.all() else int(more.argmin())
        if not len(more) or not more.all():
            break
        step *= 2
    step = 2 * period
    while start:
        low = max(0, start - step)
        more = (words[low:start] == words[low + period:start + period])[::-1]
        start -= len(more) if more.all() else int(more.argmin())
        if not more.all():
            break
        step *= 2
    return start, stop


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs among hashed words as rows of start, length and period, in that order."""
    found = np.empty((0, 3), np.int64)
    for period in range(1, min(COMPARED, len(words))):
        starts, stops = _stretches(words[period:] == words[:-period])
        rows = np.column_stack([starts, stops - starts + period, np.full(len(starts), period)])
        rows = rows[rows[:, 1] >= REPEATS * period]
        # One repeated word also repeats at larger distances.
        root = words[rows[:, :1] + np.arange(period)]
        found = np.concatenate([found, rows[(period == 1) | (root != root[:, :1]).any(axis=1)]])
    size, hashes = 1, mixed(words)
    while REPEATS * max(size, COMPARED) <= len(words):
        if size >= COMPARED:
            marked = _marked(hashes, size, found)
            context = hashes[marked] * np.uint64(3) + mixed(hashes[marked + size])
            order = np.argsort(context, kind="stable")
            gap = np.diff(marked[order])
            pair = (context[order][1:] == context[order][:-1]) & (gap >= size) & (gap < 2 * size)
            proposed = np.column_stack([gap[pair], marked[order][:-1][pair]])
            seen: dict[int, int] = {}
            rows = []
            for period, start in proposed[np.lexsort(proposed.T[::-1])].tolist():
                if start + period + 2 * size <= seen.get(period, 0):
                    continue
                low, seen[period] = _extended(words, start, start + period, period)
                if seen[period] - low >= REPEATS * period:
                    rows.append((low, seen[period] - low, period))
            found = np.concatenate([found, np.array(rows, np.int64).reshape(-1, 3)])
        hashes = mixed(hashes[:-size] * np.uint64(3) + mixed(hashes[size:]))
        size *= 2
    found = found[found[:, 1] >= SHORTEST]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kept: np.ndarray, owner: np.ndarray,
               texts: int) -> pa.Array:
    """Every text's kept words, joined by one space."""
    starts, lengths, owner = starts[kept], lengths[kept], owner[kept]
    # Each word but a text's first takes the white space before it along.
    follows = np.append(False, owner[1:] == owner[:-1])[:len(owner)]
    lengths = lengths + follows
    at = np.repeat(starts - follows - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    out = data[at]
    out[(np.cumsum(lengths) - lengths)[follows]] = 0x20
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, lengths, texts))]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(ends), pa.py_buffer(out)]).cast(pa.string())


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs and the collapsed text of each text."""
    data, ends = text_bytes(texts)
    starts, lengths, hashes = _words(data, ends)
    owner = np.searchsorted(ends, starts, side="right") - 1
    count = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(starts)) + owner
    words = mixed(np.arange(len(starts) + len(texts), dtype=np.uint64) + np.uint64(len(data)))
    words[place] = hashes
    runs = find_runs(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped)[place] == 0
    first = np.cumsum(count + 1) - count - 1
    holder = np.searchsorted(first, runs[:, 0], side="right") - 1
    offsets = np.concatenate([[0], np.cumsum(np.bincount(holder, minlength=len(texts)))]).astype(np.int32)
    fields = [pa.array(runs[:, 0] - first[holder]), pa.array(runs[:, 1].copy()), pa.array(runs[:, 2].copy())]
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return listed, _collapsed(data, starts, lengths, kept, owner, len(texts))


def collapse_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``runs`` and ``collapsed``.

    ``runs`` holds every run's ``start`` (word number from 0), ``length`` and ``period``, ordered by start and
    period. ``collapsed`` is the text without the words that any run holds after its first period, joined
    by single spaces. Words are separated by spaces, tabs and line breaks; their case counts. A NULL text or one without
    words has no runs and collapses to an empty text. Every row is answered for itself, also with a NULL or
    repeated key; other columns are ignored. A text is searched whole, in memory of about 100 bytes a word.
    """
    rows = docs.select(F.col(key), F.col(text))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 1):
                runs, collapsed = _search(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed], [key, "runs", "collapsed"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(search, f"`{key}` {kind}, runs array<struct<start long, length long, period long>>, collapsed string")
