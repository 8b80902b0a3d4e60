"""Remove passages that already occur in an earlier document.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller key. Finding equal strings follows prefix doubling:
positions are ranked by a short prefix first, those whose rank is unique drop
out, and the rest are ranked again by a longer one, until it reaches
``length``. Two things keep the moved data near the size of the texts:

* Only *anchors* enter the first ranking: positions whose short string has the
  smallest hash in some window of ``length`` bytes. A repeated string holds an
  anchor at the same place in each of its copies.
* Surviving anchors are sent with the bytes around them, from which one task
  ranks all ``length``-byte strings over the anchor.

A run of one repeated byte has anchors at its ends only. If its string occurs
earlier, all such runs of the document are removed whole.

A short string that very many documents hold, such as a line of boilerplate,
would bring all of them into one task. Its anchors stay with their documents
instead: each group of documents compares the strings over them, and only the
first document with a string in each group is compared between groups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.hashing import mixed, pieces, string_hashes, text_bytes

#: Least length of the first prefix, unless whole strings are shorter.
SHORT = 20
#: Most strings that begin at different places and hold the same anchor.
OVER_ANCHOR = 31
#: Text bytes whose data meet in one task.
TASK_BYTES = 6_000_000
#: Anchors with equal short strings that may meet in one task, about.
FREQUENT = 20_000
#: Bytes searched for anchors at a time.
_AT_ONCE = 1_000_000
#: One in so many documents is searched for short strings that exceed this.
SAMPLED = 256

_PACKED = "place long, packed binary"
_LAST = 2**63 - 1
#: The part of a short string's hash that is kept.
_KEPT = np.uint64(2**40 - 1)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; the bytes of equal significance lie together."""
    planes = [(a.dtype.str, a.shape, np.ascontiguousarray(a.reshape(-1, 1).view(np.uint8).T).tobytes()) for a in arrays]
    held = pickle.dumps(planes)
    return len(held).to_bytes(8, "little") + pa.compress(held, codec="zstd", asbytes=True)


def _unpack(held: bytes) -> list[np.ndarray]:
    planes = pickle.loads(pa.decompress(held[8:], int.from_bytes(held[:8], "little"), codec="zstd", asbytes=True))
    return [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(np.dtype(kind).itemsize, -1).T)
            .view(kind).reshape(shape) for kind, shape, b in planes]


def _dealt(place: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
    """One row for each value of ``place`` with its entries of all arrays."""
    order = np.argsort(place, kind="stable")
    bounds = np.flatnonzero(np.append(True, np.append(place[order][1:] != place[order][:-1], True))) if len(place) else [0]
    rows = [(int(place[order[a]]), _pack(*[x[order[a:b]] for x in arrays])) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["place", "packed"])


def _collected(table: pa.Table) -> list[np.ndarray]:
    return [np.concatenate(part) for part in zip(*map(_unpack, table.column("packed").to_pylist()))]


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    done = 1
    out = values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def _prefix(length: int) -> int:
    """Length of the first prefix of strings of ``length`` bytes."""
    return max(min(length, SHORT), length - OVER_ANCHOR + 1)


def _anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors and the hashes of the short strings there.

    Inside a run of one repeated byte all short strings are equal, and only
    those at its two ends are anchors.
    """
    parts = []
    for start in range(0, len(data), _AT_ONCE):
        low, high = max(0, start - length), min(len(data), start + _AT_ONCE + length)
        at, short = _anchors_of(data[low:high], np.clip(ends, low, high) - low, length)
        own = (at + low >= start) & (at + low < start + _AT_ONCE)
        parts.append((at[own] + low, short[own]))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _anchors_of(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    prefix = _prefix(length)
    short = string_hashes(data, prefix) | np.uint64(1)
    window = length - prefix + 1
    least = _extreme(short, window, np.minimum)
    text = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))
    least = np.where(text[:len(least)] == text[length - 1:], least, np.uint64(0))
    edge = np.zeros(window - 1, np.uint64)
    chosen = _extreme(np.concatenate([edge, least, edge]), window, np.maximum) == short
    alike = (short[1:] == short[:-1]) & (text[:-prefix] == text[prefix:])
    chosen[1:-1] &= ~(alike[1:] & alike[:-1])
    at = np.flatnonzero(chosen)
    return at, short[at]


def _uniform_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of one byte that hold a string of that byte which begins at one of ``starts``, too."""
    for offset in {length - 1, length // 2, length // 4}:
        starts = starts[data[starts] == data[starts + offset]]
    filled = [data[i] for i in starts if (data[i:i + length] == data[i]).all()]
    if not filled:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.concatenate([[0], np.flatnonzero(data[1:] != data[:-1]) + 1, [len(data)]])
    long = (np.diff(bounds) >= length) & np.isin(data[bounds[:-1]], filled)
    return bounds[:-1][long], bounds[1:][long]


def _keys(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return (mixed(keys.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _first_owner(strings: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every entry, the smallest owner among the entries with the same string."""
    order = np.lexsort((owner, strings))
    starts = np.flatnonzero(np.append(True, strings[order][1:] != strings[order][:-1])[:len(order)])
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(owner[order][starts], np.diff(starts, append=len(order)))
    return first


def frequent_strings(rows: DataFrame, length: int) -> np.ndarray:
    """Hashes of the short strings with about ``FREQUENT`` anchors or more, in two documents at least.

    They are estimated from a sample of ``rows`` (``key, text``). The estimate
    decides where strings are compared, not which are found.
    """
    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 1):
                data, ends = text_bytes(batch.column(1))
                at, short = _anchors(data, ends, length)
                owner = _keys(batch.column(0))[np.searchsorted(ends, at, side="right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array((short & _KEPT).view(np.int64))], ["owner", "short"])

    found = (rows.where(F.pmod(F.xxhash64(F.lit("frequent strings"), "key"), F.lit(SAMPLED)) == 0)
             .mapInArrow(list_anchors, "owner long, short long").groupBy("short")
             .agg(F.count("*").alias("held"), F.min("owner").alias("first"), F.max("owner").alias("last"))
             .where((F.col("held") >= FREQUENT / SAMPLED / 2) & (F.col("first") < F.col("last")))
             .select("short").toArrow())
    return np.sort(found.column("short").to_numpy().astype(np.uint64))


def remove_repeats(docs: DataFrame, *, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    Strings are judged on the input texts and never reach across documents;
    ``n_spans`` counts the maximal removed runs. Cuts are made between bytes,
    so ``kept`` may begin or end inside a character. A NULL or empty text has
    nothing to remove. A NULL key counts as the largest; rows with equal keys
    do not remove each other's bytes and must be equal. Other columns are ignored.
    ``length`` may be any positive number.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // TASK_BYTES + 1
    before, window = length - _prefix(length), length - _prefix(length) + 1
    frequent = frequent_strings(rows, length)
    # Places below ``groups`` rank surroundings, the next ``groups`` rank strings, and the rest hold finished marks.
    groups = 3 * blocks

    def rank_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 1):
                data, ends = text_bytes(batch.column(1))
                at, short = _anchors(data, ends, length)
                owner = np.searchsorted(ends, at, side="right") - 1
                order = np.argsort(short)
                at, short, owner = at[order], short[order], owner[order]
                keys = _keys(batch.column(0))[owner]
                place = ((short >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)
                short &= _KEPT
                place = np.where(np.isin(short, frequent), blocks + _block(keys, blocks), place)
                yield _dealt(place, short, keys, (at - ends[owner]).astype(np.uint32))

    def drop_unique(table: pa.Table) -> pa.Table:
        short, owner, at = _collected(table)
        order = np.lexsort((owner, short))
        short, owner, at = short[order], owner[order], at[order]
        new = np.append(True, short[1:] != short[:-1])
        starts = np.flatnonzero(new)
        last = np.append(starts[1:], len(short)) - 1
        common = np.repeat(owner[starts] != owner[last], last - starts + 1) | np.isin(short, frequent)
        return pa.Table.from_batches([_dealt(_block(owner[common], blocks), owner[common], at[common], short[common])])

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, 1):
                keys = _keys(batch.column(0))
                place = _block(keys, blocks)
                found = np.unique(place)
                packed = []
                for block in found:
                    chosen = np.flatnonzero(place == block)
                    data, ends = text_bytes(batch.column(1).take(pa.array(chosen)))
                    packed.append(_pack(keys[chosen], ends, data))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], ["place", "packed"])

    def surroundings(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        if not texts.num_rows or not anchors.num_rows:
            return pa.table({"place": pa.array([], pa.int64()), "packed": pa.array([], pa.binary())})
        owner, at, short = _collected(anchors)
        order = np.argsort(owner, kind="stable")
        owner, at, short = owner[order], at[order].astype(np.int64), short[order]
        spread = np.isin(short, frequent)
        out, strings, done = [], [], np.empty(0, np.int64)
        for held in texts.column("packed").to_pylist():
            keys, ends, data = _unpack(held)
            padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)])
            unique, first = np.unique(keys, return_index=True)
            new = ~np.isin(unique, done)
            done = np.append(done, unique)
            for k, i in zip(unique[new], first[new]):
                a, b = np.searchsorted(owner, [k, k + 1] if k < _LAST else [k, k], side="left")
                b = b if k < _LAST else len(owner)
                if a == b:
                    continue
                size = ends[i + 1] - ends[i]
                place = at[a:b][spread[a:b]]
                if len(place):
                    step = (np.bincount(np.maximum(place - before, 0), minlength=size + 1)
                            - np.bincount(np.minimum(place, size - length) + 1, minlength=size + 1))
                    starts = np.flatnonzero(np.cumsum(step) > 0)
                    strings.append((string_hashes(data[ends[i]:ends[i + 1]], length)[starts], np.full(len(starts), k),
                                    (starts + before).astype(np.uint32)))
                place, rare = at[a:b][~spread[a:b]], short[a:b][~spread[a:b]]
                if not len(place):
                    continue
                around = padded[(ends[i] + place)[:, None] + np.arange(before + length)]
                low = np.maximum(0, before - place)
                high = np.minimum(window, size - length - place + before + 1)
                out.append((rare, np.full(len(place), k), place.astype(np.uint32), low.astype(np.uint8),
                            high.astype(np.uint8), around))
        dealt = []
        if out:
            short, owner, place, low, high, around = (np.concatenate(x) for x in zip(*out))
            order = np.argsort(short)
            dealt.append(_dealt((short % np.uint64(groups)).astype(np.int64)[order], owner[order],
                                place[order], low[order], high[order], around[order]))
        if strings:
            string, owner, place = (np.concatenate(x) for x in zip(*strings))
            later = owner > _first_owner(string, owner)
            dealt.append(_dealt(2 * groups + _block(owner[later], blocks), owner[later], place[later],
                                np.ones(np.count_nonzero(later), np.uint64)))
            string, owner, place = string[~later], owner[~later], place[~later]
            dealt.append(_dealt(groups + (string % np.uint64(groups)).astype(np.int64), string, owner, place))
        return pa.Table.from_batches(dealt)

    def rank_strings(table: pa.Table) -> pa.Table:
        kind = table.column("place")[0].as_py() // groups
        if kind == 0:
            owner, place, mask = rank_surroundings(table)
        elif kind == 1:
            string, owner, place = _collected(table)
            mask = (owner > _first_owner(string, owner)).astype(np.uint64)
        else:
            owner, place, mask = _collected(table)
        some = mask > 0
        return pa.Table.from_batches([_dealt(_block(owner[some], blocks), owner[some], place[some], mask[some])])

    def rank_surroundings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, place, low, high, around = _collected(table)
        offset = np.arange(window)
        # Equal surroundings are ranked once, for the smallest key that has them.
        ends = low.astype(np.uint64) * np.uint64(256) + high
        alike = np.concatenate([string_hashes(around[i:i + 8_192], before + length)[:, 0]
                                for i in range(0, len(around), 8_192)]) ^ mixed(ends)
        order = np.lexsort((owner, alike))
        new = np.append(True, alike[order][1:] != alike[order][:-1])
        group = np.empty(len(owner), np.int64)
        group[order] = np.cumsum(new) - 1
        sole = order[new]
        strings = np.concatenate([string_hashes(around[sole[i:i + 8_192]], length) for i in range(0, len(sole), 8_192)])
        row, column = np.nonzero((offset >= low[sole][:, None]) & (offset < high[sole][:, None]))
        first = np.full((len(sole), window), _LAST)
        first[row, column] = _first_owner(strings[row, column], owner[sole][row])
        mask = np.concatenate([((first[group[i:i + 8_192]] < owner[i:i + 8_192, None]).astype(np.uint64)
                                << offset.astype(np.uint64)).sum(axis=1, dtype=np.uint64)
                               for i in range(0, len(owner), 8_192)])
        return owner, place, mask

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        owner, at, mask = _collected(marks) if marks.num_rows else (np.empty(0, np.int64),) * 3
        order = np.argsort(owner, kind="stable")
        owner, at, mask = owner[order], at[order].astype(np.int64), mask[order].astype(np.uint64)
        out: list[tuple] = []
        for held in texts.column("packed").to_pylist():
            keys, ends, data = _unpack(held)
            left, right = np.searchsorted(owner, keys, side="left"), np.searchsorted(owner, keys, side="right")
            for i, k in enumerate(keys):
                own = data[ends[i]:ends[i + 1]]
                step = np.zeros(len(own) + 1, np.int64)
                if left[i] < right[i]:
                    bits = (mask[left[i]:right[i], None] >> np.arange(window, dtype=np.uint64)) & np.uint64(1)
                    row, column = np.nonzero(bits)
                    starts = np.unique(at[left[i]:right[i]][row] - before + column)
                    step[starts] += 1
                    step[starts + length] -= 1
                    first, last = _uniform_runs(own, starts, length)
                    step[first] += 1
                    step[last] -= 1
                gone = np.cumsum(step[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                out.append((None if k == _LAST else int(k), len(own), int(gone.sum()), spans, own[~gone].tobytes()))
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
            [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])],
            names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    texts = rows.mapInArrow(pack_texts, _PACKED)
    anchors = rows.mapInArrow(rank_anchors, _PACKED).groupBy("place").applyInArrow(drop_unique, _PACKED)
    marks = (texts.groupBy("place").cogroup(anchors.groupBy("place")).applyInArrow(surroundings, _PACKED)
             .groupBy("place").applyInArrow(rank_strings, _PACKED))
    return texts.groupBy("place").cogroup(marks.groupBy("place")).applyInArrow(
        cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
