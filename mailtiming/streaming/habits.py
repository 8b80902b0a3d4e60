"""Notice that a user has begun to read mail at other hours than before.

For every user the stream keeps the usual reading hours, in which older reads weigh less and less, and
the latest ``LATEST`` reads, which are not part of them yet. The habit has changed when the latest reads
lie close together but far from the usual hours. They then become the usual hours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailtiming.functions.time import epoch_micros
from mailtiming.operators.activity import is_interaction

#: Reads that are compared with the usual hours, and how many of those must be known (by weight).
LATEST, KNOWN = 10, 15.0
#: What is left of a read's weight after each later one.
FADING = 0.98
#: Hours apart that still count as close; largest and smallest shares of close pairs for a change.
CLOSE, FAR_SHARE, NEW_SHARE = 2, 0.25, 0.6

#: What is kept of a user, and with it the changes that were found in the same reads.
HABIT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("usual", T.ArrayType(T.DoubleType())),
    T.StructField("latest", T.ArrayType(T.LongType())),
])
_FOUND_SCHEMA = ("user_id long, usual array<double>, latest array<long>,"
                 " changes array<struct<changed_hour: long, usual_hour: int, new_hour: int>>")

_HOURS = np.arange(24)
_NEAR = (np.minimum((_HOURS[:, None] - _HOURS) % 24, (_HOURS - _HOURS[:, None]) % 24) <= CLOSE).astype(float)


def _busiest(hours: np.ndarray) -> int:
    """The hour with the most reads close to it; among equals, the one with the most reads of its own."""
    return int(np.lexsort((-hours, -(_NEAR @ hours)))[0])


def follow_users(usual: np.ndarray, latest: np.ndarray, held: np.ndarray, reads: np.ndarray,
                 counts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Take in further reads of many users; update their state in place and return the changes found.

    Every user has a row of ``usual`` (weights of 24 hours) and of ``latest``, of which the first ``held`` are
    set. ``reads`` are hours since 1970, ``counts`` of them for each user in turn, in order. A change is the row, the
    hour of the first read of the new habit, the usual hour before, and the new one.
    """
    found = []
    first = np.cumsum(counts) - counts
    by_count = np.argsort(-counts, kind="stable")
    going = np.searchsorted(-counts[by_count], -np.arange(counts.max(initial=0)), side="left")
    for step, users in enumerate(going):
        rows = by_count[:users]
        hours = reads[first[rows] + step]
        full = held[rows] == LATEST
        few = rows[~full]
        latest[few, held[few]] = hours[~full]
        held[few] += 1
        rows = rows[full]
        usual[rows] *= FADING
        usual[rows, latest[rows, 0] % 24] += 1
        latest[rows] = np.column_stack([latest[rows, 1:], hours[full]])
        rows = rows[usual[rows].sum(axis=1) >= KNOWN]
        if not len(rows):
            continue
        now = np.zeros((len(rows), 24))
        np.add.at(now, (np.arange(len(rows))[:, None], latest[rows] % 24), 1)
        pairs, now = ((now @ _NEAR) * now).sum(axis=1), now / LATEST
        close = pairs > NEW_SHARE * LATEST ** 2
        for i in np.flatnonzero(pairs == NEW_SHARE * LATEST ** 2):  # here the rounding of shares decides, as it always has
            close[i] = now[i] @ _NEAR @ now[i] >= NEW_SHARE
        rows, now = rows[close], now[close]
        before = usual[rows] / usual[rows].sum(axis=1, keepdims=True)
        near = before @ _NEAR
        changed = (near * now).sum(axis=1) <= FAR_SHARE * (near * before).sum(axis=1)
        for row, old, new in zip(rows[changed], before[changed], now[changed]):
            found.append((int(row), int(latest[row, 0]), _busiest(old), _busiest(new)))
            usual[row], held[row] = new * LATEST, 0
    return found


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        usual, latest = np.zeros((n, 24)), np.zeros((n, LATEST), np.int64)
        length = lambda name: batch[name].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = lambda name: batch[name].flatten().to_numpy(zero_copy_only=False)
        usual[length("usual") > 0] = values("usual").reshape(-1, 24)
        held = length("latest")
        latest[np.arange(LATEST) < held[:, None]] = values("latest")
        seen = np.where(held > 0, latest[np.arange(n), held - 1], -1)
        reads, user = values("reads"), np.repeat(np.arange(n), length("reads"))
        later = reads > seen[user]
        found = sorted(follow_users(usual, latest, held, reads[later], np.bincount(user[later], minlength=n)), key=lambda x: x[0])
        row, changed, old, new = np.array(found, np.int64).reshape(-1, 4).T
        changes = pa.StructArray.from_arrays(
            [pa.array(changed), pa.array(old, pa.int32()), pa.array(new, pa.int32())], ["changed_hour", "usual_hour", "new_hour"])
        yield pa.RecordBatch.from_arrays([
            batch["user_id"],
            pa.ListArray.from_arrays(_offsets(np.full(n, 24)), pa.array(usual.ravel())),
            pa.ListArray.from_arrays(_offsets(held), pa.array(latest[np.arange(LATEST) < held[:, None]])),
            pa.ListArray.from_arrays(_offsets(np.bincount(row, minlength=n)), changes),
        ], ["user_id", "usual", "latest", "changes"])


def reading_hours(events: DataFrame) -> DataFrame:
    """The hour since 1970 of every open and click: ``user_id, read_hour``."""
    return events.where(is_interaction()).select(
        "user_id", F.floor(epoch_micros("event_ts") / 3_600_000_000).alias("read_hour"))


def follow_habits(reads: DataFrame, habits: DataFrame) -> DataFrame:
    """The users of further ``reads`` with their new state and the ``changes`` of reading hours found.

    ``habits`` holds the state of earlier users as ``HABIT_SCHEMA``. Several opens and clicks in one hour are one
    read, so copies of an event change nothing. A read that arrives after a later one of the same user is left out. The
    state of a user has a fixed size, and a user reads in few different hours, however many events there are.
    """
    hours = reads.groupBy("user_id").agg(F.sort_array(F.collect_set("read_hour")).alias("reads"))
    return hours.join(habits, "user_id", "left").select("user_id", "reads", "usual", "latest").mapInArrow(_follow, _FOUND_SCHEMA)
