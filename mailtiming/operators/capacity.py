"""Sending times under a limit per hour: everyone gets the best time that has room for them.

All pairs of user and time have one common order: the user's opens in that slot, then how popular the slot is,
then the earlier time, then the lower user id. Going through the pairs in that order and keeping each whose user has no time
yet and whose time has room gives exactly one plan. The same plan comes out, in parallel, when users ask for
their best time, full times turn away whoever ranks last, and these ask for their next best, until nobody is turned away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of user ids within which users are put in order, so that no task orders everyone.
RANGES = 64


def user_ranges(users: DataFrame, ranges: int = RANGES) -> list[int]:
    """Bounds that cut the users into ranges of about equal size."""
    found = users.approxQuantile("user_id", [i / ranges for i in range(1, ranges)], 0.5 / ranges)
    return sorted({int(bound) for bound in found})


def with_place(rows: DataFrame, group: list[str], bounds: list[int]) -> DataFrame:
    """Add ``place``, from 0, in each group by ``opens`` (most first) and ``user_id``.

    Rows are counted per number of opens and range of users first; a row's place is its number there plus the
    counts before. Only these counts are ordered as a whole.
    """
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("user_id"))) if bounds else F.lit(0)
    rows = rows.withColumn("part", part)
    keys = [*group, "opens", "part"]
    before = Window.partitionBy(*group).orderBy(F.desc("opens"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("n")).select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy("user_id")))
    return numbered.join(starts, keys).withColumn("place", F.col("start") + F.col("number") - 1).drop("part", "start", "number")


def plan_wanted_times(pairs: DataFrame, times: DataFrame, bounds: list[int],
                      store: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Who gets one of the times in which they have opened mail before: ``request_id, user_id, start_ts, opens``.

    ``pairs`` hold each user's times with ``opens`` and the slot's ``cells``; ``times`` each time's ``room``. ``store`` writes a
    table for a round and reads it back. A full time tells everyone who ranks behind its last user to look
    elsewhere, so a round removes many pairs and few rounds are needed.
    """
    time = ["request_id", "start_ts"]
    best = F.min_by(F.struct("start_ts", "opens"), F.struct(-F.col("opens"), -F.col("cells"), "start_ts"))
    round_ = 0
    while True:
        chosen = pairs.groupBy("request_id", "user_id").agg(best.alias("best")).select("request_id", "user_id", "best.*")
        placed = store(with_place(chosen, time, bounds).join(F.broadcast(times.select(*time, "room")), time), 2 * round_)
        if placed.where(F.col("place") >= F.col("room")).isEmpty():
            return placed.select("request_id", "user_id", "start_ts", "opens")
        last = placed.where(F.col("place") == F.col("room") - 1).select(
            *time, F.struct((-F.col("opens")).alias("rank"), "user_id").alias("last"))
        mine = F.struct((-F.col("opens")).alias("rank"), "user_id")
        pairs = store(pairs.join(F.broadcast(last), time, "left").where(F.col("last").isNull() | (mine <= F.col("last")))
                      .drop("last"), 2 * round_ + 1)
        round_ += 1


def fill_free_times(others: DataFrame, planned: DataFrame, times: DataFrame, bounds: list[int]) -> DataFrame:
    """Times for users who have opened mail in none that has room: in order of their ids, the most popular first."""
    time = ["request_id", "start_ts"]
    taken = planned.groupBy(*time).agg(F.count("*").alias("taken"))
    order = Window.partitionBy("request_id").orderBy(F.desc("cells"), "start_ts")
    free = (times.join(taken, time, "left").withColumn("free", F.col("room") - F.coalesce("taken", F.lit(0)))
            .withColumn("end", F.sum("free").over(order))
            .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("end", "free", "start_ts"))).alias("times")))
    placed = with_place(others.withColumn("opens", F.lit(0).cast("long")), ["request_id"], bounds)
    mine = F.filter("times", lambda t: (t["free"] > 0) & (t["end"] > F.col("place")))[0]
    return placed.join(F.broadcast(free), "request_id").select("request_id", "user_id", mine["start_ts"].alias("start_ts"), "opens")
