"""When and how people read: sessions, time until mail is opened, and reach from daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtiming.functions.time import date_lit, epoch_micros, in_lookback, micros_to_ts, seconds_between, ts_lit
from mailtiming.operators.activity import is_interaction, is_open

#: Registers of a reach summary as a power of two: 16 KB each, for a relative error of 0.8 %.
SKETCH_BITS = 14


def reading_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's opens and clicks in sessions: events at most ``gap_minutes`` apart belong together.

    Events in the same clock interval of that length are always one session, so they are summed up first, in
    partial aggregates. Only these sums, at most 48 a day for a gap of 30 minutes, are then put in order
    per user, however active a user is. Copies of an event count once.
    Columns: ``user_id, start_ts, end_ts, events, campaigns``.
    """
    gap = gap_minutes * 60_000_000
    at = epoch_micros("event_ts")
    intervals = (events.where(is_interaction())
                 .select("event_id", "user_id", "campaign_id", at.alias("at"), F.floor(at / gap).alias("interval"))
                 .groupBy("user_id", "interval").agg(
                     F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("event_id").alias("events"),
                     F.collect_set("campaign_id").alias("campaigns")))
    order = Window.partitionBy("user_id").orderBy("interval")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = intervals.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("long").alias("campaigns"),
    ).select("user_id", micros_to_ts(F.col("first")).alias("start_ts"), micros_to_ts(F.col("last")).alias("end_ts"),
             "events", "campaigns")


def open_time_curve(events: DataFrame, campaigns: DataFrame, as_of, lookback_days: int = 90) -> DataFrame:
    """Share of mail opened within so many hours, per kind of campaign, by the product-limit estimate.

    A mailing is a user and campaign whose earliest send lies in the lookback. Those without an open so far count
    as at risk for as long as they have waited, so recent mail doesn't pull the curve down.
    Columns: ``kind, hours, at_risk, opened, open_share``, one row per kind and hour with opens.
    """
    pair = ["user_id", "campaign_id"]
    sends = (events.where(F.col("probe_id") == 0).groupBy(*pair).agg(F.min("event_ts").alias("sent_ts"))
             .where(in_lookback("sent_ts", as_of, lookback_days)))
    opens = events.where(is_open() & in_lookback("event_ts", as_of, lookback_days)).select(*pair, "event_ts").distinct()
    waited = (sends.join(opens, pair, "left")
              .groupBy(*pair, "sent_ts").agg(F.min(F.when(F.col("event_ts") >= F.col("sent_ts"), F.col("event_ts"))).alias("open_ts")))
    hours = F.floor(seconds_between("sent_ts", F.coalesce("open_ts", ts_lit(as_of))) / 3600).cast("int")
    ended = (waited.join(campaigns.select("campaign_id", "kind"), "campaign_id", "left")
             .groupBy("kind", hours.alias("hours"))
             .agg(F.count("*").alias("ended"), F.count("open_ts").alias("opened")))
    later = Window.partitionBy("kind").orderBy(F.desc("hours"))
    earlier = Window.partitionBy("kind").orderBy("hours")
    return (ended.withColumn("at_risk", F.sum("ended").over(later)).where("opened > 0")
            .withColumn("open_share", 1 - F.product(1 - F.col("opened") / F.col("at_risk")).over(earlier))
            .select("kind", "hours", "at_risk", "opened", "open_share"))


def daily_reach(events: DataFrame) -> DataFrame:
    """One mergeable summary of the users who opened mail, per date and list: ``event_date, list_id, users``."""
    return (events.where(is_open()).groupBy(F.to_date("event_ts").alias("event_date"), "list_id")
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))


def reach_trend(summaries: DataFrame, first: date, last: date, ranges: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct openers per list over the dates that end with each date from ``first`` to ``last``.

    Only the daily summaries are read. Columns: ``report_date, list_id`` and ``users_<n>d`` for each range.
    """
    reports = F.sequence(F.greatest("event_date", date_lit(first)),
                         F.least(F.date_add("event_date", max(ranges) - 1), date_lit(last)))
    used = summaries.where((F.col("event_date") <= date_lit(last))
                           & (F.date_add("event_date", max(ranges) - 1) >= date_lit(first)))
    tagged = used.select("*", F.explode(reports).alias("report_date"))
    age = F.date_diff("report_date", "event_date")
    return tagged.groupBy("report_date", "list_id").agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("users")))), F.lit(0)).cast("double")
        .alias(f"users_{days}d") for days in ranges])
