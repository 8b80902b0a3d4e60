"""What was known about a recipient when a mail was sent, without looking ahead.

An event is known from the moment that it has happened and reached the log, and counts until its period is over.
So each event becomes one change upwards and one downwards, and what a send finds is the sum of all changes before it. That takes one
ordering of events and sends instead of a comparison of every send with all earlier events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtiming.functions.time import hour_of, ts_lit, weekday_of
from mailtiming.operators.activity import is_open

_MAIL = ["user_id", "campaign_id", "sent_ts", "opened"]


def sends_with_outcome(events: DataFrame, response_hours: int = 72) -> DataFrame:
    """Every distinct send and whether it was opened in time: ``user_id, campaign_id, sent_ts, opened``.

    An open belongs to the latest send of its user and campaign at or before it.
    """
    mail = (Window.partitionBy("user_id", "campaign_id").orderBy("event_ts", F.desc("probe_id"))
            .rowsBetween(Window.unboundedPreceding, 0))
    sent = F.last(F.when(F.col("probe_id") == 0, F.col("event_ts")), ignorenulls=True).over(mail)
    in_time = is_open() & (F.col("event_ts") <= F.timestamp_add("HOUR", F.lit(response_hours), F.col("sent_ts")))
    return (events.where(F.col("probe_id") <= 0)
            .select("user_id", "campaign_id", "event_ts", "probe_id", sent.alias("sent_ts")).where("sent_ts IS NOT NULL")
            .groupBy("user_id", "campaign_id", "sent_ts").agg(F.max(in_time).alias("opened")))


def _changes(events: DataFrame, days: int, *columns: Column) -> DataFrame:
    """``user_id, at, change`` (1 when an event becomes known, -1 when ``days`` have passed) and ``columns``."""
    known = F.greatest(F.timestamp_add("MICROSECOND", F.lit(1), F.col("event_ts")), F.col("logged_ts"))
    over = F.timestamp_add("DAY", F.lit(days), F.col("event_ts"))
    # What is logged after its period goes up and down at once: it never counts, but is known from then on.
    turns = F.array(F.struct(known.alias("at"), F.lit(1).alias("change")),
                    F.struct(F.greatest(known, over).alias("at"), F.lit(-1).alias("change")))
    return events.select("user_id", "event_ts", F.explode(turns).alias("turn"), *columns).select("*", "turn.*")


def send_context(events: DataFrame, as_of, response_hours: int = 72) -> DataFrame:
    """One row per send with what was known of its recipient: ``mails_7d, opens_90d, slot_opens, last_open_ts``.

    ``slot_opens`` counts the opens of the last 90 days in the send's weekday and hour. ``opened`` says whether the send was
    opened in time, and is NULL while that may still happen. A very active user's events are summed up per day first,
    so no task orders all of them.
    """
    once = events.where(F.col("probe_id") <= 0).select("event_id", "user_id", "probe_id", "event_ts", "logged_ts").dropDuplicates(["event_id"])
    sends, opens = once.where("probe_id = 0"), once.where(is_open())
    weekday, hour = weekday_of("event_ts").alias("weekday"), hour_of("event_ts").alias("hour")
    mails = sends_with_outcome(events, response_hours)

    slot = (Window.partitionBy("user_id", "weekday", "hour").orderBy("at", F.col("sent_ts").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    in_slot = (_changes(opens, 90, weekday, hour).select("user_id", "at", "change", "weekday", "hour")
               .unionByName(mails.select(*_MAIL, F.col("sent_ts").alias("at"), weekday_of("sent_ts").alias("weekday"),
                                         hour_of("sent_ts").alias("hour")), allowMissingColumns=True)
               .withColumn("slot_opens", F.coalesce(F.sum("change").over(slot), F.lit(0))).where("sent_ts IS NOT NULL")
               .select(*_MAIL, "at", "slot_opens"))

    changes = (_changes(sends, 7).select("user_id", "at", F.col("change").alias("mails"))
               .unionByName(_changes(opens, 90).select(
                   "user_id", "at", F.col("change").alias("opens"), F.when(F.col("change") == 1, F.col("event_ts")).alias("open_ts")),
                   allowMissingColumns=True)
               .withColumn("day", F.to_date("at")))
    totals = [F.sum("mails").alias("mails"), F.sum("opens").alias("opens"), F.max("open_ts").alias("open_ts")]
    # Each day starts from the sums of the days before it that have changes.
    days = changes.groupBy("user_id", "day").agg(*totals).unionByName(
        in_slot.select("user_id", F.to_date("at").alias("day")).distinct(), allowMissingColumns=True).groupBy("user_id", "day").agg(*totals)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("user_id", "day", F.sum("mails").over(before).alias("mails_before"),
                         F.sum("opens").over(before).alias("opens_before"), F.max("open_ts").over(before).alias("open_before"))
    today = (Window.partitionBy("user_id", "day").orderBy("at", F.col("sent_ts").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    found = (changes.unionByName(in_slot.withColumn("day", F.to_date("at")), allowMissingColumns=True)
             .select(*_MAIL, "day", "slot_opens", F.sum("mails").over(today).alias("mails"), F.sum("opens").over(today).alias("opens"),
                     F.max("open_ts").over(today).alias("open_ts")).where("sent_ts IS NOT NULL").join(starts, ["user_id", "day"]))

    def total(name: str) -> Column:
        return (F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))).cast("long")

    judged = F.col("sent_ts") <= F.timestamp_add("HOUR", F.lit(-response_hours), ts_lit(as_of))
    return found.select(
        "user_id", "campaign_id", "sent_ts", total("mails").alias("mails_7d"), total("opens").alias("opens_90d"),
        F.col("slot_opens").cast("long").alias("slot_opens"), F.greatest("open_ts", "open_before").alias("last_open_ts"),
        F.when(judged, F.col("opened")).alias("opened"))
