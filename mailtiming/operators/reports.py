"""Open reports by campaign, clock hour, weekday and country, and cell reports.

The open reports share one base: distinct open events (negative probe) in a
trailing window whose campaign has run, that is, has a run time that is set
and is not the legacy 1900-01-01 value. They apply no list, opt-in or
engagement filter. The cell reports read the output of
:func:`mailtiming.operators.activity.slot_counts`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.time import (
    epoch_micros, event_lookback, hour_of, mean_timestamp, micros_to_ts, ts_lit, weekday_of,
)
from mailtiming.operators.activity import aggregate_for_users, events_of_users, is_open
from mailtiming.operators.preferences import top_cell
from mailtiming.sinks.storage import BROADCAST_ROW_LIMIT

LEGACY_EMPTY_RUN = "1900-01-01 00:00:00"


def ran_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns that have run: ``campaign_id, run_ts``."""
    return (campaigns
            .where(F.col("run_ts").isNotNull() & (F.col("run_ts") != ts_lit(LEGACY_EMPTY_RUN)))
            .select("campaign_id", "run_ts"))


def logged_opens(events: DataFrame, campaigns: DataFrame, as_of=None,
                 lookback_days: int | None = None) -> DataFrame:
    """Opens of campaigns that have run, in ``(as_of - days, as_of]``, replayed copies included.

    Without ``as_of`` every open counts. Columns: ``event_id, user_id,
    campaign_id, event_ts, run_ts``.
    """
    cond = is_open()
    if as_of is not None:
        cond = cond & event_lookback(events, as_of, lookback_days)
    return (events.where(cond)
            .join(ran_campaigns(campaigns), "campaign_id")
            .select("event_id", "user_id", "campaign_id", "event_ts", "run_ts"))


def open_events(events: DataFrame, campaigns: DataFrame, as_of=None,
                lookback_days: int | None = None) -> DataFrame:
    """:func:`logged_opens` with one row per distinct event."""
    return logged_opens(events, campaigns, as_of, lookback_days).dropDuplicates(["event_id"])


def _clock_hour(ts: str = "event_ts") -> list:
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
            weekday_of(ts).alias("weekday"), hour_of(ts).alias("hour")]


_REPORT_ORDER = ["year", "month", "day", "hour", "campaign_id"]


def campaign_hourly_opens(opens: DataFrame, limit: int = 1000) -> DataFrame:
    """Opens and run time per campaign and clock hour, earliest hours first.

    Columns: ``campaign_id, year, month, day, weekday, hour, opens,
    first_run_ts``; at most ``limit`` rows.
    """
    return (opens.groupBy("campaign_id", *_clock_hour())
            .agg(F.count(F.lit(1)).alias("opens"), F.min("run_ts").alias("first_run_ts"))
            .orderBy(*_REPORT_ORDER)
            .limit(limit))


def campaign_hourly_mean_run(opens: DataFrame, limit: int = 1000) -> DataFrame:
    """The hourly report with the exact mean run time instead of the campaign.

    Grouping still includes the campaign, which is dropped after the limit,
    so one clock hour can appear on several rows.
    """
    return (opens.groupBy("campaign_id", *_clock_hour())
            .agg(F.count(F.lit(1)).alias("opens"), mean_timestamp("run_ts").alias("mean_run_ts"))
            .orderBy(*_REPORT_ORDER)
            .limit(limit)
            .select("year", "month", "day", "weekday", "hour", "opens", "mean_run_ts"))


def campaign_sent_counts(report: DataFrame, events: DataFrame) -> DataFrame:
    """Add each reported campaign's all-time number of distinct sends.

    The report holds at most its row limit, so its campaign ids are
    broadcast to restrict the scan of sends before counting.
    """
    ids = F.broadcast(report.select("campaign_id").distinct())
    sends = (events.where(F.col("probe_id") == 0)
             .join(ids, "campaign_id", "left_semi")
             .groupBy("campaign_id")
             .agg(F.count_distinct("event_id").alias("sent")))
    return (report.join(sends, "campaign_id", "left")
            .withColumn("sent", F.coalesce(F.col("sent"), F.lit(0)).cast("long"))
            .orderBy(*_REPORT_ORDER)
            .select("campaign_id", "year", "month", "day", "weekday", "hour", "opens",
                    "first_run_ts", "sent"))


def open_heatmap(opens: DataFrame, users: DataFrame, weekday: int | None = None,
                 hour: int | None = None, with_mean_run: bool = False,
                 max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Opens per weekday and hour of the users in ``users``.

    Copies of an event in ``opens`` count once; they are removed after the
    restriction to ``users``, so other users' events are not shuffled for it.
    ``weekday`` and ``hour`` optionally keep one weekday or hour. With
    ``with_mean_run`` each slot also gets the open-weighted mean campaign run
    time and its weekday.
    """
    slotted = opens.select("event_id", "user_id", weekday_of("event_ts").alias("weekday"),
                           hour_of("event_ts").alias("hour"),
                           epoch_micros("run_ts").cast("decimal(38,0)").alias("run_us"))
    if weekday is not None:
        slotted = slotted.where(F.col("weekday") == weekday)
    if hour is not None:
        slotted = slotted.where(F.col("hour") == hour)

    wanted = events_of_users(slotted, users.select("user_id").distinct(), max_broadcast_rows)
    out = (wanted.dropDuplicates(["event_id"]).groupBy("weekday", "hour")
           .agg(F.count(F.lit(1)).alias("opens"), F.sum("run_us").alias("run_us")))
    cols = ["weekday", "hour", "opens"]
    if with_mean_run:
        out = out.withColumn("mean_run_ts", micros_to_ts(F.call_function("div", F.col("run_us"), F.col("opens"))))
        out = out.withColumn("mean_run_weekday", weekday_of("mean_run_ts"))
        cols += ["mean_run_ts", "mean_run_weekday"]
    return out.select(*cols).orderBy("weekday", "hour")


def locale_country_users(locales: DataFrame, country_id: int) -> DataFrame:
    return locales.where(F.col("country_id") == country_id).select("user_id")


def customer_country_users(accounts: DataFrame, country_id: int) -> DataFrame:
    return accounts.where(F.col("country_id") == country_id).select("user_id")


def segment_slot_count(segments: DataFrame, events: DataFrame, accounts: DataFrame,
                       country_id: int, as_of, weekday: int = 6, hour: int = 15,
                       lookback_days: int = 20) -> DataFrame:
    """Overwrite every segment row's count with the user's recent opens in one slot.

    Users of another or no customer country, or without such opens, get 0.
    """
    slot_opens = events.where(is_open() & event_lookback(events, as_of, lookback_days)
                              & (weekday_of("event_ts") == weekday) & (hour_of("event_ts") == hour))
    users = customer_country_users(accounts, country_id).distinct()
    opens = aggregate_for_users(
        slot_opens, users,
        lambda df: df.groupBy("user_id").agg(F.count_distinct("event_id").alias("n")))
    return (segments.select("user_id", "updated_ts")
            .join(opens, "user_id", "left")
            .select("user_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("segment1_count"),
                    "updated_ts"))


def user_slot_profile(cells: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Given users' largest count per slot over lists."""
    return (cells.where(F.col("user_id").isin([int(u) for u in user_ids]))
            .groupBy("user_id", "weekday", "hour")
            .agg(F.max("opens").alias("opens")))


def repeat_slots(cells: DataFrame, min_opens: int = 2) -> DataFrame:
    """Slots in which some cell holds at least ``min_opens`` events."""
    return cells.where(F.col("opens") >= min_opens).select("weekday", "hour").distinct()


def slot_popularity(cells: DataFrame) -> DataFrame:
    """Every slot by its number of cells, most first, then lowest slot."""
    return (cells.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("cells"))
            .orderBy(F.desc("cells"), "weekday", "hour"))


def top_slot(cells: DataFrame) -> DataFrame:
    """The slot with the most cells and that count; no row without cells."""
    return top_cell(cells).where(F.col("cells").isNotNull())


def weekday_popularity(cells: DataFrame) -> DataFrame:
    """Cells per weekday with their unweighted mean hour (remainder dropped)."""
    return (cells.groupBy("weekday")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.expr("CAST(sum(hour) div count(hour) AS INT)").alias("mean_hour"))
            .orderBy(F.desc("cells"), "weekday"))


def open_kind_mix(opens_raw: DataFrame) -> DataFrame:
    """Distinct opens per weekday and hour, split into normal opens (probe -1),
    image-proxy opens (probe -2, fired when a proxy fetches images, often at
    delivery) and other open kinds.

    ``opens_raw`` are open events (negative probe) with ``event_id``,
    ``probe_id`` and ``event_ts``; copies of an event count once.
    """
    e = opens_raw.select("event_id", "probe_id", "event_ts").dropDuplicates(["event_id"])
    p = F.col("probe_id")
    return (e.groupBy(weekday_of("event_ts").alias("weekday"), hour_of("event_ts").alias("hour"))
            .agg(F.count(F.when(p == -1, 1)).alias("normal_opens"),
                 F.count(F.when(p == -2, 1)).alias("proxy_opens"),
                 F.count(F.when(p < -2, 1)).alias("other_opens"))
            .withColumn("proxy_share", F.col("proxy_opens") / (
                F.col("normal_opens") + F.col("proxy_opens") + F.col("other_opens")))
            .orderBy("weekday", "hour"))


def list_slot_popularity(cells: DataFrame) -> DataFrame:
    """Per list, every slot by its number of cells (users), most first."""
    return (cells.groupBy("list_id", "weekday", "hour").agg(F.count(F.lit(1)).alias("cells"))
            .orderBy("list_id", F.desc("cells"), "weekday", "hour"))
