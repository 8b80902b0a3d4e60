"""What is counted: engagement, qualified events and weekday-hour cells.

Copies of a tracked event repeat its ``event_id`` with equal columns, so
every count here is a count of distinct event ids. Spark plans a distinct
count as two aggregations (first on the group and the id, then on the
group), each with map-side partial aggregation, which keeps a hot user or
campaign from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.time import event_lookback, ts_lit, weekday_of, hour_of
from mailtiming.schemas import CELL_COLUMNS
from mailtiming.sinks.storage import BROADCAST_ROW_LIMIT, fits_broadcast


def is_open(probe: str = "probe_id"):
    """Opens have a negative probe; NULL is not an open."""
    return F.col(probe) < 0


def is_interaction(probe: str = "probe_id"):
    """Anything but a send: opens and clicks. NULL kinds fail."""
    return F.col(probe).isNotNull() & (F.col(probe) != 0)


def engagement_summary(events: DataFrame, as_of, lookback_days: int = 90) -> DataFrame:
    """Distinct campaigns opened per user in ``(as_of - days, as_of]``.

    A home-grown stand-in for an external engagement summary. Users without
    opens have no row. Columns: ``user_id, mails_viewed``.
    """
    return (events
            .where(is_open() & event_lookback(events, as_of, lookback_days))
            .groupBy("user_id")
            .agg(F.count_distinct("campaign_id").alias("mails_viewed")))


def engaged_members(members: DataFrame, engagement: DataFrame, min_mails_viewed: int = 3) -> DataFrame:
    """Audience members whose engagement reaches the threshold (NULL fails)."""
    engaged = engagement.where(F.col("mails_viewed") >= min_mails_viewed).select("user_id")
    return members.select("user_id").join(engaged, "user_id", "left_semi")


def scoring_events(events: DataFrame, list_id: int, as_of, lookback_days: int = 90) -> DataFrame:
    """Non-send events of one list in the lookback window, copies included."""
    return events.where(
        is_interaction()
        & (F.col("list_id") == F.lit(list_id))
        & event_lookback(events, as_of, lookback_days)
    )


def qualified_activity(events: DataFrame, members: DataFrame, engagement: DataFrame,
                       list_id: int, as_of, lookback_days: int = 90,
                       min_mails_viewed: int = 3) -> DataFrame:
    """Events that count toward scoring, one row per distinct ``event_id``.

    Non-send events of ``list_id`` in the lookback, by audience members
    whose engagement reaches ``min_mails_viewed``.
    """
    scorers = engaged_members(members, engagement, min_mails_viewed)
    if fits_broadcast(scorers):
        scorers = F.broadcast(scorers)
    # Row-level output: a hot user's events are all returned, so a shuffle
    # join relies on adaptive execution to split that user's partition.
    return (scoring_events(events, list_id, as_of, lookback_days)
            .join(scorers, "user_id", "left_semi")
            .select("event_id", "user_id", "list_id", "campaign_id", "probe_id", "event_ts")
            .dropDuplicates(["event_id"]))


def slot_counts(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct events per user, list, weekday (Sunday = 1) and hour.

    Empty slots have no row. ``by`` adds leading grouping columns, for
    several runs or segments at once.
    Columns: ``*by, user_id, list_id, weekday, hour, opens``.
    """
    return (events
            .groupBy(*by, "user_id", "list_id",
                     weekday_of("event_ts").alias("weekday"), hour_of("event_ts").alias("hour"))
            .agg(F.count_distinct("event_id").alias("opens"))
            .select(*by, *CELL_COLUMNS))


def events_of_users(events: DataFrame, users: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                    places: int = 16) -> DataFrame:
    """The ``events`` of ``users`` (distinct ``user_id``s), for results that need them before any aggregation.

    Users that a count proves few are broadcast. Otherwise every user is copied to ``places`` places and events
    look for their user in one of them, picked by event id, so a very active user's events spread over as many tasks.
    """
    ids = users.select("user_id")
    if fits_broadcast(ids, max_broadcast_rows):
        return events.join(F.broadcast(ids), "user_id", "left_semi")
    place = F.pmod(F.xxhash64("event_id"), F.lit(places)).cast("int")
    copies = ids.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    return events.withColumn("place", place).join(copies, ["user_id", "place"], "left_semi").drop("place")


def aggregate_for_users(events: DataFrame, users: DataFrame, aggregate,
                        max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``aggregate(events)`` restricted to ``users`` (distinct ``user_id``s).

    When a count proves ``users`` small, the events are filtered by a
    broadcast semi join before aggregating, so only those users' events are
    shuffled. Otherwise the events are aggregated first, which collapses any
    hot user to at most one row per group and partition, and the aggregate
    (grouped by ``user_id`` among others) is then joined to ``users``; the
    inner join on unique ids keeps exactly the wanted rows and never sees
    raw events of a hot user.
    """
    ids = users.select("user_id")
    if fits_broadcast(ids, max_broadcast_rows):
        return aggregate(events.join(F.broadcast(ids), "user_id", "left_semi"))
    return aggregate(events).join(ids, "user_id")


def cells_for_members(events: DataFrame, members: DataFrame, engagement: DataFrame,
                      list_id: int, as_of, lookback_days: int = 90,
                      min_mails_viewed: int = 3) -> DataFrame:
    """The cells of the qualified events of an audience."""
    scorers = engaged_members(members, engagement, min_mails_viewed)
    return aggregate_for_users(scoring_events(events, list_id, as_of, lookback_days), scorers,
                               slot_counts).select(*CELL_COLUMNS)


def slot_counts_excluding_kinds(events: DataFrame, campaigns: DataFrame,
                                excluded_kinds: list[str]) -> DataFrame:
    """Cells without the events of campaigns whose ``kind`` is excluded.

    Events of campaigns with NULL kind, or unknown campaigns, stay.
    """
    excluded = campaigns.where(F.col("kind").isin(list(excluded_kinds))).select("campaign_id")
    return slot_counts(events.join(excluded, "campaign_id", "left_anti"))


def upsert_slot_counts(target: DataFrame, fresh: DataFrame, as_of) -> DataFrame:
    """Merge fresh cells into a stored cell table.

    Matched cells take the fresh ``opens`` and ``modified_ts = as_of`` and
    keep ``created_ts``; fresh-only cells get ``created_ts = as_of``;
    stored-only cells keep all their values.
    """
    keys = ["user_id", "list_id", "weekday", "hour"]
    t = target.select(*keys, F.col("opens").alias("t_opens"), "created_ts", "modified_ts",
                      F.lit(True).alias("in_target"))
    f = fresh.select(*keys, F.col("opens").alias("f_opens"), F.lit(True).alias("in_fresh"))
    stamp = ts_lit(as_of)
    both = F.col("in_target").isNotNull() & F.col("in_fresh").isNotNull()
    return (t.join(f, keys, "full_outer")
            .select(
                *keys,
                F.coalesce("f_opens", "t_opens").cast("long").alias("opens"),
                F.when(F.col("in_target").isNotNull(), F.col("created_ts"))
                 .otherwise(stamp).alias("created_ts"),
                F.when(both, stamp)
                 .when(F.col("in_target").isNotNull(), F.col("modified_ts"))
                 .otherwise(F.lit(None).cast("timestamp_ntz")).alias("modified_ts"),
            ))


def stamp_cells(cells: DataFrame, as_of) -> DataFrame:
    """Cells as a stored table: created now, never modified."""
    return cells.select(*CELL_COLUMNS, ts_lit(as_of).alias("created_ts"),
                        F.lit(None).cast("timestamp_ntz").alias("modified_ts"))
