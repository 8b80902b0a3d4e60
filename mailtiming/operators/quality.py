"""Delivery, integrity and engagement checks over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtiming.functions.time import event_lookback, hour_of, seconds_between, ts_lit, weekday_of
from mailtiming.operators.quantiles import approx_quantiles
from mailtiming.operators.reports import LEGACY_EMPTY_RUN, open_events, ran_campaigns


def distinct_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event id; copies repeat all columns, so any copy will do."""
    return events.select("event_id", *[c for c in columns if c != "event_id"]).dropDuplicates(["event_id"])


def is_late(logged: str = "logged_ts", ts: str = "event_ts") -> F.Column:
    """Logged more than 24 hours after it happened."""
    return F.col(logged) > F.col(ts) + F.expr("INTERVAL 24 HOURS")


def late_arrival_summary(events: DataFrame) -> DataFrame:
    """Per event date: distinct events, those logged over a day late, worst delay."""
    e = distinct_events(events, ["event_ts", "logged_ts"])
    return (e.groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(is_late(), 1).otherwise(0)).cast("long").alias("late"),
                 F.max(seconds_between("event_ts", "logged_ts")).alias("max_delay_seconds")))


ORPHAN_CHECKS = ["unknown_user", "unknown_campaign", "unknown_list", "null_list", "null_kind",
                 "list_mismatch"]


def orphan_event_report(events: DataFrame, subscribers: DataFrame, campaigns: DataFrame,
                        lists: DataFrame) -> DataFrame:
    """Distinct events failing each integrity check; all six rows always present.

    Events are first reduced to distinct counts per (user, campaign, list,
    kind known) combination. Copies share those values, so each event falls in
    one combination and the sums below stay exact, while the joins see at most
    one row per combination instead of one per event, which keeps a hot user
    from skewing the join with the subscriber table.
    """
    combos = (events.groupBy("user_id", "campaign_id", "list_id",
                             F.col("probe_id").isNull().alias("null_kind"))
              .agg(F.count_distinct("event_id").alias("n")))
    users = subscribers.select("user_id").distinct().withColumn("user_known", F.lit(True))
    camps = campaigns.select("campaign_id", F.col("list_id").alias("campaign_list"),
                             F.lit(True).alias("campaign_known"))
    known_lists = lists.select("list_id").distinct().withColumn("list_known", F.lit(True))
    j = (combos.join(users, "user_id", "left")
         .join(camps, "campaign_id", "left")
         .join(known_lists, "list_id", "left"))
    flags = {
        "unknown_user": F.col("user_known").isNull(),
        "unknown_campaign": F.col("campaign_known").isNull(),
        "unknown_list": F.col("list_id").isNotNull() & F.col("list_known").isNull(),
        "null_list": F.col("list_id").isNull(),
        "null_kind": F.col("null_kind"),
        "list_mismatch": (F.col("list_id").isNotNull() & F.col("campaign_known").isNotNull()
                          & (F.col("list_id") != F.col("campaign_list"))),
    }
    totals = j.agg(*[F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long").alias(name)
                     for name, cond in flags.items()])
    stack = "stack({n}, {pairs}) AS (check_name, events)".format(
        n=len(ORPHAN_CHECKS), pairs=", ".join(f"'{c}', {c}" for c in ORPHAN_CHECKS))
    return totals.select(F.expr(stack))


def hourly_activity_rollup(events: DataFrame) -> DataFrame:
    """Distinct events by kind per event date, hour and list (NULL list its own group)."""
    e = distinct_events(events, ["event_ts", "list_id", "probe_id"])
    p = F.col("probe_id")
    return (e.groupBy(F.to_date("event_ts").alias("event_date"), hour_of("event_ts").alias("hour"),
                      "list_id")
            .agg(F.count(F.when(p == 0, 1)).alias("sends"),
                 F.count(F.when(p < 0, 1)).alias("opens"),
                 F.count(F.when(p > 0, 1)).alias("clicks"),
                 F.count(F.when(p.isNull(), 1)).alias("unknown")))


def engagement_reconciliation(view_totals: DataFrame, computed: DataFrame,
                              threshold: int = 3) -> DataFrame:
    """External against computed engagement, and whether the threshold agrees.

    A missing computed value is 0; a NULL external value counts as below.
    """
    ext = view_totals.select("user_id", F.col("mails_viewed").alias("external"))
    comp = computed.select("user_id", F.col("mails_viewed").alias("computed"))
    j = ext.join(comp, "user_id", "full_outer")
    computed_value = F.coalesce(F.col("computed"), F.lit(0)).cast("long")
    ext_passes = F.coalesce(F.col("external") >= threshold, F.lit(False))
    return j.select("user_id", F.col("external").cast("int"), computed_value.alias("computed"),
                    (ext_passes == (computed_value >= threshold)).alias("agree"))


def campaign_open_rates(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Recipients, openers, opens, clickers and open rate of every campaign that ran.

    A first aggregation per (campaign, user) turns events into per-user
    flags and distinct open counts; partial aggregation keeps a hot campaign
    or user spread over many tasks.
    """
    ran = ran_campaigns(campaigns).select("campaign_id")
    p = F.col("probe_id")
    per_user = (events.where(p.isNotNull())
                .join(ran, "campaign_id", "left_semi")
                .groupBy("campaign_id", "user_id")
                .agg(F.max((p == 0).cast("int")).alias("sent"),
                     F.max((p < 0).cast("int")).alias("opened"),
                     F.max((p > 0).cast("int")).alias("clicked"),
                     F.count_distinct(F.when(p < 0, F.col("event_id"))).alias("opens")))
    per_campaign = per_user.groupBy("campaign_id").agg(
        F.sum("sent").cast("long").alias("recipients"),
        F.sum("opened").cast("long").alias("openers"),
        F.sum("opens").cast("long").alias("opens"),
        F.sum("clicked").cast("long").alias("clickers"))
    j = ran.join(per_campaign, "campaign_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    out = j.select("campaign_id", zero("recipients"), zero("openers"), zero("opens"), zero("clickers"))
    return out.withColumn("open_rate", F.when(F.col("recipients") > 0,
                                              F.col("openers").cast("double") / F.col("recipients")))


def open_delays_first(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign that ran and opener: whole seconds from run to first open."""
    first = (events.where(F.col("probe_id") < 0)
             .groupBy("campaign_id", "user_id").agg(F.min("event_ts").alias("first_open")))
    return (first.join(ran_campaigns(campaigns), "campaign_id")
            .select("campaign_id", "user_id",
                    seconds_between("run_ts", "first_open").alias("delay")))


def open_delay_quantiles(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exact open count and estimated median and 90th percentile of open delays."""
    opens = open_events(events, campaigns).select(
        "campaign_id", seconds_between("run_ts", "event_ts").alias("delay"))
    q = approx_quantiles(opens, ["campaign_id"], "delay", [0.5, 0.9])
    return q.select("campaign_id", F.col("n").alias("opens"),
                    F.col("q")[0].cast("double").alias("p50_seconds"),
                    F.col("q")[1].cast("double").alias("p90_seconds"))


def approx_slot_reach(opens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct opening users per weekday and hour (HyperLogLog++)."""
    return (opens.groupBy(weekday_of("event_ts").alias("weekday"), hour_of("event_ts").alias("hour"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def approx_campaign_reach(opens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct opening users per campaign (HyperLogLog++)."""
    return (opens.groupBy("campaign_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("openers")))


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per user in either refresh: old and new preferred slot, and a status."""
    o = old.select("user_id", F.col("preferred_weekday").alias("old_weekday"),
                   F.col("preferred_hour").alias("old_hour"), F.lit(True).alias("in_old"))
    n = new.select("user_id", F.col("preferred_weekday").alias("new_weekday"),
                   F.col("preferred_hour").alias("new_hour"), F.lit(True).alias("in_new"))
    j = o.join(n, "user_id", "full_outer")
    same = (F.col("old_weekday").eqNullSafe(F.col("new_weekday"))
            & F.col("old_hour").eqNullSafe(F.col("new_hour")))
    status = (F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "gone")
              .when(~same, "changed").otherwise("same"))
    return j.select("user_id", "old_weekday", "old_hour", "new_weekday", "new_hour",
                    status.alias("status"))


def send_time_backtest(profiles: DataFrame, later_cells: DataFrame) -> DataFrame:
    """How often each profile's later activity falls in its preferred slot.

    ``later_cells`` are the cells of the evaluation window; joining them,
    at most 168 rows per user, instead of raw events keeps the join small.
    """
    p = profiles.select("user_id", "has_default", "preferred_weekday", "preferred_hour")
    c = later_cells.select("user_id", "weekday", "hour", "opens")
    j = p.join(c, "user_id", "left")
    hit = (F.col("weekday") == F.col("preferred_weekday")) & (F.col("hour") == F.col("preferred_hour"))
    agg = j.groupBy("user_id", "has_default").agg(
        F.coalesce(F.sum("opens"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum(F.when(hit, F.col("opens")).otherwise(0)), F.lit(0)).cast("long").alias("hits"))
    return agg.withColumn("hit_rate", F.when(F.col("events") > 0,
                                             F.col("hits").cast("double") / F.col("events")))


def lookback_comparison(profiles: DataFrame, defaults: DataFrame, later_cells: DataFrame,
                        lookbacks: tuple[int, ...]) -> DataFrame:
    """Per lookback, how many later events fall in preferred slots and in the default slot.

    ``profiles`` and ``defaults`` (at most one row each lookback) carry
    ``lookback_days``. Every lookback has a row, also without profiles.
    """
    run = "lookback_days"
    slot = defaults.select(run, F.col("weekday").alias("default_weekday"), F.col("hour").alias("default_hour"))
    preferred = (F.col("weekday") == F.col("preferred_weekday")) & (F.col("hour") == F.col("preferred_hour"))
    default = (F.col("weekday") == F.col("default_weekday")) & (F.col("hour") == F.col("default_hour"))
    active = (profiles.select(run, "user_id", "preferred_weekday", "preferred_hour")
              .join(later_cells.select("user_id", "weekday", "hour", "opens"), "user_id")
              .join(F.broadcast(slot), run, "left")
              .groupBy(run)
              .agg(F.sum("opens").alias("events"), F.sum(F.when(preferred, F.col("opens"))).alias("hits"),
                   F.sum(F.when(default, F.col("opens"))).alias("default_hits")))
    scored = profiles.groupBy(run).agg(F.count_if(~F.col("has_default")).alias("scored"))
    runs = profiles.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, lookbacks))).alias(run))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("scored", "events", "hits", "default_hits")]
    rate = lambda c: F.when(F.col("events") > 0, F.col(c).cast("double") / F.col("events"))
    return (runs.join(scored, run, "left").join(active, run, "left").select(run, *counts)
            .withColumns({"hit_rate": rate("hits"), "default_hit_rate": rate("default_hits")}))


def campaign_send_times(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign's recorded run time, first and last send, and the seconds between run and first send."""
    sends = (events.where(F.col("probe_id") == 0).groupBy("campaign_id")
             .agg(F.min("event_ts").alias("first_send_ts"), F.max("event_ts").alias("last_send_ts")))
    run = F.when(F.col("run_ts") != ts_lit(LEGACY_EMPTY_RUN), F.col("run_ts"))
    return (campaigns.select("campaign_id", run.alias("run_ts")).join(sends, "campaign_id", "left")
            .select("campaign_id", "run_ts", "first_send_ts", "last_send_ts",
                    seconds_between("run_ts", "first_send_ts").alias("lag_seconds")))


def open_rate_by_send_slot(events: DataFrame, campaigns: DataFrame, as_of, lookback_days: int = 90,
                           response_hours: int = 72) -> DataFrame:
    """Per campaign kind and sending slot: sends, those opened in time, and their share.

    An open belongs to the latest send of its user and campaign at or before
    it. Sends younger than ``response_hours`` don't count yet. Copies of an
    event fall into the same send, so they need not be removed first.
    """
    response = F.expr(f"INTERVAL {int(response_hours)} HOURS")
    mail = (Window.partitionBy("user_id", "campaign_id").orderBy("event_ts", F.desc("probe_id"))
            .rowsBetween(Window.unboundedPreceding, 0))
    sent = F.last(F.when(F.col("probe_id") == 0, F.col("event_ts")), ignorenulls=True).over(mail)
    in_time = (F.col("probe_id") < 0) & (F.col("event_ts") <= F.col("send_ts") + response)
    per_slot = (events.where((F.col("probe_id") <= 0) & event_lookback(events, as_of, lookback_days))
                .select("user_id", "campaign_id", "event_ts", "probe_id", sent.alias("send_ts"))
                .where(F.col("send_ts") <= ts_lit(as_of) - response)
                .groupBy("user_id", "campaign_id", "send_ts").agg(F.max(in_time).alias("opened"))
                .groupBy("campaign_id", weekday_of("send_ts").alias("weekday"), hour_of("send_ts").alias("hour"))
                .agg(F.count(F.lit(1)).alias("sends"), F.count_if("opened").alias("opened")))
    return (per_slot.join(campaigns.select("campaign_id", "kind"), "campaign_id", "left")
            .groupBy("kind", "weekday", "hour").agg(F.sum("sends").alias("sends"), F.sum("opened").alias("opened"))
            .withColumn("open_rate", F.col("opened").cast("double") / F.col("sends")))


def audience_funnel(countries: DataFrame, members: DataFrame, view_totals: DataFrame,
                    cells: DataFrame, min_mails_viewed: int = 3) -> DataFrame:
    """Per country: audience, engaged members, members scored from own cells, defaulted."""
    engaged = (view_totals.where(F.col("mails_viewed") >= min_mails_viewed)
               .select("user_id").distinct().withColumn("engaged", F.lit(1)))
    scored = cells.select("user_id").distinct().withColumn("scored", F.lit(1))
    per = (members.join(engaged, "user_id", "left").join(scored, "user_id", "left")
           .groupBy("country_id")
           .agg(F.count(F.lit(1)).alias("audience"), F.count("engaged").alias("engaged"),
                F.count("scored").alias("scored")))
    j = countries.join(per, "country_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return j.select(F.col("country_id").cast("int"), zero("audience").alias("audience"),
                    zero("engaged").alias("engaged"), zero("scored").alias("scored"),
                    (zero("audience") - zero("scored")).alias("defaulted"))
