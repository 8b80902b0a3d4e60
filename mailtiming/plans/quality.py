"""Data-quality, delivery and engagement jobs, and the loaders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.functions.time import event_lookback, event_window, shift_days, ts_lit
from mailtiming.operators import context, models, people, quality as q, timing
from mailtiming.operators.activity import engagement_summary as computed_engagement
from mailtiming.operators.activity import (
    aggregate_for_users, cells_for_members, engaged_members, is_interaction, is_open, scoring_events, slot_counts,
)
from mailtiming.operators.audience import audience_by_country
from mailtiming.operators.preferences import build_profiles_by, default_slot
from mailtiming.operators.quantiles import exact_lower_quantile
from mailtiming.plans.common import country_audience, tables, tenant_list_id
from mailtiming.plans.refresh import run_refresh, stored_profiles
from mailtiming.schemas import INPUT_SCHEMAS
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings, parse_ts
from mailtiming.sinks.storage import (
    dataset_location, fits_broadcast, job_location, overwrite_partitions, read_back, write_table,
)
from mailtiming.sources import loading
from mailtiming.sources.tables import MailTables, table_path


def load_mail_events(spark: SparkSession, data_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean event table partitioned by date, with quarantined rows set aside."""
    return loading.load_mail_events(spark, data_dir, dataset_location(spark, "load_mail_events", data_dir, settings))


def stage_subscriber_tables(spark: SparkSession, data_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deduplicated subscriber extracts and what was read and kept."""
    return loading.stage_subscriber_tables(
        spark, data_dir, dataset_location(spark, "stage_subscriber_tables", data_dir, settings))


def late_arrival_summary(spark: SparkSession, data_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return q.late_arrival_summary(tables(spark, data_dir, settings).mail_events)


def orphan_event_report(spark: SparkSession, data_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    return q.orphan_event_report(t.mail_events, t.subscribers, t.campaigns, t.mailing_lists)


def hourly_activity_rollup(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the hourly summary partitioned by date; return it read back."""
    loc = job_location(spark, "hourly_activity_rollup", data_dir, settings)
    rollup = q.hourly_activity_rollup(tables(spark, data_dir, settings).mail_events)
    overwrite_partitions(rollup, f"{loc}/rollup", ["event_date"])
    return read_back(spark, f"{loc}/rollup",
                     ["event_date", "hour", "list_id", "sends", "opens", "clicks", "unknown"])


def engagement_reconciliation(spark: SparkSession, data_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    computed = computed_engagement(t.mail_events, settings.as_of, settings.lookback_days)
    return q.engagement_reconciliation(t.view_totals, computed, settings.min_mails_viewed)


def campaign_open_rates(spark: SparkSession, data_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    return q.campaign_open_rates(t.mail_events, t.campaigns)


def open_delay_by_campaign(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    loc = job_location(spark, "open_delay_by_campaign", data_dir, settings)
    write_table(q.open_delays_first(t.mail_events, t.campaigns), f"{loc}/delays")
    delays = read_back(spark, f"{loc}/delays")
    return exact_lower_quantile(delays, ["campaign_id"], "delay", 0.5,
                                count_name="openers", out_name="median_delay_seconds")


def open_delay_quantiles(spark: SparkSession, data_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    return q.open_delay_quantiles(t.mail_events, t.campaigns)


def approx_slot_reach(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    opens = t.mail_events.where(is_open() & event_lookback(t.mail_events, settings.as_of, settings.lookback_days))
    return q.approx_slot_reach(opens)


def approx_campaign_reach(spark: SparkSession, data_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = tables(spark, data_dir, settings)
    return q.approx_campaign_reach(t.mail_events.where(is_open()))


def profile_changes(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Compare the refresh a month before the reporting date with the current one."""
    loc = job_location(spark, "profile_changes", data_dir, settings)
    old = run_refresh(spark, data_dir, settings.at(settings.previous_as_of), location=f"{loc}/old")[0]
    return q.profile_changes(old, stored_profiles(spark, data_dir, settings))


def send_time_backtest(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score at the earlier date; measure hits in the month up to the reporting date."""
    s = settings
    t = tables(spark, data_dir, settings)
    loc = job_location(spark, "send_time_backtest", data_dir, s)
    profiles = run_refresh(spark, data_dir, s.at(s.previous_as_of), location=f"{loc}/refresh")[0]
    return q.send_time_backtest(profiles, _later_cells(t, s))


def _later_cells(t: MailTables, s: RunSettings) -> DataFrame:
    """Cells of the list's non-send events between the earlier and the reporting date."""
    return slot_counts(t.mail_events.where(
        is_interaction() & (F.col("list_id") == tenant_list_id(t, s))
        & event_window(t.mail_events, s.previous_as_of, s.as_of)))


def lookback_comparison(spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS,
                        lookbacks: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """How well shorter and longer histories predict the following month's activity.

    The events are read once: each one counts for every lookback that reaches it.
    """
    s = settings
    t = tables(spark, data_dir, s)
    list_id, members = tenant_list_id(t, s), country_audience(t, s)
    reached = F.array_compact(F.array(*[
        F.when(F.col("event_ts") > ts_lit(shift_days(s.previous_as_of, -days)), F.lit(days)) for days in lookbacks]))
    events = (scoring_events(t.mail_events, list_id, s.previous_as_of, max(lookbacks))
              .withColumn("lookback_days", F.explode(reached)))
    loc = job_location(spark, "lookback_comparison", data_dir, s)
    write_table(aggregate_for_users(events, engaged_members(members, t.view_totals, s.min_mails_viewed),
                                    lambda e: slot_counts(e, ("lookback_days",))), f"{loc}/cells")
    cells = read_back(spark, f"{loc}/cells")
    runs = members.select("*", F.explode(F.array(*map(F.lit, lookbacks))).alias("lookback_days"))
    profiles = build_profiles_by(runs, cells, ["lookback_days"], list_id, s.previous_as_of)
    return q.lookback_comparison(profiles, default_slot(cells, ("lookback_days",)), _later_cells(t, s), lookbacks)


def campaign_send_times(spark: SparkSession, data_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """When each campaign's first and last mail left, against its recorded run time."""
    t = tables(spark, data_dir, settings)
    return q.campaign_send_times(t.mail_events, t.campaigns)


def open_rate_by_send_slot(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which sending weekday and hour gets mail opened, per kind of campaign."""
    t = tables(spark, data_dir, settings)
    return q.open_rate_by_send_slot(t.mail_events, t.campaigns, settings.as_of, settings.lookback_days)


#: Tables that hold data of single users; subscribers, which say who is to be removed, come last.
USER_TABLES = ("subscriber_locales", "optin_prefs", "view_totals", "customer_accounts", "segment_targets",
               "mail_events", "subscribers")


def erase_removed_subscribers(spark: SparkSession, data_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write every table of user data without the users marked for removal; return what was removed.

    The new tables form a data folder of their own, so the extracts stay as they
    are until they are exchanged, and a rerun after a stop writes all tables again.
    """
    t = tables(spark, data_dir, settings)
    loc = dataset_location(spark, "erase_removed_subscribers", data_dir, settings)
    removed = t.subscribers.where(F.col("state") > settings.removal_state).select("user_id")
    if fits_broadcast(removed):
        removed = F.broadcast(removed)
    counts = []
    for name in USER_TABLES:
        table = getattr(t, name).select(*INPUT_SCHEMAS[name].fieldNames())
        path = table_path(loc, name)
        write_table(table.join(removed, "user_id", "left_anti").select(*table.columns), path)
        counts += [table.select(F.lit(name).alias("table_name"), F.lit(1).alias("read"), F.lit(0).alias("kept")),
                   read_back(spark, path).select(F.lit(name), F.lit(0), F.lit(1))]
    total = reduce(DataFrame.union, counts).groupBy("table_name").agg(
        F.sum("read").alias("rows_read"), F.sum("kept").alias("rows_kept"))
    return total.select("table_name", "rows_read", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
                        "rows_kept")


def send_context(spark: SparkSession, data_dir: str,
                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What was known about each send's recipient at that moment, and whether it was opened."""
    return context.send_context(tables(spark, data_dir, settings).mail_events, settings.as_of)


def timing_effect(spark: SparkSession, data_dir: str,
                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How opening falls with the distance from the recipient's best hour, in the weeks after the earlier refresh.

    The last days before the reporting date are left out, as their mail may still be opened.
    """
    s = settings
    loc = job_location(spark, "timing_effect", data_dir, s)
    profiles = run_refresh(spark, data_dir, s.at(s.previous_as_of), location=f"{loc}/refresh")[0].where("NOT has_default")
    write_table(timing.timed_mailings(profiles, tables(spark, data_dir, s).mail_events, parse_ts(s.previous_as_of),
                                      shift_days(s.as_of, -3)), f"{loc}/mailings")
    return timing.timing_effect(read_back(spark, f"{loc}/mailings"))


#: User tables that hold one row for each user.
ONE_ROW_EACH = ("view_totals", "customer_accounts", "segment_targets", "subscribers")


def merge_duplicate_subscribers(spark: SparkSession, data_dir: str,
                                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write every table of user data with one user for each e-mail address; return whom it replaced by whom.

    The new tables form a data folder of their own, in which a second run finds nobody to replace. A rerun
    after a stop writes all tables again.
    """
    t = tables(spark, data_dir, settings)
    loc = dataset_location(spark, "merge_duplicate_subscribers", data_dir, settings)
    write_table(people.replaced_users(t.subscribers), f"{loc}/replaced")
    found = read_back(spark, f"{loc}/replaced", ["user_id", "kept_user_id"])
    replaced = F.broadcast(found) if fits_broadcast(found) else found
    for name in USER_TABLES:
        table = getattr(t, name).select(*INPUT_SCHEMAS[name].fieldNames())
        write_table(people.with_kept_users(table, replaced, name in ONE_ROW_EACH), table_path(loc, name))
    return found


def audience_funnel(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    s = settings
    t = tables(spark, data_dir, settings)
    members = audience_by_country(t.subscribers, t.subscriber_locales, t.optin_prefs, s.excluded_pref)
    cells = cells_for_members(t.mail_events, members.select("user_id").distinct(), t.view_totals,
                              tenant_list_id(t, s), s.as_of, s.lookback_days, s.min_mails_viewed)
    countries = t.subscriber_locales.where(F.col("country_id").isNotNull()).select("country_id").distinct()
    return q.audience_funnel(countries, members, t.view_totals, cells, s.min_mails_viewed)



def send_slot_uplift(spark: SparkSession, data_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Open rate of next month's sends inside against outside the preferred slot.

    Profiles are scored at the earlier date, so the month that is measured
    played no part in choosing the slots.
    """
    s = settings
    loc = job_location(spark, "send_slot_uplift", data_dir, s)
    profiles = run_refresh(spark, data_dir, s.at(s.previous_as_of), location=f"{loc}/refresh")[0]
    outcomes = models.send_outcomes(tables(spark, data_dir, settings).mail_events, s.previous_as_of, s.as_of)
    return models.slot_uplift(profiles, outcomes)
