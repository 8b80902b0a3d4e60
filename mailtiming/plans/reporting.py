"""Report jobs: campaign opens by clock hour, heat maps, segment counts, cell reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.functions.time import event_lookback
from mailtiming.operators.activity import aggregate_for_users, is_interaction, slot_counts
from mailtiming.operators import reports as rep
from mailtiming.plans.common import scoring_cells, tables
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings
from mailtiming.sinks.storage import job_location, read_back, write_table


def _recent_opens(t, s: RunSettings, days: int) -> DataFrame:
    return rep.open_events(t.mail_events, t.campaigns, s.as_of, days)


def _heatmap_opens(t, s: RunSettings) -> DataFrame:
    return rep.logged_opens(t.mail_events, t.campaigns, s.as_of, s.heatmap_lookback_days)


def campaign_hourly_opens(spark: SparkSession, data_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent opens per campaign and clock hour, earliest first, capped."""
    t = tables(spark, data_dir, settings)
    return rep.campaign_hourly_opens(_recent_opens(t, settings, settings.report_lookback_days),
                                     settings.report_limit)


def campaign_hourly_mean_run(spark: SparkSession, data_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hourly report with the mean run time in place of the campaign."""
    t = tables(spark, data_dir, settings)
    return rep.campaign_hourly_mean_run(_recent_opens(t, settings, settings.report_lookback_days),
                                        settings.report_limit)


def campaign_sent_counts(spark: SparkSession, data_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hourly report with each campaign's all-time sends."""
    t = tables(spark, data_dir, settings)
    report = rep.campaign_hourly_opens(_recent_opens(t, settings, settings.report_lookback_days),
                                       settings.report_limit)
    loc = job_location(spark, "campaign_sent_counts", data_dir, settings)
    write_table(report, f"{loc}/report")
    return rep.campaign_sent_counts(read_back(spark, f"{loc}/report"), t.mail_events)


def open_heatmap_by_locale(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Opens per slot of users with a locale in the country."""
    t = tables(spark, data_dir, settings)
    users = rep.locale_country_users(t.subscriber_locales, settings.country_id)
    return rep.open_heatmap(_heatmap_opens(t, settings), users)


def open_heatmap_by_customer(spark: SparkSession, data_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Opens per slot of users whose customer account is in the country."""
    t = tables(spark, data_dir, settings)
    users = rep.customer_country_users(t.customer_accounts, settings.country_id)
    return rep.open_heatmap(_heatmap_opens(t, settings), users)


def open_heatmap_mean_run(spark: SparkSession, data_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The locale heat map with the open-weighted mean run time per slot."""
    t = tables(spark, data_dir, settings)
    users = rep.locale_country_users(t.subscriber_locales, settings.country_id)
    return rep.open_heatmap(_heatmap_opens(t, settings), users,
                            with_mean_run=True)


def segment_slot_count(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Overwrite every segment target's count; writes the updated table."""
    s = settings
    t = tables(spark, data_dir, settings)
    updated = rep.segment_slot_count(t.segment_targets, t.mail_events, t.customer_accounts,
                                     s.country_id, s.as_of, s.segment_weekday, s.segment_hour,
                                     s.heatmap_lookback_days)
    loc = job_location(spark, "segment_slot_count", data_dir, s)
    write_table(updated, f"{loc}/segment_targets")
    return read_back(spark, f"{loc}/segment_targets")


def user_slot_profile(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Given users' cells, to inspect their preferences."""
    return rep.user_slot_profile(scoring_cells(tables(spark, data_dir, settings), settings),
                                 settings.inspect_user_ids)


def repeat_slots(spark: SparkSession, data_dir: str,
                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rep.repeat_slots(scoring_cells(tables(spark, data_dir, settings), settings), settings.min_repeat_opens)


def top_slot(spark: SparkSession, data_dir: str,
             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rep.top_slot(scoring_cells(tables(spark, data_dir, settings), settings))


def weekday_popularity(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rep.weekday_popularity(scoring_cells(tables(spark, data_dir, settings), settings))


def slot_popularity(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rep.slot_popularity(scoring_cells(tables(spark, data_dir, settings), settings))


def open_client_mix(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normal against image-proxy opens per slot over the heat-map window.

    Proxy opens say when mail was delivered rather than read, so a slot
    whose opens are mostly proxy opens is a weak basis for a send time.
    """
    s = settings
    t = tables(spark, data_dir, settings)
    opens = t.mail_events.where((F.col("probe_id") < 0)
                                & event_lookback(t.mail_events, s.as_of, s.heatmap_lookback_days))
    return rep.open_kind_mix(opens)


def list_slot_popularity(spark: SparkSession, data_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Slot popularity of every list, from all subscribers' non-send events in the lookback.

    Tenants that share one event log can compare their recipients' habits;
    no audience or engagement filter applies.
    """
    s = settings
    t = tables(spark, data_dir, settings)
    known = t.subscribers.select("user_id")
    events = t.mail_events.where(is_interaction() & F.col("list_id").isNotNull()
                                 & event_lookback(t.mail_events, s.as_of, s.lookback_days))
    cells = aggregate_for_users(events, known, slot_counts)
    return rep.list_slot_popularity(cells)
