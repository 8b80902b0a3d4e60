"""Scoring jobs: audience, cells, preferences, defaults and the refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.functions.time import hour_of, weekday_of
from mailtiming.operators import activity, audience as aud, preferences as pref
from mailtiming.plans.common import country_audience, scoring_cells, tables, tenant_list_id
from mailtiming.plans.refresh import run_refresh, run_refresh_all_countries, stored_profiles
from mailtiming.schemas import CELL_COLUMNS, PROFILE_COLUMNS
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings
from mailtiming.sinks.storage import job_location, read_back, write_table


def send_time_refresh(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Full refresh of the tenant list and country; returns the profile table."""
    return run_refresh(spark, data_dir, settings, "strongest")[0]


def send_time_refresh_as_written(spark: SparkSession, data_dir: str,
                                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The refresh with the legacy ascending ranking (weakest observed time)."""
    return run_refresh(spark, data_dir, settings, "weakest")[0]


def send_time_refresh_all_countries(spark: SparkSession, data_dir: str,
                                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The refresh for every country of the list at once."""
    return run_refresh_all_countries(spark, data_dir, settings)


def resolve_list(spark: SparkSession, data_dir: str,
                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The list id of the tenant's member table, failing unless exactly one matches."""
    t = tables(spark, data_dir, settings)
    list_id = aud.resolve_list(t.mailing_lists, settings.list_name)
    return spark.range(1).select(F.lit(list_id).cast("long").alias("list_id"))


def audience(spark: SparkSession, data_dir: str,
             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The opted-in audience of the settings' country."""
    return country_audience(tables(spark, data_dir, settings), settings)


def audience_multi_country(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The opted-in audience of several countries, one row per user."""
    t = tables(spark, data_dir, settings)
    return aud.audience_multi_country(t.subscribers, t.subscriber_locales, t.optin_prefs,
                                      settings.country_ids, settings.excluded_pref)


def enroll_audience(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Two enrolment runs into one profile table.

    A month before the reporting date the country's audience is enrolled
    into an empty table; at the reporting date the audience of all the
    settings' countries is merged in. Existing members keep their rows.
    """
    s = settings
    t = tables(spark, data_dir, settings)
    loc = job_location(spark, "enroll_audience", data_dir, s)
    first = aud.new_profiles(country_audience(t, s), tenant_list_id(t, s), s.previous_as_of)
    write_table(first, f"{loc}/before")
    merged = aud.enroll_audience(read_back(spark, f"{loc}/before"),
                                 country_audience(t, s, list(s.country_ids)), tenant_list_id(t, s), s.as_of)
    write_table(merged, f"{loc}/profiles")
    return read_back(spark, f"{loc}/profiles", PROFILE_COLUMNS)


def engagement_summary(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct campaigns opened per user in the lookback."""
    t = tables(spark, data_dir, settings)
    return activity.engagement_summary(t.mail_events, settings.as_of, settings.lookback_days)


def qualified_activity(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The distinct events that count toward scoring."""
    s = settings
    t = tables(spark, data_dir, settings)
    return activity.qualified_activity(t.mail_events, country_audience(t, s), t.view_totals,
                                       tenant_list_id(t, s), s.as_of, s.lookback_days, s.min_mails_viewed)


def slot_counts(spark: SparkSession, data_dir: str,
                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each engaged member's events per weekday and hour."""
    return scoring_cells(tables(spark, data_dir, settings), settings)


def slot_counts_excluding_kinds(spark: SparkSession, data_dir: str,
                                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cells without the events of excluded campaign kinds."""
    s = settings
    t = tables(spark, data_dir, settings)
    scorers = activity.engaged_members(country_audience(t, s), t.view_totals, s.min_mails_viewed)
    events = activity.scoring_events(t.mail_events, tenant_list_id(t, s), s.as_of, s.lookback_days)
    return activity.aggregate_for_users(
        events, scorers, lambda e: activity.slot_counts_excluding_kinds(e, t.campaigns, list(s.excluded_kinds))
    ).select(*CELL_COLUMNS)


def upsert_slot_counts(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge the reporting date's cells into the table stored a month earlier."""
    s = settings
    t = tables(spark, data_dir, settings)
    loc = job_location(spark, "upsert_slot_counts", data_dir, s)
    before = activity.stamp_cells(scoring_cells(t, s, as_of=s.previous_as_of), s.previous_as_of)
    write_table(before, f"{loc}/before")
    merged = activity.upsert_slot_counts(read_back(spark, f"{loc}/before"),
                                         scoring_cells(t, s), s.as_of)
    write_table(merged, f"{loc}/slot_counts")
    return read_back(spark, f"{loc}/slot_counts")


def preferred_weekday(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return pref.preferred_weekday(scoring_cells(tables(spark, data_dir, settings), settings))


def preferred_hour(spark: SparkSession, data_dir: str,
                   settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return pref.preferred_hour(scoring_cells(tables(spark, data_dir, settings), settings))


def best_hour(spark: SparkSession, data_dir: str,
              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return pref.best_hour(scoring_cells(tables(spark, data_dir, settings), settings))


def default_slot(spark: SparkSession, data_dir: str,
                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return pref.default_slot(scoring_cells(tables(spark, data_dir, settings), settings))


def default_hour(spark: SparkSession, data_dir: str,
                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return pref.default_hour(scoring_cells(tables(spark, data_dir, settings), settings))


def default_slot_by_segment(spark: SparkSession, data_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The default slot and hour of every customer country and campaign kind, over all countries' audiences."""
    s = settings
    t = tables(spark, data_dir, settings)
    members = aud.audience_by_country(t.subscribers, t.subscriber_locales, t.optin_prefs, s.excluded_pref)
    scorers = activity.engaged_members(members.select("user_id").distinct(), t.view_totals, s.min_mails_viewed)
    events = activity.scoring_events(t.mail_events, tenant_list_id(t, s), s.as_of, s.lookback_days)
    visits = activity.aggregate_for_users(events, scorers, lambda e: e.select(
        "user_id", "campaign_id", weekday_of("event_ts").alias("weekday"), hour_of("event_ts").alias("hour")).distinct())
    return pref.default_slot_by_segment(visits, t.customer_accounts, t.campaigns)


def _enrolled(spark: SparkSession, data_dir: str, s: RunSettings, loc: str) -> DataFrame:
    t = tables(spark, data_dir, s)
    write_table(aud.new_profiles(country_audience(t, s), tenant_list_id(t, s), s.as_of), f"{loc}/enrolled")
    return read_back(spark, f"{loc}/enrolled", PROFILE_COLUMNS)


def _stored_cells(spark: SparkSession, data_dir: str, s: RunSettings, loc: str) -> DataFrame:
    write_table(scoring_cells(tables(spark, data_dir, s), s), f"{loc}/cells")
    return read_back(spark, f"{loc}/cells", CELL_COLUMNS)


def apply_preferences(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enrol the audience, then write each counted user's preferences."""
    s = settings
    loc = job_location(spark, "apply_preferences", data_dir, s)
    cells = _stored_cells(spark, data_dir, s, loc)
    updated = pref.apply_preferences(_enrolled(spark, data_dir, s, loc), pref.preferences(cells), s.as_of)
    write_table(updated, f"{loc}/profiles")
    return read_back(spark, f"{loc}/profiles", PROFILE_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str,
                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enrol, apply preferences, then give uncounted users the defaults."""
    s = settings
    loc = job_location(spark, "fill_defaults", data_dir, s)
    cells = _stored_cells(spark, data_dir, s, loc)
    applied = pref.apply_preferences(_enrolled(spark, data_dir, s, loc), pref.preferences(cells), s.as_of)
    write_table(applied, f"{loc}/applied")
    filled = pref.fill_defaults(read_back(spark, f"{loc}/applied", PROFILE_COLUMNS), cells, s.as_of)
    write_table(filled, f"{loc}/profiles")
    return read_back(spark, f"{loc}/profiles", PROFILE_COLUMNS)


def purge_removed_profiles(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop from the refreshed profiles the users whose state marks removal."""
    s = settings
    t = tables(spark, data_dir, settings)
    loc = job_location(spark, "purge_removed_profiles", data_dir, s)
    profiles = stored_profiles(spark, data_dir, s)
    removed = t.subscribers.where(F.col("state") > s.removal_state).select("user_id")
    write_table(profiles.join(removed, "user_id", "left_anti"), f"{loc}/profiles")
    return read_back(spark, f"{loc}/profiles", PROFILE_COLUMNS)


def refresh_tables(spark: SparkSession, data_dir: str,
                   settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Create or replace the tenant's profile and cell tables, twice.

    The second run replaces the first run's contents, so the tables hold
    each row once. Returns the profile table read back.
    """
    loc = job_location(spark, "refresh_tables", data_dir, settings)
    for _ in range(2):
        profiles, _cells = run_refresh(spark, data_dir, settings, "strongest", location=loc)
    return profiles

