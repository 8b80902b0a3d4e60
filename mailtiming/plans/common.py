"""Inputs shared by the scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtiming.operators.activity import cells_for_members
from mailtiming.operators.audience import audience, resolve_list
from mailtiming.settings import RunSettings
from mailtiming.sources.tables import MailTables, load_tables


def tables(spark: SparkSession, data_dir: str, settings: RunSettings | None = None) -> MailTables:
    """The extracts of ``data_dir``; events from the settings' clean table when one is named."""
    return load_tables(spark, data_dir, settings.events_path if settings is not None else None)


def country_audience(t: MailTables, s: RunSettings, country_ids=None) -> DataFrame:
    ids = s.country_id if country_ids is None else country_ids
    return audience(t.subscribers, t.subscriber_locales, t.optin_prefs, ids, s.excluded_pref)


def scoring_cells(t: MailTables, s: RunSettings, as_of=None) -> DataFrame:
    """Cells of the country's engaged audience on the tenant's list."""
    return cells_for_members(
        t.mail_events, country_audience(t, s), t.view_totals,
        tenant_list_id(t, s),
        s.as_of if as_of is None else as_of, s.lookback_days, s.min_mails_viewed)


def tenant_list_id(t: MailTables, s: RunSettings) -> int:
    """The list of the tenant's member table, checked to be exactly one."""
    return resolve_list(t.mailing_lists, s.list_name)
