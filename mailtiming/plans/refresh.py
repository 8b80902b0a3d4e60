"""The full send-time refresh of one tenant list and country.

Steps: resolve the tenant's list; select the opted-in audience of the
country; count the engaged members' recent non-send events per weekday and
hour; store those cells; give every member a preferred weekday, hour and best
hour from their own cells, or the population default; store the profiles.

The cell table is written before the profiles are built and the profiles
read it back, so the large event scan runs once and the profile plan starts
from a stored table rather than a long lineage. A refresh replaces the stored
tables of its list, country and ranking at once, when both are complete; planning,
quality and model jobs read them from there (:func:`stored_profiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtiming.operators.activity import cells_for_members, stamp_cells
from mailtiming.operators.audience import audience_by_country
from mailtiming.operators.preferences import build_profiles, build_profiles_by
from mailtiming.plans.common import country_audience, tables, tenant_list_id
from mailtiming.schemas import CELL_COLUMNS, PROFILE_COLUMNS
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings
from mailtiming.sinks.storage import job_location, read_back, state_location, undated, write_table
from mailtiming.sinks.versions import current_version, publish_version


def refresh_plan(spark: SparkSession, data_dir: str, s: RunSettings, pick: str = "strongest"):
    """Lazy cells and profiles of a refresh, without writing."""
    t = tables(spark, data_dir, s)
    list_id = tenant_list_id(t, s)
    members = country_audience(t, s)
    cells = cells_for_members(t.mail_events, members, t.view_totals, list_id, s.as_of,
                              s.lookback_days, s.min_mails_viewed)
    return members, cells, list_id


def run_refresh(spark: SparkSession, data_dir: str, s: RunSettings = DEFAULT_SETTINGS,
                pick: str = "strongest", location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the cell and profile tables of a refresh; return both read back.

    They replace the stored ones that other jobs read, unless ``location`` names a folder of their own.
    """
    members, cells, list_id = refresh_plan(spark, data_dir, s, pick)

    def write(folder: str) -> None:
        write_table(stamp_cells(cells, s.as_of), f"{folder}/slot_counts")
        stored = read_back(spark, f"{folder}/slot_counts", CELL_COLUMNS)
        write_table(build_profiles(members, stored, list_id, s.as_of, pick), f"{folder}/profiles")

    if location:
        write(location)
    else:
        location = publish_version(spark, refresh_location(spark, data_dir, s, pick), s.as_of, write)
    return read_back(spark, f"{location}/profiles", PROFILE_COLUMNS), read_back(spark, f"{location}/slot_counts")


def refresh_location(spark: SparkSession, data_dir: str, s: RunSettings, pick: str = "strongest") -> str:
    """Where the stored refresh of a list, country and ranking is kept, whatever its date."""
    return state_location(spark, "send_time_refresh", *undated((data_dir, s)), pick)


def stored_refresh(spark: SparkSession, data_dir: str, s: RunSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """The stored profiles and cells; refreshed first if they are of another reporting date."""
    folder = current_version(spark, refresh_location(spark, data_dir, s), s.as_of)
    if folder is None:
        return run_refresh(spark, data_dir, s)
    return read_back(spark, f"{folder}/profiles", PROFILE_COLUMNS), read_back(spark, f"{folder}/slot_counts")


def stored_profiles(spark: SparkSession, data_dir: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The profile table of :func:`stored_refresh`."""
    return stored_refresh(spark, data_dir, s)[0]


def send_time_profiles(spark: SparkSession, data_dir: str, s: RunSettings = DEFAULT_SETTINGS,
                       pick: str = "strongest") -> DataFrame:
    """The refresh as one lazy plan, without writing: one profile per audience member.

    :func:`run_refresh` is the job form, which stores the cells before
    building the profiles; this form suits callers that write the result
    themselves (for example with :func:`mailtiming.sinks.refresh_tables`).
    """
    members, cells, list_id = refresh_plan(spark, data_dir, s, pick)
    return build_profiles(members, cells, list_id, s.as_of, pick)


def run_refresh_all_countries(spark: SparkSession, data_dir: str,
                              s: RunSettings = DEFAULT_SETTINGS,
                              location: str | None = None) -> DataFrame:
    """Refresh every country of one list at once, each defaulted on its own.

    Cells depend only on the user, so they are counted once for the union
    of all countries' audiences; each country's defaults come from the cells
    of its own members. The profile table is partitioned by country.
    """
    loc = location or job_location(spark, "send_time_refresh_all_countries", data_dir, s)
    t = tables(spark, data_dir, s)
    list_id = tenant_list_id(t, s)
    members = audience_by_country(t.subscribers, t.subscriber_locales, t.optin_prefs,
                                  s.excluded_pref)
    anyone = members.select("user_id").distinct()
    cells = cells_for_members(t.mail_events, anyone, t.view_totals, list_id, s.as_of,
                              s.lookback_days, s.min_mails_viewed)
    write_table(stamp_cells(cells, s.as_of), f"{loc}/slot_counts")
    stored = read_back(spark, f"{loc}/slot_counts").select(*CELL_COLUMNS)
    country_cells = stored.join(members.select("country_id", "user_id"), "user_id")
    profiles = build_profiles_by(members, country_cells, ["country_id"], list_id, s.as_of)
    write_table(profiles, f"{loc}/profiles", partition_by=["country_id"])
    return read_back(spark, f"{loc}/profiles", ["country_id", *PROFILE_COLUMNS]).select(
        F.col("country_id").cast("int"), *PROFILE_COLUMNS)
