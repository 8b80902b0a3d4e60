"""Who is scored: list lookup, audience selection and enrolment."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.time import ts_lit
from mailtiming.schemas import PROFILE_COLUMNS


class ListLookupError(LookupError):
    """A member-table name matched no list, or more than one."""


def lists_named(mailing_lists: DataFrame, table_name: str) -> DataFrame:
    """Lists whose ``table_name`` equals ``table_name`` as a case-insensitive
    database compares text: case and trailing blanks are ignored; leading
    blanks and inner characters must match."""
    wanted = table_name.rstrip(" ").lower()
    return (mailing_lists
            .where(F.lower(F.rtrim(F.col("table_name"))) == F.lit(wanted))
            .select("list_id"))


def resolve_list(mailing_lists: DataFrame, table_name: str) -> int:
    """The one list id of a tenant's member table; fails on zero or several."""
    rows = lists_named(mailing_lists, table_name).limit(2).collect()
    if len(rows) != 1:
        raise ListLookupError(
            f"{table_name!r} matches {len(rows) if len(rows) < 2 else 'several'} lists"
        )
    return int(rows[0]["list_id"])


def _ids(values: int | Iterable[int]) -> list[int]:
    return [int(values)] if isinstance(values, int) else [int(v) for v in values]


def audience(subscribers: DataFrame, locales: DataFrame, optins: DataFrame,
             country_ids: int | Iterable[int], excluded_pref: int = 3) -> DataFrame:
    """Opted-in subscribers with a locale in the given countries.

    One row per ``subscribers.user_id`` with at least one locale row of those
    countries and at least one opt-in row whose ``pref_id`` is set and is
    not ``excluded_pref``; ``locale_id`` is the user's smallest such locale.
    Subscriber state is ignored. Columns: ``user_id, locale_id``.
    """
    countries = _ids(country_ids)
    locale = (locales
              .where(F.col("country_id").isin(countries) & F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.min("locale_id").alias("locale_id")))
    opted = optins.where(
        F.col("pref_id").isNotNull() & (F.col("pref_id") != F.lit(excluded_pref))
    ).select("user_id")
    return (subscribers.select("user_id")
            .join(locale, "user_id")
            .join(opted, "user_id", "left_semi"))


def audience_multi_country(subscribers: DataFrame, locales: DataFrame, optins: DataFrame,
                           country_ids: Iterable[int], excluded_pref: int = 3) -> DataFrame:
    """:func:`audience` over several countries; a user appears once."""
    return audience(subscribers, locales, optins, list(country_ids), excluded_pref)


def audience_by_country(subscribers: DataFrame, locales: DataFrame, optins: DataFrame,
                        excluded_pref: int = 3) -> DataFrame:
    """Every country's audience at once: ``country_id, user_id, locale_id``.

    A user with locales in two countries belongs to both; NULL countries
    join none.
    """
    locale = (locales
              .where(F.col("country_id").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("country_id", "user_id")
              .agg(F.min("locale_id").alias("locale_id")))
    opted = optins.where(
        F.col("pref_id").isNotNull() & (F.col("pref_id") != F.lit(excluded_pref))
    ).select("user_id")
    return (subscribers.select("user_id")
            .join(locale, "user_id")
            .join(opted, "user_id", "left_semi")
            .select("country_id", "user_id", "locale_id"))


def new_profiles(members: DataFrame, list_id: int, as_of) -> DataFrame:
    """Profile rows for audience members, with no preferences yet."""
    return members.select(
        F.col("user_id").cast("long"),
        F.lit(list_id).cast("long").alias("list_id"),
        F.col("locale_id").cast("int"),
        F.lit(None).cast("int").alias("preferred_weekday"),
        F.lit(None).cast("int").alias("preferred_hour"),
        F.lit(None).cast("int").alias("best_hour"),
        F.lit(None).cast("boolean").alias("has_default"),
        ts_lit(as_of).alias("created_ts"),
        F.lit(None).cast("timestamp_ntz").alias("modified_ts"),
    )


def enroll_audience(profiles: DataFrame, members: DataFrame, list_id: int, as_of) -> DataFrame:
    """Insert-only merge on ``user_id``.

    Members absent from ``profiles`` are added with the list, their locale and
    ``created_ts = as_of``; existing profiles are untouched. Merging the same
    members again changes nothing.
    """
    fresh = new_profiles(members.join(profiles.select("user_id"), "user_id", "left_anti"),
                         list_id, as_of)
    return profiles.select(*PROFILE_COLUMNS).unionByName(fresh)
