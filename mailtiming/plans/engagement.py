"""Jobs on reading habits: sessions, time until mail is opened, and reach over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mailtiming.functions.time import event_window
from mailtiming.operators import engagement
from mailtiming.plans.common import tables
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings, parse_ts
from mailtiming.sinks.storage import dataset_location, overwrite_partitions

_SUMMARY = "list_id long, users binary, event_date date"


def reading_sessions(spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every user's opens and clicks, grouped by when they sat down to read."""
    return engagement.reading_sessions(tables(spark, data_dir, settings).mail_events)


def open_time_curve(spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How soon mail is opened, per kind of campaign, to know when results can be judged."""
    t = tables(spark, data_dir, settings)
    return engagement.open_time_curve(t.mail_events, t.campaigns, settings.as_of, settings.lookback_days)


def summarise_reach(spark: SparkSession, data_dir: str, settings: RunSettings, first, last) -> str:
    """Store the reach summaries of the dates ``first`` to ``last``, replacing only theirs; return the table's path."""
    events = tables(spark, data_dir, settings).mail_events
    day = timedelta(days=1)
    window = event_window(events, parse_ts(first) - timedelta(microseconds=1), parse_ts(last) + day - timedelta(microseconds=1))
    path = f"{dataset_location(spark, 'reach_summaries', data_dir)}/days"
    overwrite_partitions(engagement.daily_reach(events.where(window)), path, ["event_date"])
    return path


def reach_trend(spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Different people reached per list over the last 7, 30 and 90 days, for every day of the month before the reporting date.

    The dates' summaries are stored first; the ranges are answered from them alone.
    """
    last = parse_ts(settings.as_of) - timedelta(days=1)
    first = parse_ts(settings.previous_as_of)
    path = summarise_reach(spark, data_dir, settings, first - timedelta(days=89), last)
    return engagement.reach_trend(spark.read.schema(_SUMMARY).parquet(path), first.date(), last.date())
