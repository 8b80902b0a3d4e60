"""Campaign planning jobs: triggers, request checks, recipients and send plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailtiming.operators import triggers as trg
from mailtiming.operators.capacity import fill_free_times, plan_wanted_times, user_ranges
from mailtiming.operators.reports import slot_popularity
from mailtiming.plans.common import country_audience, tables
from mailtiming.plans.refresh import run_refresh, stored_profiles, stored_refresh
from mailtiming.schemas import TRIGGER_COLUMNS
from mailtiming.settings import DEFAULT_SETTINGS, RunSettings
from mailtiming.sinks.storage import (
    append_table, job_location, read_back, state_location, table_exists, undated, write_table,
)
from mailtiming.sinks.tables import add_missing_triggers, append_triggers as append_triggers_to


def _requests_of(t, mode: str) -> DataFrame:
    return t.trigger_requests.where(trg.mode_is(mode))


def weekly_triggers(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trigger rows of every weekly request, unchecked."""
    return trg.weekly_triggers(_requests_of(tables(spark, data_dir, settings), "week"))


def daily_triggers(spark: SparkSession, data_dir: str,
                   settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trigger rows of every daily request, unchecked."""
    return trg.daily_triggers(_requests_of(tables(spark, data_dir, settings), "day"))


def weekly_recipients(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refreshed profiles matched to weekly triggers on weekday and hour."""
    return trg.weekly_recipients(stored_profiles(spark, data_dir, settings), weekly_triggers(spark, data_dir, settings))


def daily_recipients(spark: SparkSession, data_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refreshed profiles matched to daily triggers on best hour."""
    return trg.daily_recipients(stored_profiles(spark, data_dir, settings), daily_triggers(spark, data_dir, settings))


def random_send_slots(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The country's audience spread over each weekly request's grid by hash."""
    t = tables(spark, data_dir, settings)
    return trg.random_send_slots(country_audience(t, settings), t.trigger_requests,
                                 settings.random_seed)


def validate_trigger_requests(spark: SparkSession, data_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every request with its verdict; rejected requests are written with their reason."""
    t = tables(spark, data_dir, settings)
    checked = trg.validate_requests(t.trigger_requests, t.campaigns, settings.as_of)
    loc = job_location(spark, "validate_trigger_requests", data_dir, settings)
    write_table(checked.where(~F.col("valid")), f"{loc}/rejected")
    return checked.select("request_id", "valid", "reason")


def trigger_location(spark: SparkSession, data_dir: str, s: RunSettings) -> str:
    """Folder of the one trigger table that weekly and daily jobs of all dates add to."""
    return state_location(spark, "trigger_table", *undated((data_dir, s)))


def _trigger_job(spark: SparkSession, data_dir: str, s: RunSettings, mode: str,
                 location: str | None = None) -> DataFrame:
    """Add the trigger rows of one mode's valid requests to the trigger table; a rerun adds none twice."""
    t = tables(spark, data_dir, s)
    loc = location or job_location(spark, f"{mode}_trigger_job", data_dir, s)
    checked = trg.validate_requests(t.trigger_requests, t.campaigns, s.as_of)
    rejected = checked.where(~F.col("valid") | ~trg.mode_is(mode))
    write_table(rejected.withColumn(
        "reason", F.coalesce(F.col("reason"), F.lit("other mode"))), f"{loc}/rejected")
    plans = trg.planned_requests(t.trigger_requests, t.campaigns, s.as_of, mode)
    expand = trg.weekly_triggers if mode == "week" else trg.daily_triggers
    rows = expand(plans).select(*TRIGGER_COLUMNS)
    write_table(rows, f"{loc}/run")
    fresh = read_back(spark, f"{loc}/run", TRIGGER_COLUMNS)
    add_missing_triggers(fresh, trigger_location(spark, data_dir, s))
    return fresh


def weekly_trigger_job(spark: SparkSession, data_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Append weekly trigger rows of valid requests; returns this run's rows."""
    return _trigger_job(spark, data_dir, settings, "week")


def daily_trigger_job(spark: SparkSession, data_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Append daily trigger rows of valid requests; returns this run's rows."""
    return _trigger_job(spark, data_dir, settings, "day")


def _send_plan(spark: SparkSession, data_dir: str, s: RunSettings, mode: str) -> DataFrame:
    loc = job_location(spark, f"{mode}_send_plan", data_dir, s)
    profiles = stored_profiles(spark, data_dir, s)
    rows = _trigger_job(spark, data_dir, s, mode, location=f"{loc}/triggers")
    match = trg.weekly_recipients if mode == "week" else trg.daily_recipients
    write_table(match(profiles, rows, with_request=False), f"{loc}/recipients")
    return read_back(spark, f"{loc}/recipients", ["campaign_id", "user_id", "start_ts"])


def weekly_send_plan(spark: SparkSession, data_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh, plan weekly triggers and list each campaign's recipients."""
    return _send_plan(spark, data_dir, settings, "week")


def daily_send_plan(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh, plan daily triggers and list each campaign's recipients by hour."""
    return _send_plan(spark, data_dir, settings, "day")


def append_triggers(spark: SparkSession, data_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Append the weekly trigger rows twice to a new trigger table; read it back.

    The trigger table is append-only: appending the same rows again adds copies.
    """
    loc = job_location(spark, "append_triggers", data_dir, settings)
    rows = weekly_triggers(spark, data_dir, settings).select(*TRIGGER_COLUMNS)
    write_table(rows, f"{loc}/rows")
    stored = read_back(spark, f"{loc}/rows", TRIGGER_COLUMNS)
    table = f"{loc}/table"
    write_table(stored.limit(0), f"{table}/triggers")
    append_triggers_to(stored, table)
    path = append_triggers_to(stored, table)
    return read_back(spark, path, TRIGGER_COLUMNS)


def trigger_coverage(spark: SparkSession, data_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many refreshed profiles each weekly request reaches, and how many it misses."""
    return trg.trigger_coverage(stored_profiles(spark, data_dir, settings), tables(spark, data_dir, settings).trigger_requests)


_SENDS = "campaign_id long, user_id long, start_ts timestamp_ntz, targeted boolean, batch int"
_REQUEST = ["campaign_id", "start_date", "start_hour", "end_hour", "days"]


def campaign_send_calendar(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Time every valid request's mails from freshly stored profiles, and enter them in the ledger of sends.

    Promotions go out at each recipient's preferred time, other campaigns at random times, so that
    these keep measuring when people open. A request is planned once: its rows are written as a batch,
    and the request is then logged as planned. A rerun, also at a later date with other profiles, plans only
    what the log lacks and replaces a batch that a stopped run left unlogged, so nobody is sent a mail twice.
    Returns the ledger's rows for the requests that are valid now.
    """
    s = settings
    t = tables(spark, data_dir, s)
    profiles = run_refresh(spark, data_dir, s)[0]
    validate_trigger_requests(spark, data_dir, s)
    for mode in ("week", "day"):
        _trigger_job(spark, data_dir, s, mode)
    requests = reduce(DataFrame.unionByName, [
        trg.planned_requests(t.trigger_requests, t.campaigns, s.as_of, mode).withColumn("days", F.lit(days))
        for mode, days in (("week", 7), ("day", 1))]).select(*_REQUEST)

    ledger = state_location(spark, "send_ledger", *undated((data_dir, s)))
    log, sends = f"{ledger}/planned", f"{ledger}/sends"
    batch, todo, known = 1, requests, None
    if table_exists(spark, log):
        planned = read_back(spark, log)
        batch = planned.agg(F.max("batch")).first()[0] + 1
        todo = requests.join(planned, _REQUEST, "left_anti")
        known = spark.read.schema(_SENDS).parquet(sends).where(F.col("batch") < batch)
    if not todo.isEmpty():
        rows = trg.send_calendar(profiles, todo, t.campaigns, s.random_seed)
        if known is not None:
            rows = rows.join(known, ["campaign_id", "user_id", "start_ts"], "left_anti")
        write_table(rows, f"{sends}/batch={batch}")
        append_table(todo.withColumn("batch", F.lit(batch)), log)
    times = trg.weekly_triggers(requests.where("days = 7")).unionByName(trg.daily_triggers(requests.where("days = 1")))
    return (spark.read.schema(_SENDS).parquet(sends).drop("batch")
            .join(F.broadcast(times.select("campaign_id", "start_ts").distinct()), ["campaign_id", "start_ts"], "left_semi")
            .select("campaign_id", "user_id", "start_ts", "targeted"))


def hour_limited_send_plan(spark: SparkSession, data_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Everyone's best sending hour for each valid weekly request, with no hour above twice the average.

    A rerun replaces the plan, so nobody is planned twice. See :mod:`mailtiming.operators.capacity`.
    """
    s = settings
    t = tables(spark, data_dir, s)
    loc = job_location(spark, "hour_limited_send_plan", data_dir, s)
    profiles, cells = stored_refresh(spark, data_dir, s)
    checked = trg.validate_requests(t.trigger_requests, t.campaigns, s.as_of)
    write_table(checked.where(~F.col("valid")), f"{loc}/rejected")
    requests = (checked.where(F.col("valid") & trg.mode_is("week"))
                .groupBy("campaign_id", "start_date", "start_hour", "end_hour").agg(F.min("request_id").alias("request_id")))
    slots = trg.weekly_triggers(requests).select("request_id", "campaign_id", "start_ts", "weekday", "hour")
    members = profiles.count()
    room = F.ceil(F.lit(2 * members) / F.count("*").over(Window.partitionBy("request_id")))
    write_table(slots.join(slot_popularity(cells), ["weekday", "hour"], "left")
                .withColumn("cells", F.coalesce("cells", F.lit(0))).withColumn("room", room), f"{loc}/times")
    times = read_back(spark, f"{loc}/times")
    bounds = user_ranges(profiles)

    def store(df: DataFrame, step: int) -> DataFrame:
        write_table(df, f"{loc}/rounds/{step}")
        return read_back(spark, f"{loc}/rounds/{step}")

    known = cells.join(profiles.select("user_id"), "user_id", "left_semi").select("user_id", "weekday", "hour", "opens")
    pairs = known.join(F.broadcast(times), ["weekday", "hour"]).select("request_id", "user_id", "start_ts", "opens", "cells")
    wanted = plan_wanted_times(pairs, times, bounds, store)
    others = trg.with_requests(profiles.select("user_id"), times.select("request_id").distinct()).join(
        wanted, ["request_id", "user_id"], "left_anti")
    plan = wanted.unionByName(fill_free_times(others, wanted, times, bounds))
    write_table(plan.join(F.broadcast(requests.select("request_id", "campaign_id")), "request_id"), f"{loc}/recipients")
    return read_back(spark, f"{loc}/recipients", ["request_id", "campaign_id", "user_id", "start_ts", "opens"])
