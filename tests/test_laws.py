"""Laws that hold on any data, and independence from the session time zone."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mailtiming.plans import planning, quality, reporting, scoring, scoring_sql
from mailtiming.settings import DEFAULT_SETTINGS
from mailtiming.plans import reporting_sql
from tests.oracle import assert_same


def test_profiles_cover_the_audience_once(spark, sf01):
    profiles = scoring.send_time_refresh(spark, sf01)
    members = scoring.audience(spark, sf01)
    assert profiles.count() == profiles.select("user_id").distinct().count() == members.count()
    cells = scoring.slot_counts(spark, sf01)
    counted = {r["user_id"] for r in cells.select("user_id").distinct().collect()}
    for r in profiles.select("user_id", "has_default").collect():
        assert r["has_default"] == (r["user_id"] not in counted)


def test_cells_sum_to_qualified_events(spark, sf01):
    cells = scoring.slot_counts(spark, sf01)
    assert cells.where("opens < 1").count() == 0
    total = cells.agg(F.sum("opens")).collect()[0][0]
    assert total == scoring.qualified_activity(spark, sf01).count()
    assert cells.groupBy("user_id").count().where("count > 168").count() == 0


def test_excluding_kinds_never_raises_a_cell(spark, sf01):
    full = {tuple(r[:4]): r[4] for r in scoring.slot_counts(spark, sf01).collect()}
    for r in scoring.slot_counts_excluding_kinds(spark, sf01).collect():
        assert r["opens"] <= full[tuple(r[:4])]


def test_funnel_laws_and_agreement_with_the_refresh(spark, sf01):
    funnel = quality.audience_funnel(spark, sf01).collect()
    assert all(r["scored"] <= r["engaged"] <= r["audience"] for r in funnel)
    row = next(r for r in funnel if r["country_id"] == 31)
    profiles = scoring.send_time_refresh(spark, sf01)
    assert row["audience"] == profiles.count()
    assert row["defaulted"] == profiles.where("has_default").count()


def test_rollup_counts_every_event_once(spark, sf01):
    rollup = quality.hourly_activity_rollup(spark, sf01)
    sums = rollup.agg(*[F.sum(c) for c in ("sends", "opens", "clicks", "unknown")]).collect()[0]
    events = spark.read.parquet(f"{sf01}/mail_events.parquet").select("event_id").distinct().count()
    assert sum(sums) == events


def test_empty_audience_gives_no_profiles(spark, sf001):
    s = replace(DEFAULT_SETTINGS, country_id=-1)
    assert scoring.send_time_refresh(spark, sf001, s).count() == 0
    assert reporting.top_slot(spark, sf001, s).count() == 0
    assert [tuple(r) for r in scoring.default_slot(spark, sf001, s).collect()] == [(None, None)]


def test_send_plans_give_one_row_per_user_and_trigger_set(spark, sf001):
    plan = planning.weekly_send_plan(spark, sf001)
    assert plan.groupBy("campaign_id", "user_id", "start_ts").count().where("count > 1").count() == 0


@pytest.mark.parametrize("job,sql", [
    (scoring.send_time_refresh, scoring_sql.SEND_TIME_PROFILES_SQL),
    (reporting.campaign_hourly_opens, reporting_sql.CAMPAIGN_HOURLY_OPENS_SQL),
    (reporting.open_heatmap_mean_run, reporting_sql.OPEN_HEATMAP_MEAN_RUN_SQL),
])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, sf001, replace(DEFAULT_SETTINGS, report_limit=999)), sf001,
                    sql.replace("LIMIT 1000", "LIMIT 999"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lazy_refresh_equals_the_stored_one(spark, sf001):
    from mailtiming.plans.refresh import send_time_profiles

    assert sorted(send_time_profiles(spark, sf001).collect()) == sorted(
        scoring.send_time_refresh(spark, sf001).collect())
