"""Operators on the hand-built tenant, against results worked out by hand."""

from __future__ import annotations

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailtiming.operators import activity, audience, preferences, reports, triggers
from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def t(spark):
    return fx.build(spark)


@pytest.fixture(scope="module")
def members(t):
    return audience.audience(t["subscribers"], t["subscriber_locales"], t["optin_prefs"], 22)


@pytest.fixture(scope="module")
def cells(t, members):
    return activity.cells_for_members(t["mail_events"], members, t["view_totals"], 1, fx.AS_OF)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_audience_rules(members):
    # 4 has only preference 3, 5 no opt-in, 6 a NULL preference, 7 another country.
    assert _rows(members, "user_id", "locale_id") == [(1, 1), (2, 1), (3, 1), (8, 1), (9, 1)]


def test_cells(cells):
    assert _rows(cells, "user_id", "weekday", "hour", "opens") == [
        (1, 2, 10, 3), (1, 3, 14, 2), (1, 3, 15, 2), (1, 6, 14, 2), (1, 7, 8, 1),
        (2, 1, 23, 1), (2, 6, 15, 1), (8, 6, 15, 1)]


def test_engagement_summary(t):
    got = activity.engagement_summary(t["mail_events"], fx.AS_OF)
    assert _rows(got, "user_id", "mails_viewed") == [(1, 3), (2, 1), (3, 1), (4, 1), (7, 1), (8, 2)]


@pytest.mark.parametrize("pick,expected", [
    ("strongest", {1: (2, 10, 10, False), 2: (1, 23, 15, False), 3: (6, 15, 15, True),
                   8: (6, 15, 15, False), 9: (6, 15, 15, True)}),
    ("weakest", {1: (7, 8, 8, False), 2: (1, 23, 15, False), 3: (6, 15, 15, True),
                 8: (6, 15, 15, False), 9: (6, 15, 15, True)}),
])
def test_profiles(members, cells, pick, expected):
    got = preferences.build_profiles(members, cells, 1, fx.AS_OF, pick)
    rows = {r["user_id"]: (r["preferred_weekday"], r["preferred_hour"], r["best_hour"], r["has_default"])
            for r in got.collect()}
    assert rows == expected
    assert {r["locale_id"] for r in got.collect()} == {1}


def test_weakest_ranks_peaks_not_cells(spark):
    cells = spark.createDataFrame([(1, 1, 2, 9, 5), (1, 1, 2, 10, 1), (1, 1, 3, 10, 3), (1, 1, 3, 11, 2)],
                                  "user_id long, list_id long, weekday int, hour int, opens long")
    got = preferences.preferences(cells, "weakest").collect()[0]
    assert (got["preferred_weekday"], got["preferred_hour"], got["best_hour"]) == (3, 11, 11)


def test_defaults(cells, spark):
    assert _rows(preferences.default_slot(cells), "weekday", "hour") == [(6, 15)]
    assert _rows(preferences.default_hour(cells), "hour") == [(15,)]
    empty = cells.limit(0)
    assert _rows(preferences.default_slot(empty), "weekday", "hour") == [(None, None)]
    assert _rows(preferences.default_hour(empty), "hour") == [(None,)]


def test_no_cells_leaves_defaults_null_and_flags_everyone(members, cells):
    got = preferences.build_profiles(members, cells.limit(0), 1, fx.AS_OF).collect()
    assert len(got) == 5
    assert all(r["has_default"] and r["preferred_weekday"] is None for r in got)


def test_stepwise_merges_equal_one_plan(members, cells):
    empty = audience.new_profiles(members.limit(0), 1, fx.AS_OF)
    enrolled = audience.enroll_audience(empty, members, 1, fx.AS_OF)
    again = audience.enroll_audience(enrolled, members, 1, fx.AS_OF)
    assert sorted(enrolled.collect()) == sorted(again.collect())
    applied = preferences.apply_preferences(enrolled, preferences.preferences(cells), fx.AS_OF)
    filled = preferences.fill_defaults(applied, cells, fx.AS_OF)
    assert sorted(filled.collect()) == sorted(preferences.build_profiles(members, cells, 1, fx.AS_OF).collect())


def test_campaign_hourly_opens(t):
    opens = reports.open_events(t["mail_events"], t["campaigns"], fx.AS_OF, 5)
    got = reports.campaign_hourly_opens(opens)
    assert [(r["campaign_id"], r["day"], r["hour"], r["opens"]) for r in got.collect()] == [
        (11, 26, 14, 2), (10, 26, 15, 3), (14, 26, 15, 2), (10, 29, 10, 3), (10, 30, 14, 2),
        (11, 30, 15, 2)]
    sent = reports.campaign_sent_counts(got, t["mail_events"])
    assert {(r["campaign_id"], r["sent"]) for r in sent.collect()} == {(10, 1), (11, 0), (14, 0)}


def test_heatmaps(t):
    opens = reports.open_events(t["mail_events"], t["campaigns"], fx.AS_OF, 20)
    users = reports.locale_country_users(t["subscriber_locales"], 22)
    got = reports.open_heatmap(opens, users)
    assert _rows(got, "weekday", "hour", "opens") == [
        (2, 10, 3), (2, 11, 1), (3, 14, 2), (3, 15, 2), (6, 14, 2), (6, 15, 4)]
    mean = reports.open_heatmap(opens, users, with_mean_run=True).where("weekday = 6 AND hour = 15").collect()[0]
    assert mean["mean_run_ts"] == dt(2023, 11, 22, 8) and mean["mean_run_weekday"] == 4
    drill = reports.open_heatmap(opens, users, weekday=3)
    assert _rows(drill, "weekday", "hour", "opens") == [(3, 14, 2), (3, 15, 2)]


def test_segment_slot_count_overwrites_every_row(t):
    got = reports.segment_slot_count(t["segment_targets"], t["mail_events"], t["customer_accounts"],
                                     22, fx.AS_OF, 6, 15, 20)
    counts = {r["user_id"]: r["segment1_count"] for r in got.collect()}
    assert counts == {1: 0, 2: 1, 3: 2, 4: 1, 5: 0, 6: 0, 7: 0, 8: 1, 9: 0}


def test_cell_reports(cells):
    assert _rows(reports.repeat_slots(cells), "weekday", "hour") == [(2, 10), (3, 14), (3, 15), (6, 14)]
    assert _rows(reports.top_slot(cells), "weekday", "hour", "cells") == [(6, 15, 2)]
    assert [(r["weekday"], r["cells"], r["mean_hour"]) for r in reports.weekday_popularity(cells).collect()] == [
        (6, 3, 14), (3, 2, 14), (1, 1, 23), (2, 1, 10), (7, 1, 8)]
    assert reports.top_slot(cells.limit(0)).count() == 0
    assert _rows(reports.user_slot_profile(cells, [2]), "user_id", "weekday", "hour", "opens") == [
        (2, 1, 23, 1), (2, 6, 15, 1)]


def test_recipients(spark, members, cells):
    profiles = preferences.build_profiles(members, cells, 1, fx.AS_OF)
    req = spark.createDataFrame([(1, 500, dt(2024, 2, 4).date(), "week", 9, 21, dt(2024, 1, 1))],
                                "request_id long, campaign_id long, start_date date, mode string, "
                                "start_hour int, end_hour int, requested_ts timestamp_ntz")
    weekly = triggers.weekly_recipients(profiles, triggers.weekly_triggers(req))
    assert _rows(weekly, "user_id", "start_ts") == [
        (1, dt(2024, 2, 5, 10)), (3, dt(2024, 2, 9, 15)), (8, dt(2024, 2, 9, 15)), (9, dt(2024, 2, 9, 15))]
    day = req.withColumn("start_date", F.lit("2024-02-05").cast("date")).withColumn("mode", F.lit("day"))
    daily = triggers.daily_recipients(profiles, triggers.daily_triggers(day))
    assert _rows(daily, "user_id", "start_ts") == [
        (1, dt(2024, 2, 5, 10)), (2, dt(2024, 2, 5, 15)), (3, dt(2024, 2, 5, 15)),
        (8, dt(2024, 2, 5, 15)), (9, dt(2024, 2, 5, 15))]


def test_salted_matching_equals_broadcast(spark, members, cells):
    profiles = preferences.build_profiles(members, cells, 1, fx.AS_OF)
    req = spark.createDataFrame([(1, 500, dt(2024, 2, 4).date(), "week", 9, 21, dt(2024, 1, 1))],
                                "request_id long, campaign_id long, start_date date, mode string, "
                                "start_hour int, end_hour int, requested_ts timestamp_ntz")
    trig = triggers.weekly_triggers(req)
    on = [("preferred_weekday", "weekday"), ("preferred_hour", "hour")]
    carry = ["request_id", "campaign_id", "user_id", "start_ts"]
    salted = triggers.match_profiles(profiles, trig, on, carry, max_broadcast_rows=10, salt_buckets=4)
    plain = triggers.match_profiles(profiles, trig, on, carry)
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_upsert_reaches_all_branches(spark):
    schema = "user_id long, list_id long, weekday int, hour int, opens long"
    target = activity.stamp_cells(spark.createDataFrame([(1, 1, 2, 10, 3), (1, 1, 3, 9, 1)], schema),
                                  "2024-01-21 00:00:00")
    fresh = spark.createDataFrame([(1, 1, 2, 10, 5), (2, 1, 1, 1, 1)], schema)
    got = {(r["user_id"], r["weekday"], r["hour"]): (r["opens"], r["created_ts"], r["modified_ts"])
           for r in activity.upsert_slot_counts(target, fresh, fx.AS_OF).collect()}
    assert got == {
        (1, 2, 10): (5, dt(2024, 1, 21), dt(2024, 1, 31)),
        (1, 3, 9): (1, dt(2024, 1, 21), None),
        (2, 1, 1): (1, dt(2024, 1, 31), None),
    }


@pytest.mark.parametrize("limit", [0, 1000])
def test_user_restriction_is_the_same_either_way(t, members, cells, limit):
    scorers = activity.engaged_members(members, t["view_totals"])
    events = activity.scoring_events(t["mail_events"], 1, fx.AS_OF)
    got = activity.aggregate_for_users(events, scorers, activity.slot_counts, max_broadcast_rows=limit)
    assert sorted(got.select(*cells.columns).collect()) == sorted(cells.collect())
    opens = reports.open_events(t["mail_events"], t["campaigns"], fx.AS_OF, 20)
    users = reports.locale_country_users(t["subscriber_locales"], 22)
    heat = reports.open_heatmap(opens, users, with_mean_run=True, max_broadcast_rows=limit)
    assert sorted(heat.collect()) == sorted(reports.open_heatmap(opens, users, with_mean_run=True).collect())
    assert heat.count() == 6
