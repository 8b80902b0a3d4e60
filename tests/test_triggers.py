"""Trigger expansion on calendar edge cases, request checks and random slots."""

from __future__ import annotations

from datetime import date, datetime as dt
from hashlib import md5

import pytest

from mailtiming.operators import triggers

SCHEMA = ("request_id long, campaign_id long, start_date date, mode string, start_hour int, "
          "end_hour int, requested_ts timestamp_ntz")


def _req(spark, rows):
    return spark.createDataFrame([(i + 1, c, d, m, a, b, dt(2024, 1, 1)) for i, (c, d, m, a, b) in
                                  enumerate(rows)], SCHEMA)


def test_weekly_sample(spark):
    rows = triggers.weekly_triggers(_req(spark, [(0, date(2016, 3, 8), "week", 9, 21)])).orderBy("start_ts").collect()
    assert len(rows) == 91
    assert rows[0]["start_ts"] == dt(2016, 3, 8, 9) and rows[-1]["start_ts"] == dt(2016, 3, 14, 21)
    assert [rows[i * 13]["weekday"] for i in range(7)] == [3, 4, 5, 6, 7, 1, 2]
    assert rows[0]["payload"] == ('<NONAME><PARAMS><PARAM NAME="PREFERRED_WEEKDAY"><![CDATA[3]]></PARAM>'
                                  '<PARAM NAME="PREFERRED_HOUR"><![CDATA[9]]></PARAM></PARAMS></NONAME>')
    assert {(r["enabled"], r["req_confirm"], r["state"]) for r in rows} == {(1, 0, 0)}


def test_daily_sample(spark):
    rows = triggers.daily_triggers(_req(spark, [(6100, date(2016, 3, 9), " DAY ", 9, 21)])).orderBy("start_ts").collect()
    assert [r["start_ts"] for r in rows] == [dt(2016, 3, 9, h) for h in range(9, 22)]
    assert rows[0]["payload"] == '<NONAME><PARAMS><PARAM NAME="PERFECT_HOUR"><![CDATA[9]]></PARAM></PARAMS></NONAME>'


@pytest.mark.parametrize("start,last,feb29", [(date(2024, 2, 26), dt(2024, 3, 3, 21), 13),
                                              (date(2023, 12, 28), dt(2024, 1, 3, 21), 0)])
def test_leap_day_and_year_end(spark, start, last, feb29):
    rows = triggers.weekly_triggers(_req(spark, [(1, start, "Week", 9, 21)])).collect()
    assert len(rows) == 91 and max(r["start_ts"] for r in rows) == last
    assert sum(1 for r in rows if (r["start_ts"].month, r["start_ts"].day) == (2, 29)) == feb29


def test_reversed_hours_and_missing_dates_give_no_rows(spark):
    req = _req(spark, [(1, date(2024, 3, 1), "week", 21, 9), (2, None, "week", 9, 21)])
    assert triggers.weekly_triggers(req).count() == 0


def test_validation_order(spark):
    camps = spark.createDataFrame([(5,), (6,)], "campaign_id long")
    req = _req(spark, [(0, date(2027, 1, 1), "week", 9, 21), (7, date(2027, 1, 1), "week", 9, 21),
                       (5, None, "week", 9, 21), (5, date(2026, 12, 1), "week", 9, 21),
                       (5, date(2027, 1, 1), None, 9, 21), (5, date(2027, 1, 1), "hour", 9, 21),
                       (6, date(2027, 1, 1), "day", 21, 9), (6, date(2027, 1, 1), "day", 9, 24),
                       (6, date(2027, 1, 1), " Week ", 9, 21)])
    got = [r["reason"] for r in triggers.validate_requests(req, camps, "2026-12-01 00:00:00")
           .orderBy("request_id").collect()]
    assert got == ["campaign", "campaign", "start_date", "past", "mode", "mode", "hours", "hours", None]


def test_random_slots_are_reproducible_and_even(spark):
    users = spark.range(1, 20001).withColumnRenamed("id", "user_id")
    req = _req(spark, [(77, date(2027, 1, 4), "week", 9, 21)])
    a = triggers.random_send_slots(users, req, 7)
    b = triggers.random_send_slots(users, req, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = [r["count"] for r in a.groupBy("start_ts").count().collect()]
    assert len(counts) == 91
    assert max(counts) < 1.3 * 20000 / 91 and min(counts) > 0.7 * 20000 / 91
    hours = {r["start_ts"].hour for r in a.select("start_ts").distinct().collect()}
    assert hours == set(range(9, 22))


def test_random_slots_do_not_depend_on_the_spread(spark):
    users = spark.range(1, 50).withColumnRenamed("id", "user_id")
    req = _req(spark, [(c, date(2027, 1, 4), "week", 9, 21) for c in range(1, 8)])
    whole = triggers.random_send_slots(users, req, 3)
    alone = triggers.random_send_slots(users, req, 3, buckets=1)
    assert whole.count() == 49 * 7
    assert sorted(whole.collect()) == sorted(alone.collect())


def test_position_labels_count_days_from_the_start(spark):
    rows = triggers.weekly_triggers(_req(spark, [(0, date(2016, 3, 8), "week", 9, 21)]),
                                    weekday_label="position").orderBy("start_ts").collect()
    assert [rows[i * 13]["weekday"] for i in range(7)] == [1, 2, 3, 4, 5, 6, 7]
    assert "<![CDATA[1]]>" in rows[0]["payload"]
    with pytest.raises(ValueError):
        triggers.weekly_triggers(_req(spark, []), weekday_label="other")


def test_campaign_filter_is_combined_with_the_match(spark):
    profiles = spark.createDataFrame([(1, 2, 10, 10, 31), (2, 2, 10, 10, 47)],
                                     "user_id long, preferred_weekday int, preferred_hour int, "
                                     "best_hour int, locale_id int")
    trig = triggers.weekly_triggers(_req(spark, [(9, date(2024, 2, 4), "week", 9, 21)]))
    got = triggers.weekly_recipients(profiles, trig, where="locale_id = 31").collect()
    assert [r["user_id"] for r in got] == [1]
    daily = triggers.daily_triggers(_req(spark, [(9, date(2024, 2, 5), "day", 9, 21)]))
    assert [r["user_id"] for r in triggers.daily_recipients(profiles, daily, where="locale_id = 47").collect()] == [2]


def test_jobs_write_rejected_requests_with_reasons(spark, sf001, tmp_path):
    from dataclasses import replace

    from mailtiming.plans import planning
    from mailtiming.settings import DEFAULT_SETTINGS
    from mailtiming.sinks.storage import job_location

    s = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    checked = planning.validate_trigger_requests(spark, sf001, s)
    rejected = spark.read.parquet(job_location(spark, "validate_trigger_requests", sf001, s) + "/rejected")
    assert rejected.count() == checked.where("NOT valid").count() > 0
    assert rejected.where("reason IS NULL").count() == 0
    rows = planning.weekly_trigger_job(spark, sf001, s)
    job_rejects = spark.read.parquet(job_location(spark, "week_trigger_job", sf001, s) + "/rejected")
    valid_weekly = checked.where("valid").join(
        spark.read.parquet(f"{sf001}/trigger_requests.parquet").where("lower(trim(mode)) = 'week'"),
        "request_id").count()
    assert job_rejects.count() == checked.count() - valid_weekly
    table = spark.read.parquet(planning.trigger_location(spark, sf001, s) + "/triggers")
    assert table.count() == rows.count()


def test_overlapping_requests_send_each_mail_once_without_comparing_mails(spark):
    profiles = [(1, 2, 10, 10), (2, 2, 10, 12), (3, 3, 12, 12), (4, None, 10, 10), (5, None, None, None)]
    requests = [(c, date(2024, 2, d), 9, 12, days) for c in (7, 8) for d, days in ((4, 7), (5, 7), (5, 1), (6, 1), (5, 1))]
    sent = triggers.send_calendar(
        spark.createDataFrame(profiles, "user_id long, preferred_weekday int, preferred_hour int, best_hour int"),
        spark.createDataFrame(requests, "campaign_id long, start_date date, start_hour int, end_hour int, days int"),
        spark.createDataFrame([(7, "promo"), (8, None)], "campaign_id long, kind string"), seed=7)
    expected = set()
    for campaign, day, start, end, days in requests:
        times = [dt(day.year, day.month, day.day + d, h) for d in range(days) for h in range(start, end + 1)]
        for user, weekday, hour, best in profiles:
            if campaign == 8:
                digest = md5(f"{user}:8:7".encode()).hexdigest()
                expected.add((8, user, times[int(digest[:8], 16) % len(times)], False))
            else:
                expected |= {(7, user, t, True) for t in times if (
                    (t.isoweekday() % 7 + 1, t.hour) == (weekday, hour) if days == 7 else t.hour == best)}
    assert sorted(map(tuple, sent.collect())) == sorted(expected)
    plan = sent._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "user_id" in line]
