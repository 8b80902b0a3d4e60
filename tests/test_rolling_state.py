"""Tables that grow from run to run give what a single run gives."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from mailtiming.operators import people
from mailtiming.plans import engagement, quality
from mailtiming.settings import DEFAULT_SETTINGS


def test_reach_from_summaries_is_close_to_exact(spark, sf01, tmp_path):
    rows = engagement.reach_trend(spark, sf01, DEFAULT_SETTINGS).collect()
    opened = defaultdict(set)
    for r in (spark.read.parquet(f"{sf01}/mail_events.parquet").where("probe_id < 0")
              .selectExpr("date(event_ts) AS day", "list_id", "user_id").distinct().collect()):
        opened[r.day, r.list_id].add(r.user_id)
    lists = {key[1] for key in opened}
    expected = {}
    for report in (date(2026, 11, 1) + timedelta(days=i) for i in range(30)):
        for of in lists:
            reach = [len(set().union(*[opened.get((report - timedelta(days=d), of), set()) for d in range(days)])) for days in (7, 30, 90)]
            if reach[2]:
                expected[report, of] = reach
    assert {(r.report_date, r.list_id) for r in rows} == set(expected)
    for r in rows:
        assert all(abs(got - want) <= 0.05 * want for got, want in zip(r[2:], expected[r.report_date, r.list_id]))


def test_merged_tables_hold_each_person_once(spark, sf01, tmp_path):
    s = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    replaced = {r.user_id: r.kept_user_id for r in quality.merge_duplicate_subscribers(spark, sf01, s).collect()}
    merged = str(tmp_path / "merge_duplicate_subscribers")
    for name in quality.USER_TABLES:
        before = [r.user_id for r in spark.read.parquet(f"{sf01}/{name}.parquet").select("user_id").collect()]
        after = sorted(r.user_id for r in spark.read.parquet(f"{merged}/{name}.parquet").select("user_id").collect())
        kept = [replaced.get(u, u) for u in before]
        assert after == sorted(set(kept) if name in quality.ONE_ROW_EACH else kept)
    again = quality.merge_duplicate_subscribers(spark, merged, replace(s, location=str(tmp_path / "again")))
    assert replaced and again.count() == 0


def test_a_person_keeps_the_row_of_their_lowest_user(spark):
    people_rows = [(1, " A@x "), (2, "a@X"), (3, "a@x"), (4, "é@x"), (5, "e@x"), (6, None), (7, None), (8, "  "), (9, " ")]
    replaced = people.replaced_users(spark.createDataFrame(people_rows, "user_id long, email string"))
    assert sorted(map(tuple, replaced.collect())) == [(2, 1), (3, 1)]
    table = spark.createDataFrame([(3, "c"), (2, "b"), (6, "f"), (99, "z")], "user_id long, note string")
    assert sorted(map(tuple, people.with_kept_users(table, replaced, True).collect())) == [(1, "b"), (6, "f"), (99, "z")]
    assert sorted(map(tuple, people.with_kept_users(table, replaced, False).collect())) == [(1, "b"), (1, "c"), (6, "f"), (99, "z")]
