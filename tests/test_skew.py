"""Results stay whole and exact when one user and one campaign hold a third of all rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from mailtiming.operators import activity, quality
from mailtiming.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up events: user 1 and campaign 7 each hold a third of the rows; 2 % are replays.
    rnd = random.Random(11)
    start = datetime(2026, 11, 1)
    rows = []
    for i in range(6000):
        user = 1 if i % 3 == 0 else rnd.randint(2, 400)
        camp = 7 if i % 3 == 1 else rnd.randint(8, 60)
        probe = rnd.choice([0, -1, -1, -2, 1, None])
        ts = start + timedelta(seconds=rnd.randint(0, 29 * 86400))
        row = (i, user, 1, camp, probe, ts, ts + timedelta(minutes=5), None)
        rows.append(row)
        if rnd.random() < 0.02:
            rows.append(row)
    return rows, spark.createDataFrame(rows, INPUT_SCHEMAS["mail_events"])


@pytest.mark.parametrize("limit", [0, 10_000])
def test_cells_with_a_hot_user(spark, skewed, limit):
    rows, events = skewed
    users = spark.createDataFrame([(u,) for u in range(1, 300)], "user_id long")
    got = activity.aggregate_for_users(
        activity.scoring_events(events, 1, "2026-12-01 00:00:00"), users, activity.slot_counts, limit)
    want = defaultdict(set)
    for e, u, lst, c, p, ts, _, _ in rows:
        if u < 300 and p is not None and p != 0:
            want[(u, ts.isoweekday() % 7 + 1, ts.hour)].add(e)
    assert {(r["user_id"], r["weekday"], r["hour"]): r["opens"] for r in got.collect()} == {
        k: len(v) for k, v in want.items()}


def test_open_rates_with_a_hot_campaign(spark, skewed):
    rows, events = skewed
    camps = spark.createDataFrame([(c, 1, "c", "promo", datetime(2026, 1, 1), datetime(2026, 10, 1))
                                   for c in range(7, 61)], INPUT_SCHEMAS["campaigns"])
    got = {r["campaign_id"]: r for r in quality.campaign_open_rates(events, camps).collect()}
    stats = defaultdict(lambda: [set(), set(), set(), set()])
    for e, u, lst, c, p, *_ in rows:
        if p is None:
            continue
        s = stats[c]
        if p == 0:
            s[0].add(u)
        elif p < 0:
            s[1].add(u)
            s[2].add(e)
        else:
            s[3].add(u)
    for c, (rec, op, opens, cl) in stats.items():
        r = got[c]
        assert (r["recipients"], r["openers"], r["opens"], r["clickers"]) == (len(rec), len(op), len(opens), len(cl))
