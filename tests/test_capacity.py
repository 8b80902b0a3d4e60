"""Plans under a limit per hour equal going through all pairs of user and time in their common order."""

from __future__ import annotations

from dataclasses import replace

import pytest

from mailtiming.plans import planning, scoring
from mailtiming.settings import DEFAULT_SETTINGS


@pytest.mark.parametrize("busy", [False, True])
def test_plan_equals_going_through_all_pairs(spark, sf001, tmp_path, monkeypatch, busy):
    s = replace(DEFAULT_SETTINGS, location=str(tmp_path))
    if busy:  # everyone has opened mail in the same few hours, so most are turned away
        counted = planning.stored_refresh

        def crowded(*args):
            profiles, cells = counted(*args)
            users = profiles.selectExpr("user_id", "list_id", "explode(sequence(9, 9 + int(user_id % 3))) AS hour")
            made = users.selectExpr("user_id", "list_id", "int(1 + user_id % 7) AS weekday", "int(hour) AS hour", "1 + user_id % 4 AS opens")
            return profiles, made.unionByName(users.selectExpr("user_id", "list_id", "2 AS weekday", "20 AS hour", "2L AS opens").distinct())

        monkeypatch.setattr(planning, "stored_refresh", crowded)
    profiles, cells = planning.stored_refresh(spark, sf001, s)
    found = {(r.request_id, r.user_id): (r.start_ts, r.opens) for r in planning.hour_limited_send_plan(spark, sf001, s).collect()}
    users = [r.user_id for r in profiles.collect()]
    opens = {(r.user_id, r.weekday, r.hour): r.opens for r in cells.collect()}
    popular: dict = {}
    for _, weekday, hour in opens:
        popular[weekday, hour] = popular.get((weekday, hour), 0) + 1
    requests = {r.request_id for r in planning.validate_trigger_requests(spark, sf001, s).where("valid").collect()}
    alike: dict = {}
    for r in sorted(planning.weekly_triggers(spark, sf001, s).collect(), key=lambda r: r.request_id):
        if r.request_id in requests:
            alike.setdefault(r.request_id, []).append(r)
    distinct: dict = {}
    for request, times in alike.items():
        distinct.setdefault((times[0].campaign_id, min(t.start_ts for t in times), max(t.start_ts for t in times)), (request, times))
    expected = {}
    for request, times in distinct.values():
        room = {t.start_ts: -(-2 * len(users) // len(times)) for t in times}
        ranked = sorted((-opens.get((u, t.weekday, t.hour), 0), -popular.get((t.weekday, t.hour), 0), t.start_ts, u)
                        for u in users for t in times)
        for count, _, start, user in ranked:
            if (request, user) not in expected and room[start]:
                expected[request, user] = (start, -count)
                room[start] -= 1
    assert found == expected and len(found) == len(users) * len(distinct)
