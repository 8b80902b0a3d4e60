"""Properties of the choices, checked against brute force on generated cells."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings, strategies as st

from mailtiming.operators import preferences

cell = st.tuples(st.integers(1, 4), st.integers(1, 7), st.integers(0, 23), st.integers(1, 4))
SCHEMA = "user_id long, list_id long, weekday int, hour int, opens long"


def _brute(cells, pick):
    by_user = defaultdict(dict)
    for u, w, h, n in cells:
        by_user[u][(w, h)] = n
    out = {}
    for u, c in by_user.items():
        sign = -1 if pick == "strongest" else 1
        wpeak = defaultdict(int)
        hpeak = defaultdict(int)
        for (w, h), n in c.items():
            wpeak[w] = max(wpeak[w], n)
            hpeak[h] = max(hpeak[h], n)
        pw = min(wpeak, key=lambda w: (sign * wpeak[w], w))
        day = {h: n for (w, h), n in c.items() if w == pw}
        ph = min(day, key=lambda h: (sign * day[h], h))
        bh = min(hpeak, key=lambda h: (sign * hpeak[h], h))
        out[u] = (pw, ph, bh)
    return out


def _unique(cells):
    seen = {}
    for u, w, h, n in cells:
        seen[(u, w, h)] = n
    return [(u, w, h, n) for (u, w, h), n in seen.items()]


@settings(max_examples=15, deadline=None)
@given(st.lists(cell, min_size=1, max_size=40))
def test_preferences_match_brute_force(spark, cells):
    cells = _unique(cells)
    df = spark.createDataFrame([(u, 1, w, h, n) for u, w, h, n in cells], SCHEMA)
    for pick in ("strongest", "weakest"):
        got = {r["user_id"]: (r["preferred_weekday"], r["preferred_hour"], r["best_hour"])
               for r in preferences.preferences(df, pick).collect()}
        assert got == _brute(cells, pick)


@settings(max_examples=10, deadline=None)
@given(st.lists(cell, min_size=1, max_size=40))
def test_defaults_and_partitioning(spark, cells):
    cells = _unique(cells)
    df = spark.createDataFrame([(u, 1, w, h, n) for u, w, h, n in cells], SCHEMA)
    per_slot = defaultdict(int)
    per_hour = defaultdict(int)
    for _, w, h, _ in cells:
        per_slot[(w, h)] += 1
        per_hour[h] += 1
    slot = min(per_slot, key=lambda s: (-per_slot[s], s))
    hour = min(per_hour, key=lambda h: (-per_hour[h], h))
    got = preferences.defaults(df).collect()[0]
    assert (got["weekday"], got["hour"], got["best_hour"]) == (*slot, hour)
    spread = df.repartition(7, "hour")
    assert sorted(preferences.preferences(spread).collect()) == sorted(preferences.preferences(df).collect())


night_cell = st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 2), st.integers(1, 5))
