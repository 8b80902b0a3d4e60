"""Changes of reading hours: planted ones are found, steady readers raise few alarms."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from mailtiming.streaming import habits


def _reads(rng: np.random.Generator, hour: int, spread: float, first: int, count: int) -> list[datetime]:
    """Made-up reads on days in a row around an hour of the day."""
    return [datetime(2026, 7, 1) + timedelta(days=first + i, hours=hour + float(rng.normal(0, spread))) for i in range(count)]


def test_users_followed_together_equal_users_followed_one_by_one():
    rng = np.random.default_rng(5)
    state = lambda n: (np.zeros((n, 24)), np.zeros((n, habits.LATEST), np.int64), np.zeros(n, np.int64))
    reads = [np.unique(np.concatenate([np.arange(n) * 24 + rng.normal(9, 1, n), (n + np.arange(n)) * 24 + rng.normal(19, 1, n)])
                       .astype(np.int64)) for n in [0, 3, 30, 400, 30, 12, 60]]
    usual, latest, held = state(len(reads))
    found = habits.follow_users(usual, latest, held, np.concatenate(reads), np.array([len(r) for r in reads]))
    alone = []
    for user, hours in enumerate(reads):
        one = state(1)
        for hour in hours:
            alone += [(user, *x[1:]) for x in habits.follow_users(*one, np.array([hour]), np.array([1]))]
        assert np.allclose(usual[user], one[0][0]) and held[user] == one[2][0]
        assert (latest[user, :held[user]] == one[1][0, :held[user]]).all()
    assert sorted(found) == alone and {x[0] for x in alone} >= {2, 3, 4, 6}
