"""The gain of good timing, against plain counts and against users drawn with replacement."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from mailtiming.plans import quality, quality_sql


def _lifts(rows: list[tuple], weight: Counter) -> dict[int, tuple]:
    sent, opened, of_hour, hits = Counter(), Counter(), defaultdict(Counter), Counter()
    for user, campaign, hours, was_opened in rows:
        sent[campaign] += weight[user]
        opened[campaign] += weight[user] * was_opened
        of_hour[hours][campaign] += weight[user]
        hits[hours] += weight[user] * was_opened
    expected = {h: sum(n * opened[c] / sent[c] for c, n in held.items() if n) for h, held in of_hour.items()}
    return {h: (sum(of_hour[h].values()), hits[h], e, hits[h] / e if e else None) for h, e in expected.items()}


def test_mailings_equal_plain_counts(spark, sf01):
    from tests.oracle import rows_of_sql

    _, expected = rows_of_sql(sf01, quality_sql.TIMED_MAILINGS_SQL)
    found = [(r.hours_off, r.mailings, r.opened) for r in quality.timing_effect(spark, sf01).collect()]
    assert sorted(found) == sorted(expected) and found
