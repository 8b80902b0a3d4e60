"""A hand-built tenant: nine users and 21 events that separate every rule.

All rows are made up for the tests. Parameters: as of 2024-01-31 00:00:00,
list 1, country 22; the 90-day cutoff is 2023-11-02 00:00:00.
"""

from __future__ import annotations

from datetime import datetime as dt

from pyspark.sql import SparkSession

from mailtiming.schemas import INPUT_SCHEMAS

AS_OF = "2024-01-31 00:00:00"

LOCALES = [(1, 1, 22), (2, 1, 22), (3, 1, 22), (4, 1, 22), (5, 1, 22), (6, 1, 22), (7, 3, 156),
           (8, 1, 22), (8, 2, 22), (9, 1, 22)]
OPTINS = [(1, 1), (2, 3), (2, 1), (3, 2), (4, 3), (6, None), (7, 1), (8, 1), (9, 1)]
ENGAGEMENT = [(1, 5), (2, 3), (3, 2), (4, 9), (7, 9), (8, 4)]
CAMPAIGNS = [(10, dt(2023, 11, 1, 8)), (11, dt(2024, 1, 20, 8)), (12, None),
             (13, dt(1900, 1, 1)), (14, dt(2024, 1, 24, 8))]


def _events():
    rows = []

    def add(ids, user, lst, camp, probe, ts):
        for i in ids:
            rows.append((i, user, lst, camp, probe, ts, ts, None))

    add(range(1, 4), 1, 1, 10, -1, dt(2024, 1, 29, 10, 5))
    add(range(4, 6), 1, 1, 10, -1, dt(2024, 1, 30, 14, 10))
    add(range(6, 8), 1, 1, 11, -1, dt(2024, 1, 30, 15, 20))
    add(range(8, 10), 1, 1, 11, -1, dt(2024, 1, 26, 14, 0))
    add([10], 1, 1, 12, -1, dt(2024, 1, 27, 8, 0))
    add([11], 2, 1, 10, -1, dt(2024, 1, 26, 15, 0))
    add([12], 2, 1, 10, 7, dt(2024, 1, 28, 23, 30))
    add(range(13, 15), 3, 1, 10, -1, dt(2024, 1, 26, 15, 30))
    add([15], 4, 1, 13, -1, dt(2024, 1, 26, 15, 40))
    add([16], 7, 1, 14, -1, dt(2024, 1, 26, 15, 45))
    add([17], 8, 1, 14, -1, dt(2024, 1, 26, 15, 59, 59))
    add([18], 8, 1, 10, -1, dt(2023, 11, 2, 0, 0))
    add([19], 8, 1, 10, 0, dt(2024, 1, 26, 9, 0))
    add([20], 8, 1, 10, None, dt(2024, 1, 26, 9, 0))
    add([21], 8, 2, 11, -1, dt(2024, 1, 22, 11, 0))
    return rows


def build(spark: SparkSession) -> dict:
    now = dt(2024, 1, 1)
    s = INPUT_SCHEMAS
    return {
        "mail_events": spark.createDataFrame(_events(), s["mail_events"]),
        "subscribers": spark.createDataFrame(
            [(u, f"user{u}@example.test", 1, 1, now) for u in range(1, 10)], s["subscribers"]),
        "subscriber_locales": spark.createDataFrame(
            [(u, loc, c, now) for u, loc, c in LOCALES], s["subscriber_locales"]),
        "optin_prefs": spark.createDataFrame([(u, p, now) for u, p in OPTINS], s["optin_prefs"]),
        "view_totals": spark.createDataFrame([(u, m, 90, now) for u, m in ENGAGEMENT], s["view_totals"]),
        "customer_accounts": spark.createDataFrame(
            [(u, 156 if u == 7 else 22, f"A{u}", now) for u in range(1, 10)], s["customer_accounts"]),
        "segment_targets": spark.createDataFrame(
            [(u, -1, now) for u in range(1, 10)], s["segment_targets"]),
        "campaigns": spark.createDataFrame(
            [(c, 1, f"c{c}", "promo", now, r) for c, r in CAMPAIGNS], s["campaigns"]),
    }
