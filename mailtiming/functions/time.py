"""Time helpers.

All timestamps are wall-clock values without zone (``TIMESTAMP_NTZ``), so
results never depend on the session time zone. Literal bounds are built as
typed literals, which keeps range filters on bare columns and lets Catalyst
push them into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailtiming.settings import parse_ts

EPOCH = "1970-01-01 00:00:00"


def ts_lit(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text or a naive datetime."""
    return F.lit(parse_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: str | date | datetime) -> Column:
    """A ``DATE`` literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def in_window(ts: Column | str, start_exclusive, end_inclusive) -> Column:
    """``start < ts <= end`` with literal bounds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col > ts_lit(start_exclusive)) & (col <= ts_lit(end_inclusive))


def in_lookback(ts: Column | str, as_of, days: int) -> Column:
    """The trailing window ``(as_of - days, as_of]``."""
    end = parse_ts(as_of)
    return in_window(ts, end - timedelta(days=days), end)


def event_window(df, start_exclusive, end_inclusive, ts: str = "event_ts",
                 date_col: str = "event_date") -> Column:
    """``start < ts <= end``, plus a bound on ``date_col`` when ``df`` has it.

    A clean event table is partitioned by event date; the extra, implied
    bound on that column lets Spark skip whole partitions, not just row
    groups.
    """
    cond = in_window(ts, start_exclusive, end_inclusive)
    if date_col in df.columns:
        first, last = parse_ts(start_exclusive).date(), parse_ts(end_inclusive).date()
        cond = cond & (F.col(date_col) >= date_lit(first)) & (F.col(date_col) <= date_lit(last))
    return cond


def event_lookback(df, as_of, days: int, ts: str = "event_ts") -> Column:
    """:func:`event_window` over ``(as_of - days, as_of]``."""
    end = parse_ts(as_of)
    return event_window(df, end - timedelta(days=days), end, ts)


def weekday_of(ts: Column | str) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(ts)


def hour_of(ts: Column | str) -> Column:
    return F.hour(ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 as a long.

    Subtracting wall-clock times gives an interval; ``timestamp_diff`` would take both through the session's zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (col.cast("timestamp_ntz") - ts_lit(EPOCH)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def micros_to_ts(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros.cast("long"), ts_lit(EPOCH))


def mean_timestamp(ts: Column | str) -> Column:
    """Exact mean of timestamps as an aggregate.

    Sums microseconds as ``DECIMAL(38,0)`` (a long sum overflows on large
    groups) and divides by the count, dropping the remainder.
    """
    micros = epoch_micros(ts).cast("decimal(38,0)")
    total = F.sum(micros)
    count = F.count(micros)
    return micros_to_ts(F.call_function("div", total, count))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped toward zero."""
    return F.call_function("div", epoch_micros(end) - epoch_micros(start), F.lit(1_000_000))


def shift_days(value: str | datetime, days: int) -> datetime:
    return parse_ts(value) + timedelta(days=days)
