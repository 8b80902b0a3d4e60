"""Slots and arg-max packing.

A *slot* is a (weekday, hour) pair, numbered ``(weekday - 1) * 24 + hour``
from 0 to 167. Choosing "the largest count, ties to the lowest slot" is done
with one ``max`` over a packed long ``count * 2^bits + (2^bits - 1 - index)``:
a larger count always wins and, among equal counts, the lower index packs
higher. A plain long ``max`` keeps the aggregate in Spark's hash aggregation
with code generation, where ``max_by`` over a struct falls back to sorting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BITS = 8   # 168 slots fit in 8 bits
HOUR_BITS = 5   # 24 hours fit in 5 bits
WEEKDAY_BITS = 3  # weekdays 1..7 fit in 3 bits


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def slot_index(weekday: Column | str, hour: Column | str) -> Column:
    return (_c(weekday) - 1) * 24 + _c(hour)


def weekday_of_slot(index: Column) -> Column:
    return (F.floor(index / 24) + 1).cast("int")


def hour_of_slot(index: Column) -> Column:
    return F.pmod(index, F.lit(24)).cast("int")


def pack_high_first(count: Column | str, index: Column | str, bits: int) -> Column:
    """Key whose ``max`` picks the largest count, ties to the lowest index."""
    top = (1 << bits) - 1
    return _c(count).cast("long") * (1 << bits) + (top - _c(index))


def unpack_high_first(packed: Column, bits: int) -> Column:
    """Index packed by :func:`pack_high_first`."""
    top = (1 << bits) - 1
    return (top - F.pmod(packed, F.lit(1 << bits))).cast("int")


def pack_low_first(count: Column | str, index: Column | str, bits: int) -> Column:
    """Key whose ``min`` picks the smallest count, ties to the lowest index."""
    return _c(count).cast("long") * (1 << bits) + _c(index)


def unpack_low(packed: Column, bits: int) -> Column:
    """Index packed by :func:`pack_low_first`."""
    return F.pmod(packed, F.lit(1 << bits)).cast("int")


def count_of(packed: Column, bits: int) -> Column:
    return F.floor(packed / (1 << bits)).cast("long")
