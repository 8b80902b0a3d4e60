"""Column expressions shared by the operators: time windows, slots, packing."""

from mailtiming.functions.time import (
    ts_lit, date_lit, in_window, in_lookback, weekday_of, hour_of,
    epoch_micros, micros_to_ts, mean_timestamp, seconds_between,
)
from mailtiming.functions.slots import (
    slot_index, weekday_of_slot, hour_of_slot, pack_high_first, unpack_low,
    SLOT_BITS, HOUR_BITS,
)

__all__ = [
    "ts_lit", "date_lit", "in_window", "in_lookback", "weekday_of", "hour_of",
    "epoch_micros", "micros_to_ts", "mean_timestamp", "seconds_between",
    "slot_index", "weekday_of_slot", "hour_of_slot", "pack_high_first", "unpack_low",
    "SLOT_BITS", "HOUR_BITS",
]
