"""Time-of-day and grid expressions for zone-naive (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's calendar date, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of the same date."""
    return F.timestamp_diff("MICROSECOND", day_start(ts), ts)


def is_on_grid(ts: Column, step_minutes: int) -> Column:
    """True when the timestamp sits exactly on a midnight-anchored grid point."""
    return (micros_of_day(ts) % F.lit(step_minutes * MICROS_PER_MINUTE)) == 0


def slot_of_day(ts: Column, step_minutes: int) -> Column:
    """Index of the grid slot holding ``ts`` (rounded down), 0 = the slot starting at midnight."""
    return F.floor(micros_of_day(ts) / F.lit(step_minutes * MICROS_PER_MINUTE)).cast("int")


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01 of a date column."""
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def global_slot(ts: Column, step_minutes: int) -> Column:
    """Slot index counted from 1970-01-01 00:00 on the grid, rounding ``ts`` down."""
    per_day = 1440 // step_minutes
    return epoch_day(F.to_date(ts)).cast("long") * per_day + slot_of_day(ts, step_minutes)


def slot_timestamp(date: Column, slot: Column, step_minutes: int) -> Column:
    """Timestamp of grid slot ``slot`` on ``date``."""
    return F.timestamp_add("MINUTE", slot * F.lit(step_minutes), date.cast("timestamp_ntz"))
