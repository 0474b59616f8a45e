"""Withdrawal holds, which determine the order in which a client's transactions take effect.

A withdrawal is delayed by the dispute window, so a dispute of the deposit that funded it can be
processed first. All checks on the withdrawal run at release time.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.operators.cleansing import is_kind

NO_HOLD = timedelta(0)
MINIMAL_HOLD = timedelta(milliseconds=1)
STANDARD_HOLD = timedelta(hours=24)
END_OF_INPUT = "end_of_input"

# A fixed duration, a column of per-row durations in microseconds, or a hold until the end of the input.
Hold = timedelta | Column | Literal["end_of_input"]

# Ledger sort keys for the live feed and for CSV files.
FEED_ORDER = ("turn", "seq")
FILE_ORDER = ("turn", "file_id", "row_no")


def hold_micros(hold: Hold) -> Column:
    """Convert a hold to a column of microseconds."""
    if isinstance(hold, Column):
        return hold
    if hold == END_OF_INPUT:
        return F.lit(utc.FOREVER_MICROS)
    if hold < NO_HOLD:
        raise ValueError(f"A hold cannot be negative: {hold}")
    return F.lit(utc.duration_to_micros(hold)).cast("bigint")


def hold_withdrawals(
    transactions: DataFrame, hold: Hold, clock: str = "ts"
) -> DataFrame:
    """Add `effective_at` and `turn`, measuring the hold from the timestamp column `clock`.

    `effective_at` is when the row takes effect, or null if it is held until the end of the input.
    `turn` is the sort key for that time. Each microsecond maps to two values and held rows get the
    lower one, so a withdrawal sorts before rows that arrive exactly at its release time.
    """
    delay_micros = F.when(is_kind("withdraw"), hold_micros(hold)).otherwise(0)
    effective_micros = F.unix_micros(clock) + delay_micros
    return transactions.withColumns(
        {
            "effective_at": F.when(
                delay_micros < utc.FOREVER_MICROS, F.timestamp_micros(effective_micros)
            ),
            "turn": effective_micros * 2 + (delay_micros == 0).cast("int"),
        }
    )


def is_effective_before(cutoff: Column) -> Column:
    """Return a predicate for rows effective before `cutoff`. Filtering on `turn` lets scans skip row groups."""
    return F.col("turn") < F.unix_micros(cutoff) * 2


def apply_partner_holds(
    transactions: DataFrame, partners: DataFrame, default: timedelta = MINIMAL_HOLD
) -> DataFrame:
    """Hold each withdrawal for its partner's dispute window, falling back to `default`."""
    window_micros = (
        F.least("dispute_window_ms", F.lit(utc.FOREVER_MICROS // 1000)) * 1000
    )
    partner_holds = partners.filter(F.col("dispute_window_ms") >= 0).select(
        "partner_id", window_micros.alias("agreed")
    )
    hold = F.coalesce("agreed", hold_micros(default))
    return hold_withdrawals(
        transactions.join(partner_holds, "partner_id", "left"), hold
    ).drop("agreed")
