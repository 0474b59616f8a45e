"""Exact decimal parsing, rounding and aggregation of monetary amounts. Values are never cast to double."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_space

MONEY_SCALE = 4
MONEY_QUANTUM = Decimal("0.0001")
MONEY_TYPE = "decimal(28,4)"
EXACT_DECIMAL_TYPE = "decimal(38,18)"

# An optional sign, up to 20 integer digits and up to 18 fractional digits. Underscores may follow the first digit.
_AMOUNT_PATTERN = (
    r"^[+-]?(?=\.?[0-9])(?:[0-9]_*+){0,20}+(?:\._*+(?:[0-9]_*+){0,18}+)?\z"
)

# Fast path: nearly every amount has this format, which needs no trimming or underscore removal.
_PLAIN_AMOUNT_PATTERN = r"^[0-9]{1,20}+(?:\.[0-9]{0,18}+)?\z"


def is_missing(text: Column) -> Column:
    """Return whether the amount is null or empty. Whitespace-only text counts as malformed, not missing."""
    return text.isNull() | (text == "")


def parse_decimal(text: Column) -> Column:
    """Parse a string as an exact decimal, returning null if it is missing or malformed."""
    trimmed = trim_space(text)
    normalized = F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), text).when(
        trimmed.rlike(_AMOUNT_PATTERN), F.replace(trimmed, F.lit("_"))
    )
    return normalized.cast(EXACT_DECIMAL_TYPE)


def parse_amount(text: Column) -> Column:
    """Parse a transaction amount exactly, returning zero if it is missing and null if it is malformed."""
    return F.when(is_missing(text), F.lit(0).cast(EXACT_DECIMAL_TYPE)).otherwise(
        parse_decimal(text)
    )


def truncate(amount: Column) -> Column:
    """Truncate toward zero to four decimal places, so a deposit never credits more than was paid in."""
    return (
        F.when(amount >= 0, F.floor(amount, MONEY_SCALE))
        .otherwise(F.ceil(amount, MONEY_SCALE))
        .cast(MONEY_TYPE)
    )


def round_half_even(amount: Column) -> Column:
    """Round to four decimal places with ties to even (banker's rounding), as used for withdrawals."""
    return F.bround(amount, MONEY_SCALE).cast(MONEY_TYPE)


def truncation_remainder(amount: Column) -> Column:
    """Return the exact remainder dropped by `truncate`. Subtraction would lose scale through type widening."""
    return amount % F.lit(MONEY_QUANTUM)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts of rows matching the optional `condition`, returning zero if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return money_or_zero(
        F.sum(amount if condition is None else F.when(condition, amount))
    )
