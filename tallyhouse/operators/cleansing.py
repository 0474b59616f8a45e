"""Validate raw rows and produce transactions with valid ids, a supported kind and a four-decimal amount.

`check` adds a validation result to each row, and `get_valid_rows` and `rejected` filter on it. None of
the three shuffles, so they work on both batch and streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.text import trim_space

# Canonical transaction types. Feeds must use these exact spellings.
TRANSACTION_KINDS = ("deposit", "withdraw", "dispute", "resolve", "chargeback")

# Transfers have their own amount and id, whereas claims reference a deposit.
TRANSFER_KINDS = ("deposit", "withdraw")
CLAIM_KINDS = ("dispute", "resolve", "chargeback")

# Rejection reasons, in validation order.
REJECTION_REASONS = ("bad_key", "bad_amount", "unknown_type")


@cache
def is_kind(*kinds: str) -> Column:
    """Return a predicate matching rows whose `kind` is in `kinds`."""
    return F.col("kind").isin(*kinds)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst pushes predicates through a projection by inlining the projected expressions, which
    would parse each string several times. A generator acts as an optimisation barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def check(raw: DataFrame) -> DataFrame:
    """Validate rows, adding `kind`, the exact `parsed` amount and `reason` (the first failed check, or null).

    `raw` must have string columns `type` and `amount`, and numeric columns `client` and `tx`.
    """
    kind, parsed, reason = _validation_columns()
    return evaluate_once(raw, kind=kind, parsed=parsed).withColumn("reason", reason)


@cache
def _validation_columns() -> tuple[Column, Column, Column]:
    has_valid_keys = F.coalesce(
        (F.col("client") >= 0) & (F.col("tx") >= 0), F.lit(False)
    )
    reason = (
        F.when(~has_valid_keys, "bad_key")
        .when(F.col("parsed").isNull(), "bad_amount")
        .when(F.col("kind").isNull() | ~is_kind(*TRANSACTION_KINDS), "unknown_type")
    )
    raw_type = F.col("type")
    kind = F.when(raw_type.isin(*TRANSACTION_KINDS), raw_type).otherwise(
        trim_space(raw_type)
    )
    return kind, money.parse_amount(F.col("amount")), reason


def recover_aliases(validated: DataFrame, aliases: DataFrame) -> DataFrame:
    """Accept `unknown_type` rows whose type matches a known alias, and flag them as `recovered`."""
    valid_aliases = aliases.filter(is_kind(*TRANSACTION_KINDS)).select(
        "spelling", F.col("kind").alias("meant")
    )
    is_unknown_type = F.col("reason").eqNullSafe("unknown_type")
    has_alias = F.col("meant").isNotNull()
    remapped = (
        validated.filter(is_unknown_type)
        .join(valid_aliases, F.col("kind") == F.col("spelling"), "left")
        .withColumns(
            {
                "kind": F.coalesce("meant", "kind"),
                "reason": F.when(~has_alias, F.col("reason")),
            }
        )
        .select(*validated.columns, has_alias.alias("recovered"))
    )
    return (
        validated.filter(~is_unknown_type)
        .withColumn("recovered", F.lit(False))
        .unionByName(remapped)
    )


@cache
def booked_amount() -> Column:
    """Return the amount to book for a validated row. Null for claims, whose own amount is ignored."""
    parsed = F.col("parsed")
    return F.when(is_kind("deposit"), money.truncate(parsed)).when(
        is_kind("withdraw"), money.round_half_even(parsed)
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return rows that passed validation, with the booked `amount` and the original `parsed` amount."""
    return (
        validated.filter(F.col("reason").isNull())
        .withColumn("amount", booked_amount())
        .drop("type", "reason")
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return rows that failed validation, with their raw values and rejection `reason`."""
    return validated.filter(F.col("reason").isNotNull()).drop("kind", "parsed")


def get_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the valid rows of a feed without deduplicating redeliveries."""
    return get_valid_rows(check(feed)).select(
        "seq", "ts", "received_at", "partner_id", "kind", "client", "tx", "amount"
    )


def transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the valid rows of a feed, one per `seq`. If `columns` are given, select only `seq` and those.

    Redeliveries are exact duplicates, so each task deduplicates locally before the shuffle.
    """
    valid_rows = get_valid_deliveries(feed)
    return (valid_rows.select("seq", *columns) if columns else valid_rows).distinct()


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the rejected rows of a feed with their `reason`, deduplicated to one row per `seq`."""
    return rejected(check(feed)).distinct()


def filter_positive_transfers(valid_rows: DataFrame) -> DataFrame:
    """Return deposits and withdrawals whose amount is positive after rounding."""
    return valid_rows.filter(is_kind(*TRANSFER_KINDS) & (F.col("amount") > 0))
