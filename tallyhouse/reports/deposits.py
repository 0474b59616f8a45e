"""Deposit and transaction ID reports: outcomes, duplicates and rounding residue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.operators import cleansing
from tallyhouse.operators.cleansing import TRANSFER_KINDS, is_kind
from tallyhouse.operators.holds import FEED_ORDER, STANDARD_HOLD, Hold, hold_withdrawals
from tallyhouse.operators.ledger import applied, available_change, held_change, replay


def decisions(claims: DataFrame, kind: str) -> DataFrame:
    """Return the outcome and balance changes of each row of `kind` (deposit, dispute, resolve or chargeback)."""
    available = money.money_or_zero(available_change())
    held = money.money_or_zero(held_change())
    return claims.filter(is_kind(kind)).select(
        "seq",
        "client",
        "tx",
        "effective_at",
        "outcome",
        available.alias("available_change"),
        held.alias("held_change"),
        money.money_or_zero(available + held).alias("total_change"),
    )


def summarize_duplicate_deposits(claims: DataFrame) -> DataFrame:
    """Return the credited row per client and deposit ID, with counts of later duplicates and conflicting amounts."""
    return (
        claims.filter(is_kind("deposit"))
        .groupBy("client", "tx")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(applied(), F.col("seq"))).alias("credited_seq"),
            F.max(F.when(applied(), F.col("amount"))).alias("amount"),
            F.count("deposit").alias("repeats"),
            F.count_if(F.col("deposit.amount") != F.col("amount")).alias("conflicting"),
        )
    )


def build_deposit_lifecycles(claims: DataFrame) -> DataFrame:
    """Return each credited deposit with the timestamps of its first dispute and first chargeback, if any."""
    kind_by_column = {
        "deposited_at": "deposit",
        "disputed_at": "dispute",
        "charged_back_at": "chargeback",
    }
    return (
        claims.filter(applied() & ~is_kind("withdraw"))
        .groupBy("client", "tx")
        .agg(
            *(
                F.max(F.when(is_kind("deposit"), F.col(name))).alias(name)
                for name in ("seq", "partner_id", "amount")
            ),
            *(
                F.min(F.when(is_kind(kind), F.col("effective_at"))).alias(name)
                for name, kind in kind_by_column.items()
            ),
        )
    )


def find_shared_ids(claims: DataFrame) -> DataFrame:
    """Return transaction IDs used by multiple clients, or by both a deposit and a withdrawal.

    `claims` must include withdrawals. The ledger's duplicate check is per client and kind, so it
    does not detect these collisions.
    """
    id_usage_df = (
        claims.filter(is_kind(*TRANSFER_KINDS))
        .groupBy("tx")
        .agg(
            F.count_distinct("client").alias("client_count"),
            F.count_if(is_kind("deposit")).alias("deposit_rows"),
            F.count_if(is_kind("withdraw")).alias("withdraw_rows"),
            money.money_sum("amount", applied("deposit")).alias("credited"),
            F.min_by("client", "seq").alias("first_client"),
        )
    )
    return id_usage_df.filter(
        "client_count > 1 OR (deposit_rows > 0 AND withdraw_rows > 0)"
    )


def compute_rounding_residue(feed: DataFrame, hold: Hold = STANDARD_HOLD) -> DataFrame:
    """Sum the exact residue from rounding amounts to four decimal places, per partner and kind."""
    parsed = F.col("parsed")
    residue = F.col("residue")
    rounding_increment = (F.col("amount") - money.truncate(parsed)).cast("decimal(5,4)")
    events_df = hold_withdrawals(
        cleansing.get_valid_rows(cleansing.check(feed)), hold
    ).select(
        "client",
        *FEED_ORDER,
        "partner_id",
        "kind",
        "tx",
        "amount",
        (money.truncation_remainder(parsed) - rounding_increment).alias("residue"),
    )
    return (
        replay(events_df, census=feed)
        .filter(applied(*TRANSFER_KINDS))
        .groupBy("partner_id", "kind")
        .agg(
            F.count("*").alias("row_count"),
            money.money_sum("amount").alias("booked"),
            F.count_if(residue > 0).alias("rounded_down"),
            F.count_if(residue < 0).alias("rounded_up"),
            F.sum(residue).cast(money.EXACT_DECIMAL_TYPE).alias("residue"),
        )
    )
