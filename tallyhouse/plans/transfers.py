"""Queries on deposits and withdrawals, including what-if analyses of alternative hold periods."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.common import (
    QUARTER_CLOSE,
    load_claims,
    load_withdrawal_outcomes,
    feed,
    journal,
)
from tallyhouse.reports import deposits, hold_studies, withdrawals


def apply_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deposit, credited or rejected, with the amount added to the balance."""
    return deposits.decisions(load_claims(spark, data_dir), "deposit")


def dedup_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deposits, keeping the credited one and flagging duplicates with conflicting amounts."""
    return deposits.summarize_duplicate_deposits(load_claims(spark, data_dir))


def shared_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids used by multiple clients, or for both a deposit and a withdrawal."""
    return deposits.find_shared_ids(load_claims(spark, data_dir, withdrawals=True))


def rounding_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's rounding gain or loss from booking amounts to four decimal places."""
    return deposits.compute_rounding_residue(feed(spark, data_dir))


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal's outcome at release time, with the available funds and any shortfall."""
    return withdrawals.decisions(load_withdrawal_outcomes(spark, data_dir))


def dedup_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each withdrawal id's retries and its single payout, if any."""
    return withdrawals.summarize_retries(load_withdrawal_outcomes(spark, data_dir))


def pending_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawals on hold at quarter close, in queue order."""
    return withdrawals.find_pending_withdrawals(feed(spark, data_dir), QUARTER_CLOSE)


def withdrawal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal request with the client's inflows and outflows over the trailing 24 hours."""
    return withdrawals.compute_velocity(feed(spark, data_dir))


def trace_withdrawal_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each payout to the deposits that funded it using FIFO allocation."""
    return withdrawals.allocate_funding_fifo(journal(spark, data_dir))


def hold_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six candidate hold periods by withdrawals paid and resulting overdrafts."""
    return hold_studies.sweep_holds(feed(spark, data_dir))


def hold_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals whose outcome changes under the 24-hour hold."""
    return hold_studies.find_outcome_changes(feed(spark, data_dir))


def shortest_safe_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account overdrawn by a dispute, find the shortest hold (2 to 30 days) that prevents the overdraft."""
    return hold_studies.find_shortest_safe_hold(feed(spark, data_dir))
