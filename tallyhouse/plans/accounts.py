"""Queries on accounts and their balances over time."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import publishing
from tallyhouse.operators import ledger
from tallyhouse.plans.common import (
    feed,
    resolve_output_dir,
    journal,
    load_balance_movements,
)
from tallyhouse.reports import accounts, balances
from tallyhouse.sources.inputs import read_table


def open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its opening deposit row and the time it was first funded."""
    return accounts.find_account_openings(feed(spark, data_dir))


def filter_known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify withdrawals and claims as matching an existing account or orphaned."""
    return accounts.classify_account_existence(feed(spark, data_dir))


def lock_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize locked accounts with the chargeback that locked them and the transactions rejected since."""
    return accounts.summarize_locked_accounts(
        ledger.build_lock_journal(feed(spark, data_dir))
    )


def account_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each account was in good standing, under dispute, overdrawn or locked."""
    return accounts.build_status_periods(load_balance_movements(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that still have funds but have been inactive for 60 days."""
    return accounts.find_dormant_accounts(load_balance_movements(spark, data_dir))


def top_overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's ten most overdrawn accounts for debt collection."""
    return accounts.find_most_overdrawn(journal(spark, data_dir))


def daily_account_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's closing and minimum balance for days with balance movements, partitioned by date."""
    return publishing.publish_daily_balances(
        load_balance_movements(spark, data_dir), resolve_output_dir(spark, output)
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly account statements with inflows, outflows and the average daily balance."""
    return balances.build_monthly_statements(load_balance_movements(spark, data_dir))


def balances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time balances for each audit or support inquiry."""
    return balances.as_of(
        load_balance_movements(spark, data_dir),
        read_table(spark, data_dir, "balance_inquiries"),
    )


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflows, outflows and the closing total owed to all clients."""
    return balances.compute_trial_balance(load_balance_movements(spark, data_dir))


def double_entry_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write applied transactions as balanced debits and credits for a general ledger."""
    return publishing.publish_postings(
        balances.build_postings(journal(spark, data_dir)),
        resolve_output_dir(spark, output),
    )
