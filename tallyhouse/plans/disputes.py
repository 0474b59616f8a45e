"""Queries on disputes, resolves and chargebacks."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleansing import get_valid_deliveries
from tallyhouse.operators.holds import STANDARD_HOLD, hold_withdrawals
from tallyhouse.plans.common import load_claims, feed, journal
from tallyhouse.reports import deposits, disputes
from tallyhouse.sources.inputs import read_table


def apply_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dispute, applied or rejected, with the amount moved from available to held."""
    return deposits.decisions(load_claims(spark, data_dir), "dispute")


def apply_resolves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolve, applied or rejected, with the amount moved from held back to available."""
    return deposits.decisions(load_claims(spark, data_dir), "resolve")


def apply_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chargeback, applied or rejected, with the amount deducted from held and total."""
    return deposits.decisions(load_claims(spark, data_dir), "chargeback")


def match_disputed_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dispute, resolve and chargeback to the deposit it references."""
    return disputes.match_claims_to_deposits(load_claims(spark, data_dir))


def open_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposits still under dispute."""
    return disputes.find_open_disputes(load_claims(spark, data_dir))


def dispute_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each applied dispute to the resolve or chargeback that closed it."""
    return disputes.build_cases(load_claims(spark, data_dir))


def dispute_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end backlog of open disputes by age."""
    activity_df = hold_withdrawals(
        get_valid_deliveries(feed(spark, data_dir)), STANDARD_HOLD
    )
    return disputes.compute_aging(dispute_cases(spark, data_dir), activity_df)


def partner_chargeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deposits later disputed or charged back, per partner and month."""
    return disputes.compute_partner_rates(
        load_claims(spark, data_dir), read_table(spark, data_dir, "partners")
    )


def chargeback_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative disputes and chargebacks over twelve weeks for each weekly deposit cohort."""
    return disputes.build_cohorts(load_claims(spark, data_dir))


def chargeback_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chargeback into the amount covered by client funds and the loss."""
    return disputes.compute_chargeback_losses(journal(spark, data_dir))


def cash_out_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disputes that overdrew an account after the deposited funds had been withdrawn."""
    return disputes.find_cash_outs(journal(spark, data_dir))


def unmatched_dispute_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify disputes with no matching deposit by cause."""
    return disputes.classify_unmatched_disputes(
        load_claims(spark, data_dir), get_valid_deliveries(feed(spark, data_dir))
    )
