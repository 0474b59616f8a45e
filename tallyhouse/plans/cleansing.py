"""Queries that parse, validate and sequence the live feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import publishing
from tallyhouse.operators import cleansing
from tallyhouse.plans.common import feed, resolve_output_dir
from tallyhouse.reports import feeds
from tallyhouse.sources.inputs import read_validated_table, read_table


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts as exact decimals, distinguishing missing values from unparseable ones."""
    return feeds.classify_amounts(feed(spark, data_dir))


def classify_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's valid, deduplicated transactions and quarantine the other rows."""
    return publishing.clean_feed(
        read_validated_table(spark, data_dir, "payment_feed"),
        resolve_output_dir(spark, output),
    )


def truncate_deposit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deposit's original amount and its value truncated toward zero to four decimal places."""
    return feeds.get_rounded_amounts(feed(spark, data_dir), "deposit")


def round_withdrawal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal's original amount and its value rounded half-even to four decimal places."""
    return feeds.get_rounded_amounts(feed(spark, data_dir), "withdraw")


def filter_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits and withdrawals whose amounts are positive after rounding."""
    return cleansing.filter_positive_transfers(
        cleansing.transactions(feed(spark, data_dir), "client", "tx", "kind", "amount")
    )


def sequence_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each client's transactions by arrival and flag out-of-order events."""
    return feeds.sequence_by_arrival(feed(spark, data_dir))


def hold_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each client's transactions by effective time under the 24-hour hold."""
    return feeds.sequence_by_effective_time(feed(spark, data_dir))


def partner_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, rejected and late rows per partner and week."""
    return feeds.compute_partner_quality(
        feed(spark, data_dir), read_table(spark, data_dir, "partners")
    )
