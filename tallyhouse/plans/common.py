"""Input loaders and directory helpers shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import ledger
from tallyhouse.sources import landing
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import Scratch

# End of the first quarter, used as the as-of timestamp by several queries.
QUARTER_CLOSE = datetime(2025, 4, 1, tzinfo=UTC)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the live feed."""
    return read_table(spark, data_dir, "payment_feed")


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's journal using the standard withdrawal hold."""
    return ledger.feed_journal(feed(spark, data_dir))


def load_balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journal columns needed by balance reports, omitting ids, senders and requested amounts."""
    columns = (
        "client",
        "pos",
        "effective_at",
        "kind",
        "outcome",
        "moved",
        *ledger.BALANCE_COLUMNS,
    )
    return ledger.feed_journal(feed(spark, data_dir), columns=columns)


def load_withdrawal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the journal's withdrawal entries."""
    return ledger.feed_journal(feed(spark, data_dir), withdrawals_only=True)


def load_claims(
    spark: SparkSession, data_dir: str, withdrawals: bool = False
) -> DataFrame:
    """Load the feed's deposits and claims, with outcomes computed independently of withdrawals."""
    return ledger.build_claims_journal(feed(spark, data_dir), withdrawals)


def read_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of partner CSV files, one row per file."""
    return read_table(spark, data_dir, "partner_files")


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files as numbered lines."""
    return landing.archived_lines(read_partner_files(spark, data_dir))


def create_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived files to a new landing directory and return its path."""
    landing_dir = Scratch(spark).path
    landing.land(read_partner_files(spark, data_dir), landing_dir)
    return landing_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new scratch directory."""
    return output or Scratch(spark).path
