"""Full-refresh jobs that recompute a table from the whole feed and overwrite the previous run's output.

Each job writes its tables to subdirectories of an output directory and returns the stored result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import money_sum
from tallyhouse.operators import cleansing, ledger
from tallyhouse.operators.holds import STANDARD_HOLD, Hold, hold_withdrawals
from tallyhouse.reports import balances, exports, summaries
from tallyhouse.session import run_concurrently
from tallyhouse.sources.account_csv import AccountCsv
from tallyhouse.sources.inputs import require_columns
from tallyhouse.sources.scratch import stage, staging_scope
from tallyhouse.sources.tables import PartitionedTable, SnapshotTable


class UnbalancedPostingsError(ValueError):
    """Raised on an attempt to publish postings whose debits and credits do not balance."""


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored table."""
    table = SnapshotTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()


def compute_feed_balances(feed: DataFrame, hold: Hold = STANDARD_HOLD) -> DataFrame:
    """Compute each account's final balances from a raw feed without publishing them."""
    return ledger.settle(
        hold_withdrawals(cleansing.get_valid_deliveries(feed), hold), census=feed
    )


def settle_feed(feed: DataFrame, hold: Hold, output: str) -> DataFrame:
    """Replay a raw feed into the `accounts` table and write rejected rows to `quarantine`."""
    require_columns(feed, "payment_feed")
    with staging_scope(feed.sparkSession):
        return _publish_with_quarantine(
            feed, compute_feed_balances(feed, hold), output, "accounts"
        )


def clean_feed(feed: DataFrame, output: str) -> DataFrame:
    """Split a raw feed into the `transactions` and `quarantine` tables, deduplicated by `seq`."""
    require_columns(feed, "payment_feed")
    return _publish_with_quarantine(
        feed, cleansing.transactions(feed), output, "transactions"
    )


def publish_journal(journal: DataFrame, output: str) -> DataFrame:
    """Write the `journal` table, partitioned by a derived `effective_date` column."""
    dated_journal = journal.withColumn(
        "effective_date", utc.to_utc_date("effective_at")
    )
    return publish_table(
        _rebalance_by_date(dated_journal, "effective_date"),
        f"{output}/journal",
        "effective_date",
    )


def publish_daily_balances(journal: DataFrame, output: str) -> DataFrame:
    """Overwrite the `daily_balances` partitions for the journal's dates, leaving other partitions unchanged."""
    table = PartitionedTable(
        journal.sparkSession, f"{output}/daily_balances", "balance_date"
    )
    daily_balances = balances.compute_daily_balances(journal)
    table.commit(_rebalance_by_date(daily_balances, "balance_date"))
    return table.read().select(*daily_balances.columns)


def publish_postings(postings: DataFrame, output: str) -> DataFrame:
    """Write the `postings` table, or raise `UnbalancedPostingsError` if total debits and credits differ."""
    with staging_scope(postings.sparkSession):
        staged = stage(postings)
        sums = (
            money_sum("amount", F.col("side") == side) for side in ("debit", "credit")
        )
        debits, credits = staged.agg(*sums).first()
        if debits != credits:
            raise UnbalancedPostingsError(
                f"Debits of {debits} stand against credits of {credits}."
            )
        return publish_table(staged, f"{output}/postings")


def publish_client_sketches(feed: DataFrame, output: str) -> DataFrame:
    """Write daily active-client sketches to `client_sketches`, for distinct counts over any date range."""
    return publish_table(
        summaries.build_daily_client_sketches(feed), f"{output}/client_sketches"
    )


def export_accounts(accounts: DataFrame, output: str) -> AccountCsv:
    """Write an account table under `accounts` as CSV with a header row."""
    export = AccountCsv(accounts.sparkSession, f"{output}/accounts")
    export.replace(accounts)
    return export


def validate_exports(account_exports: DataFrame, output: str) -> DataFrame:
    """Validate earlier exports and write invalid rows, with their raw values, to `export_quarantine`."""
    require_columns(account_exports, "account_exports")
    validated = exports.validated(account_exports)
    publish_table(
        validated.filter("verdict != 'ok'").select("written.*", "verdict"),
        f"{output}/export_quarantine",
    )
    return validated.drop("written")


def _rebalance_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance rows by date before writing. Unlike `repartition`, this splits skewed partitions."""
    return df.hint("rebalance", date_column)


def _publish_with_quarantine(
    feed: DataFrame, df: DataFrame, output: str, table_name: str
) -> DataFrame:
    published, _ = run_concurrently(
        feed.sparkSession,
        lambda: publish_table(df, f"{output}/{table_name}"),
        lambda: publish_table(
            cleansing.get_rejected_rows(feed), f"{output}/quarantine"
        ),
    )
    return published
