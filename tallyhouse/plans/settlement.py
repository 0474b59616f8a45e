"""Queries that settle the live feed into a journal and an account table, and keep that table up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import account_updates, publishing
from tallyhouse.operators import cleansing, holds, ledger
from tallyhouse.plans.common import QUARTER_CLOSE, feed, resolve_output_dir, journal
from tallyhouse.reports import exports
from tallyhouse.sources import account_csv
from tallyhouse.sources.inputs import read_validated_table, read_table


def account_balances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold: holds.Hold = holds.STANDARD_HOLD,
) -> DataFrame:
    """Replay the full feed to compute each client's available, held and total funds and lock flag."""
    return publishing.settle_feed(
        read_validated_table(spark, data_dir, "payment_feed"),
        hold,
        resolve_output_dir(spark, output),
    )


def ledger_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each transaction's outcome and resulting balances, partitioned by effective date."""
    return publishing.publish_journal(
        journal(spark, data_dir), resolve_output_dir(spark, output)
    ).drop("effective_date")


def format_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final balances with amounts formatted as strings with exactly four decimal places."""
    return account_csv.format_accounts(
        publishing.compute_feed_balances(feed(spark, data_dir))
    )


def write_accounts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export final balances as CSV with a header and return the written lines."""
    return publishing.export_accounts(
        publishing.compute_feed_balances(feed(spark, data_dir)),
        resolve_output_dir(spark, output),
    ).lines()


def aliased_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final balances, accepting known transaction type aliases such as `withdrawal`."""
    raw_df = feed(spark, data_dir)
    validated_df = cleansing.recover_aliases(
        cleansing.check(raw_df), read_table(spark, data_dir, "type_aliases")
    )
    with_holds_df = holds.hold_withdrawals(
        cleansing.get_valid_rows(validated_df), holds.STANDARD_HOLD
    )
    journal_df = ledger.replay(
        with_holds_df.select(*ledger.FEED_INPUT_COLUMNS, "recovered"), census=raw_df
    )
    return ledger.get_closing_balances(
        journal_df, F.count_if("recovered").alias("recovered_rows")
    )


def partner_hold_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final balances, holding each withdrawal for the sending partner's agreed hold period."""
    raw_df = feed(spark, data_dir)
    with_holds_df = holds.apply_partner_holds(
        cleansing.get_valid_deliveries(raw_df), read_table(spark, data_dir, "partners")
    )
    journal_df = ledger.replay(
        with_holds_df.select(*ledger.FEED_INPUT_COLUMNS), census=raw_df
    )
    return ledger.get_closing_balances(
        journal_df, F.count_if(ledger.applied("withdraw")).alias("paid")
    )


def incremental_settlement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the account table in monthly batches and return its change log."""
    return account_updates.MonthlySettlement(
        spark, resolve_output_dir(spark, output)
    ).catch_up(feed(spark, data_dir))


def upsert_account_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the latest exported balances and upsert the results into the account table."""
    exports_df = read_table(spark, data_dir, "account_exports")
    return account_updates.roll_forward_accounts(
        exports_df, feed(spark, data_dir), resolve_output_dir(spark, output)
    )


def restate_closed_quarter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the closed quarter's balances to include transactions that arrived after the close."""
    return account_updates.restate_closed_period(
        feed(spark, data_dir), QUARTER_CLOSE, resolve_output_dir(spark, output)
    )


def validate_account_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate previous exports against the ledger's invariants and quarantine failures."""
    exports_df = read_table(spark, data_dir, "account_exports")
    return publishing.validate_exports(
        exports_df, resolve_output_dir(spark, output)
    ).drop("locked")


def diff_account_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full exports to produce a change feed."""
    return exports.diff_exports(read_table(spark, data_dir, "account_exports"))
