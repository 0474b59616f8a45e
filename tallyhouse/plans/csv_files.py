"""Queries that validate, parse, audit and settle partner CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_lines import HEADER
from tallyhouse.functions.text import fits_narrow_ids
from tallyhouse.jobs import csv_settlement
from tallyhouse.operators import cleansing, csv_rows
from tallyhouse.plans.common import (
    feed,
    read_file_lines,
    read_partner_files,
    resolve_output_dir,
    create_landing_dir,
)
from tallyhouse.reports import feeds
from tallyhouse.sources import landing


def validate_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header validation result for each file."""
    return csv_rows.verdicts(
        landing.archived_headers(read_partner_files(spark, data_dir))
    ).select("file_id", "verdict", "missing")


def scan_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from the landing directory, with their file id and row number."""
    lines_df = landing.read_lines(spark, create_landing_dir(spark, data_dir))
    return csv_rows.raw_rows(lines_df).select("file_id", "row_no", *HEADER, "malformed")


def parse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ids of well-formed rows and flag whether they fit downstream 16-bit and 32-bit types."""
    parsed_df = csv_rows.with_keys(
        csv_rows.raw_rows(read_file_lines(spark, data_dir)).filter("NOT malformed")
    )
    ids_in_range = fits_narrow_ids(F.col("client"), F.col("tx"))
    return parsed_df.select(
        "file_id", "row_no", "client", "tx", ids_in_range.alias("fits_narrow")
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine lines that are not valid transactions, with their raw text and rejection reason."""
    return csv_settlement.quarantine_lines(
        read_file_lines(spark, data_dir), resolve_output_dir(spark, output), strict
    ).drop("path")


def union_partner_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all partner files into one cleansed transaction log with a single ordering per client."""
    return feeds.build_combined_log(
        csv_rows.transactions(read_file_lines(spark, data_dir))
    )


def file_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each connection's file sequence for gaps, redeliveries and out-of-order arrivals."""
    return feeds.audit_file_sequences(read_partner_files(spark, data_dir))


def reconcile_files_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deposits and withdrawals in partner files against the live feed."""
    feed_df = cleansing.transactions(
        feed(spark, data_dir), "client", "kind", "tx", "amount"
    )
    return feeds.reconcile_transactions(
        csv_rows.transactions(read_file_lines(spark, data_dir)), feed_df
    )


def settle_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle all files in the landing directory into one CSV of account balances."""
    return csv_settlement.settle_folder(
        spark, create_landing_dir(spark, data_dir), resolve_output_dir(spark, output)
    )


def settle_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle each file in the landing directory independently, so a bad file only affects its own output."""
    return csv_settlement.settle_per_file(
        spark, create_landing_dir(spark, data_dir), resolve_output_dir(spark, output)
    ).drop("path")
