"""Jobs that settle transaction CSV files and export account balances as CSV.

The `refused_files` and `rejected_lines` tables are written to the output directory alongside `accounts`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.publishing import export_accounts, publish_table
from tallyhouse.operators import csv_rows, ledger
from tallyhouse.operators.csv_rows import STANDARD_RULES, Rules
from tallyhouse.operators.holds import (
    END_OF_INPUT,
    FILE_ORDER,
    MINIMAL_HOLD,
    Hold,
    hold_withdrawals,
)
from tallyhouse.session import many_small_files, run_concurrently
from tallyhouse.sources import landing
from tallyhouse.sources.account_csv import AccountCsv
from tallyhouse.sources.scratch import stage, staging_scope


def settle_folder(
    spark: SparkSession,
    input_path: str,
    output: str,
    hold: Hold = MINIMAL_HOLD,
    strict: bool = False,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Settle one file, or all files in a directory, as a single ledger, and read back the exported CSV.

    Rows take effect at their file's landing time, so any hold applies a file's withdrawals after its
    other rows. In `strict` mode, a bad header, malformed line or invalid key fails the run with no output.
    """
    with staging_scope(spark):
        lines = _read_all_files(spark, input_path)
        if strict:
            csv_rows.require_headers(lines)
            csv_rows.require_readable_rows(lines, rules)
        with_holds = hold_withdrawals(
            csv_rows.transactions(lines, rules), hold, clock="landed_at"
        )
        export, *_ = run_concurrently(
            spark,
            lambda: export_accounts(ledger.settle(with_holds, FILE_ORDER), output),
            lambda: quarantine_files(lines, output),
            lambda: quarantine_lines(lines, output, rules=rules),
        )
    return export.read()


def settle_per_file(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Settle each file independently in strict mode, holding withdrawals until the end of the file.

    All files share one replay, keyed by file and client. Each settled file produces exactly one CSV under
    `accounts`, even if it opens no accounts. `file_statuses` records each file's `path` and status:
    `settled`, `refused` or `aborted`. Returns the statuses joined with the accounts read back from CSV.
    """
    with staging_scope(spark):
        lines = _read_all_files(spark, input_path)
        rejected_lines, _ = run_concurrently(
            spark,
            lambda: quarantine_lines(lines, output),
            lambda: quarantine_files(lines, output),
        )
        aborted_files = stage(
            rejected_lines.filter(F.col("reason").isin(*csv_rows.FATAL_REASONS))
            .select("file_id")
            .distinct()
        )

        status = (
            F.when(F.col("verdict") != "ok", "refused")
            .when(F.col("broken"), "aborted")
            .otherwise("settled")
        )
        files = csv_rows.verdicts(lines).join(
            aborted_files.withColumn("broken", F.lit(True)), "file_id", "left"
        )
        valid_rows = csv_rows.transactions(lines).join(
            aborted_files, "file_id", "left_anti"
        )
        settled_files = files.filter(status == "settled").select("file_id")
        export = AccountCsv(spark, f"{output}/accounts", ["file_id"])
        statuses, _ = run_concurrently(
            spark,
            lambda: publish_table(
                files.select("file_id", "path", status.alias("status")),
                f"{output}/file_statuses",
            ),
            lambda: export.replace(
                _compute_balances_per_file(valid_rows).unionByName(
                    settled_files, allowMissingColumns=True
                )
            ),
        )
    with many_small_files(spark):
        return statuses.join(stage(export.read()), "file_id", "left")


def quarantine_files(lines: DataFrame, output: str) -> DataFrame:
    """Record files with an invalid header in the `refused_files` table."""
    return publish_table(csv_rows.refused_files(lines), f"{output}/refused_files")


def quarantine_lines(
    lines: DataFrame, output: str, strict: bool = False, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Write invalid lines to `rejected_lines`. In `strict` mode, fail first on a malformed line or invalid key."""
    if strict:
        csv_rows.require_readable_rows(lines, rules)
    return publish_table(
        csv_rows.rejected_lines(lines, rules), f"{output}/rejected_lines"
    )


def _read_all_files(spark: SparkSession, input_path: str) -> DataFrame:
    with many_small_files(spark):
        lines, unread_files = run_concurrently(
            spark,
            lambda: stage(landing.read_lines(spark, input_path)),
            lambda: stage(landing.unread_files(spark, input_path)),
        )
    return lines.unionByName(unread_files)


def _compute_balances_per_file(transactions: DataFrame) -> DataFrame:
    with_holds = hold_withdrawals(transactions, END_OF_INPUT, clock="landed_at")
    return ledger.settle(with_holds, ["turn", "row_no"], ["file_id", "client"])
