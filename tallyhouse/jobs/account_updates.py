"""Jobs that update a stored account table: monthly settlements, roll-forwards and restatements."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.jobs.publishing import validate_exports
from tallyhouse.operators import cleansing, ledger
from tallyhouse.operators.holds import (
    STANDARD_HOLD,
    is_effective_before,
    hold_withdrawals,
)
from tallyhouse.operators.ledger import (
    ACCOUNT_SCHEMA,
    BALANCE_COLUMNS,
    FEED_INPUT_COLUMNS,
    TX_STATE_COLUMNS,
    OpeningState,
    settle,
)
from tallyhouse.reports.exports import get_latest_balances
from tallyhouse.session import create_local_df, run_concurrently
from tallyhouse.sources.inputs import require_columns
from tallyhouse.sources.lookup import join_evenly, semi_join
from tallyhouse.sources.scratch import stage, staging_scope
from tallyhouse.sources.tables import AppendTable, IndexedTable, KeyedTable

_CHANGE_SCHEMA = f"cutoff timestamp, change string, {ACCOUNT_SCHEMA}"


def get_changed_accounts(current: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the new and changed accounts in `current`, with `change` set to `inserted` or `updated`."""
    previous = (current.limit(0) if stored is None else stored).select(
        "client", F.struct(*BALANCE_COLUMNS).alias("before")
    )
    change_type = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    joined = current.join(previous, "client", "left")
    changed = joined.filter(~F.col("before").eqNullSafe(F.struct(*BALANCE_COLUMNS)))
    return changed.select("client", *BALANCE_COLUMNS, change_type.alias("change"))


class MonthlySettlement:
    """Incrementally update an account table to each month end from that month's deliveries.

    Each run stores its valid rows and applies those that have become effective to the stored accounts,
    deferring pending withdrawals. Only clients with late-arriving rows (effective before the previous
    cutoff) are fully replayed, so those rows are applied in the correct order. Commit ids are YYYYMM.
    The account table is committed last, which marks the run as complete.
    """

    def __init__(
        self, spark: SparkSession, output: str, hold: timedelta = STANDARD_HOLD
    ):
        self.spark = spark
        self.hold = hold
        self.history = AppendTable(spark, f"{output}/transactions")
        self.decisions = IndexedTable(
            spark,
            f"{output}/decisions",
            ["client", "tx"],
            ["seq", "run", *TX_STATE_COLUMNS],
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine")
        self.change_log = AppendTable(spark, f"{output}/change_log")
        self.accounts = KeyedTable(spark, f"{output}/accounts", ["client"])

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Settle every month in which the feed has deliveries, and return the change log."""
        require_columns(feed, "payment_feed")
        months = feed.agg(F.collect_set(utc.month("received_at"))).first()[0]
        for month in sorted(months):
            self.run(feed, month.year, month.month)
        changes = self.change_log.read()
        return (
            create_local_df(self.spark, [], _CHANGE_SCHEMA)
            if changes is None
            else changes
        )

    def run(self, feed: DataFrame, year: int, month: int) -> None:
        """Settle through the end of a month, reading only the feed rows received in that month.

        If an earlier run was interrupted, it is completed first.
        """
        run_id = year * 100 + month
        completed_runs = self.accounts.commits()
        if run_id in completed_runs:
            return
        if completed_runs and run_id < max(completed_runs):
            raise ValueError(
                f"Month {run_id} cannot be settled after month {max(completed_runs)}."
            )
        if (
            incomplete_runs := self.history.commits(before=run_id).keys()
            - completed_runs.keys()
        ):
            self.run(feed, *divmod(min(incomplete_runs), 100))
            completed_runs = self.accounts.commits()
        start = utc.timestamp_literal(datetime(year, month, 1))
        end = _end_of_month(run_id)
        received = feed.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        run_concurrently(
            self.spark,
            lambda: self.history.commit(
                hold_withdrawals(cleansing.transactions(received), self.hold), run_id
            ),
            lambda: self.quarantine.commit(
                cleansing.get_rejected_rows(received), run_id
            ),
        )

        with staging_scope(self.spark):
            due_rows, opening = self._due(run_id, max(completed_runs, default=None))
            columns = (
                "client",
                "tx",
                "seq",
                *TX_STATE_COLUMNS,
                "pos",
                *BALANCE_COLUMNS,
            )
            entries = ledger.replay(
                due_rows, opening=opening, census=due_rows, columns=columns
            )
            self.decisions.commit(entries.withColumn("run", F.lit(run_id)), run_id)
        changes = get_changed_accounts(
            ledger.get_closing_balances(self.decisions.read_commit(run_id)),
            self.accounts.read(),
        )
        self.change_log.commit(
            changes.select(end.alias("cutoff"), "change", "client", *BALANCE_COLUMNS),
            run_id,
        )
        self.accounts.upsert(
            self.change_log.read_commit(run_id).select("client", *BALANCE_COLUMNS),
            run_id,
        )

    def _due(
        self, run_id: int, last_run_id: int | None
    ) -> tuple[DataFrame, OpeningState | None]:
        """Return the rows to replay in this run and the opening state for clients without late rows."""
        before_cutoff = is_effective_before(_end_of_month(run_id))
        received = (
            self.history.read_commit(run_id)
            .filter(before_cutoff)
            .select(*FEED_INPUT_COLUMNS)
        )
        if last_run_id is None:
            return received, None

        prior_rows = self.history.read(before=last_run_id + 1).select(
            *FEED_INPUT_COLUMNS
        )
        before_last_cutoff = is_effective_before(_end_of_month(last_run_id))
        new_rows = received.union(
            prior_rows.filter(before_cutoff & ~before_last_cutoff)
        )
        late_clients = stage(
            received.filter(before_last_cutoff).select("client").distinct()
        )
        incremental_rows = join_evenly(new_rows, late_clients, ["client"], "left_anti")
        # A replay may have changed an outcome, so use each row's outcome from its latest run.
        versions = self.decisions.lookup(incremental_rows, last_run_id + 1).groupBy(
            "client", "tx", "seq", "kind", "amount"
        )
        latest_outcomes = versions.agg(F.max_by("outcome", "run").alias("outcome"))
        due_rows = new_rows.union(
            semi_join(prior_rows.filter(before_last_cutoff), late_clients, ["client"])
        )
        # Stage these inputs because the replay rereads them to detect and split skewed accounts.
        inputs = due_rows, self.accounts.read(only=incremental_rows), latest_outcomes
        due_rows, *opening = run_concurrently(
            self.spark, *(partial(stage, df) for df in inputs)
        )
        return due_rows, OpeningState(*opening)


def _end_of_month(year_month: int) -> Column:
    year, month = divmod(year_month, 100)
    return utc.timestamp_literal(datetime(year + month // 12, month % 12 + 1, 1))


def roll_forward_accounts(
    account_exports: DataFrame,
    feed: DataFrame,
    output: str,
    hold: timedelta = STANDARD_HOLD,
) -> DataFrame:
    """Initialize the `accounts` table from the latest valid exports, then merge in the subsequent feed.

    The feed is always replayed from the opening commit, so reruns are idempotent and an extended feed
    brings the table up to date. The `change` column compares each row with its opening balances.
    """
    require_columns(feed, "payment_feed")
    table = KeyedTable(feed.sparkSession, f"{output}/accounts", ["client"])
    if not table.commits():
        table.commit(
            get_latest_balances(validate_exports(account_exports, output)).withColumn(
                "change", F.lit("unchanged")
            ),
            0,
        )
    opening = table.read_commit(0)
    closing = settle(
        hold_withdrawals(cleansing.get_valid_deliveries(feed), hold),
        opening=OpeningState(opening),
        census=feed,
    )

    previous = opening.select("client", F.struct(*BALANCE_COLUMNS).alias("before"))
    change_type = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") == F.struct(*BALANCE_COLUMNS), "unchanged"
    )
    labelled = (
        closing.join(previous, "client", "left")
        .withColumn("change", change_type.otherwise("updated"))
        .drop("before")
    )
    table.upsert(labelled.join(table.read(), labelled.columns, "left_anti"))
    return table.read()


def restate_closed_period(
    feed: DataFrame, cutoff: datetime, output: str, hold: timedelta = STANDARD_HOLD
) -> DataFrame:
    """Restate a closed period's `accounts` table to include rows received at or after `cutoff`.

    The table's first commit preserves the balances as known at the cutoff. Only clients with
    late-arriving rows are replayed again. Returns those clients with their original and restated balances.
    """
    require_columns(feed, "payment_feed")
    table = KeyedTable(feed.sparkSession, f"{output}/accounts", ["client"])
    period_feed = feed.filter(F.col("ts") < utc.timestamp_literal(cutoff))
    is_late = F.col("received_at") >= utc.timestamp_literal(cutoff)

    def get_effective_rows(df: DataFrame) -> DataFrame:
        return hold_withdrawals(cleansing.get_valid_deliveries(df), hold).filter(
            F.col("effective_at") < utc.timestamp_literal(cutoff)
        )

    def compute_restated_accounts() -> DataFrame:
        late_row_count = F.count_distinct("seq").alias("late_rows")
        late_clients = stage(
            get_effective_rows(period_feed.filter(is_late))
            .groupBy("client")
            .agg(late_row_count)
        )
        affected_rows = semi_join(period_feed, late_clients, ["client"])
        return stage(
            late_clients.join(
                settle(get_effective_rows(affected_rows), census=affected_rows),
                "client",
                "left",
            )
        )

    def ensure_initial_commit() -> None:
        if not table.commits():
            table.commit(
                settle(
                    get_effective_rows(period_feed.filter(~is_late)), census=period_feed
                ),
                0,
            )

    restated, _ = run_concurrently(
        feed.sparkSession, compute_restated_accounts, ensure_initial_commit
    )
    corrections = restated.filter(F.col("total").isNotNull()).select(
        "client", *BALANCE_COLUMNS
    )
    table.upsert(corrections.join(table.read(), corrections.columns, "left_anti"))

    compared_columns = ("available", "held", "locked")
    original = table.read_commit(0).select(
        "client", *(F.col(name).alias(f"closed_{name}") for name in compared_columns)
    )
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> closed_{name}" for name in compared_columns)
    )
    return restated.join(original, "client", "left").select(
        "client",
        "late_rows",
        *original.columns[1:],
        *(F.col(name).alias(f"restated_{name}") for name in compared_columns),
        (~is_unchanged).alias("changed"),
    )
