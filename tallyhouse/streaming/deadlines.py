"""Jobs driven by event-time deadlines: held withdrawals and overdue disputes.

Event time is tracked across the whole feed, so deadlines expire even for idle clients.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.operators.cleansing import CLAIM_KINDS, TRANSACTION_KINDS, is_kind
from tallyhouse.operators.holds import (
    FEED_ORDER,
    NO_HOLD,
    STANDARD_HOLD,
    hold_withdrawals,
)
from tallyhouse.reports import disputes
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import AppendTable, SnapshotTable
from tallyhouse.streaming.feed import LATENESS, EventTimeJob
from tallyhouse.streaming.hold_queue import HoldQueue
from tallyhouse.streaming.job import Flow
from tallyhouse.streaming.live_ledger import LiveLedger


class OrderedLedgerJob(EventTimeJob):
    """Buffers rows until their order is final, then posts them permanently to a ledger."""

    # Transaction kinds to post to this job's ledger.
    kinds = TRANSACTION_KINDS

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        hold: timedelta,
        lateness: timedelta,
    ):
        super().__init__(spark, inbox, output, lateness)
        self.hold = hold
        self.queue = HoldQueue(spark, output)
        self.ledger = LiveLedger(
            spark, output, FEED_ORDER, with_withdrawals="withdraw" in self.kinds
        )

    def report(self, entries: DataFrame, step: int) -> None:
        """Write the job's output tables from the journal entries added in this step."""
        raise NotImplementedError

    def flows(self) -> list[Flow]:
        return [Flow("ledger", self.feed(), self._handle)]

    def close(self) -> None:
        if drained := self.queue.drain():
            remaining_rows, step = drained
            self.report(self._post(remaining_rows, step), step)

    def _handle(self, batch: DataFrame, step: int) -> None:
        new_rows = hold_withdrawals(self.timely(batch), self.hold).drop(
            "ts", "received_at"
        )
        entries, _ = run_concurrently(
            self.spark,
            lambda: self._post(
                self.queue.advance(new_rows, self.frontier(batch), step), step
            ),
            lambda: self.set_aside(batch, step),
        )
        self.report(entries, step)

    def _post(self, due_rows: DataFrame, step: int) -> DataFrame:
        return self.ledger.post(due_rows.filter(is_kind(*self.kinds)), step)


class HeldWithdrawals(OrderedLedgerJob):
    """Appends one final decision per withdrawal to `payouts` once its hold expires."""

    schema = (
        f"seq bigint, client bigint, tx bigint, amount {MONEY_TYPE}, "
        f"released_at timestamp, outcome string, available {MONEY_TYPE}"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        hold: timedelta = STANDARD_HOLD,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, hold, lateness)
        self.payouts = AppendTable(spark, f"{output}/payouts")

    def main_table(self) -> AppendTable:
        return self.payouts

    def report(self, entries: DataFrame, step: int) -> None:
        if step in self.too_late.commits():
            late_rows = self.too_late.read_commit(step).withColumn(
                "outcome", F.lit("too_late")
            )
            entries = entries.unionByName(late_rows, allowMissingColumns=True)
        released = entries.filter(is_kind("withdraw")).withColumnRenamed(
            "effective_at", "released_at"
        )
        decisions = released.select(
            "seq", "client", "tx", "amount", "released_at", "outcome", "available"
        )
        self.payouts.commit(decisions, step)


class OverdueDisputes(OrderedLedgerJob):
    """Appends one row to `alerts` for each dispute that was not closed within `deadline`.

    Open cases that are not yet due are tracked in the `watched_cases` table.
    """

    schema = f"dispute_seq bigint, client bigint, tx bigint, amount {MONEY_TYPE}, opened_at timestamp, due_at timestamp"
    kinds = ("deposit", *CLAIM_KINDS)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        deadline: timedelta = timedelta(hours=720),
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, NO_HOLD, lateness)
        self.deadline = deadline
        self.watched = SnapshotTable(spark, f"{output}/watched_cases")
        self.alerts = AppendTable(spark, f"{output}/alerts")

    def main_table(self) -> AppendTable:
        return self.alerts

    def report(self, entries: DataFrame, step: int) -> None:
        previous_cases = self.watched.read(before=step)
        if previous_cases is not None:
            pending_cases = previous_cases.filter("NOT overdue").selectExpr(
                "dispute_seq AS seq",
                "client",
                "tx",
                "opened_at AS effective_at",
                "amount AS moved",
            )
            pending_entries = pending_cases.withColumns(
                {"kind": F.lit("dispute"), "outcome": F.lit("applied")}
            )
            entries = entries.unionByName(pending_entries, allowMissingColumns=True)

        progress = self.queue.progress(before=step + 1)
        current_event_time = F.timestamp_micros(
            F.lit(min(progress.last_effective, progress.frontier - 1))
        )
        due_at = F.col("due_at")
        candidate_cases = (
            disputes.build_cases(entries)
            .withColumn("due_at", utc.add_duration("opened_at", self.deadline))
            .filter(
                due_at.isNotNull()
                & F.coalesce(F.col("closed_at") > due_at, F.lit(True))
            )
            .select("dispute_seq", "client", "tx", "amount", "opened_at", "due_at")
        )
        self.watched.commit(
            candidate_cases.withColumn(
                "overdue", F.coalesce(due_at <= current_event_time, F.lit(False))
            ),
            step,
        )
        self.alerts.commit(
            self.watched.read_commit(step).filter("overdue").drop("overdue"), step
        )
