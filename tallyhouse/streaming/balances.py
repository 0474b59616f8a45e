"""Streaming balances and alerts for a feed that is applied in arrival order, regardless of event time."""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.operators import cleansing
from tallyhouse.operators.holds import FEED_ORDER, MINIMAL_HOLD, hold_withdrawals
from tallyhouse.operators.ledger import ACCOUNT_SCHEMA, applied, available_change
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import AppendTable, KeyedTable
from tallyhouse.streaming.feed import FeedJob
from tallyhouse.streaming.hold_queue import HoldQueue, get_max_timestamp
from tallyhouse.streaming.job import Flow
from tallyhouse.streaming.live_ledger import LiveLedger

# Journal columns required by `alerts`.
_ALERT_INPUT_COLUMNS = (
    "seq",
    "client",
    "tx",
    "ts",
    "pos",
    "kind",
    "outcome",
    "moved",
    "available",
    "total",
)


class LiveBalances(FeedJob):
    """Maintains the `accounts` table for a feed that arrives in `seq` order, with no withdrawal hold."""

    schema = f"{ACCOUNT_SCHEMA}, applied_rows bigint"

    # Ledger rows are narrow, so the row limit is enough to bound an Arrow batch. A byte limit adds a check per row.
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self.ledger = LiveLedger(spark, output, ["seq"])

    def flows(self) -> list[Flow]:
        return [Flow("ledger", self.feed(), self._handle)]

    def main_table(self) -> KeyedTable:
        return self.ledger.accounts

    def _handle(self, batch: DataFrame, step: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._post(batch, step),
            lambda: self.set_aside(batch, step),
        )

    def _post(self, batch: DataFrame, step: int) -> DataFrame:
        return self.ledger.post(
            cleansing.get_valid_deliveries(batch), step, census=batch
        )


class AccountAlerts(LiveBalances):
    """Maintains balances and appends to `alerts` when an account becomes `overdrawn`, `recovered` or `locked`."""

    schema = f"seq bigint, client bigint, tx bigint, ts timestamp, alert string, available {MONEY_TYPE}, total {MONEY_TYPE}"

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self.alerts = AppendTable(spark, f"{output}/alerts")

    def main_table(self) -> AppendTable:
        return self.alerts

    def _post(self, batch: DataFrame, step: int) -> DataFrame:
        entries = super()._post(batch, step)
        with Scratch(self.spark) as scratch:
            candidates = scratch.stage(
                entries.filter(_crosses_zero() | applied("chargeback")).select(
                    *_ALERT_INPUT_COLUMNS
                )
            )
            chargeback_accounts = self.ledger.accounts.read(
                before=step, only=candidates.filter(applied("chargeback"))
            )
            self.alerts.commit(alerts(candidates, chargeback_accounts), step)
        return entries


def alerts(entries: DataFrame, previous_accounts: DataFrame | None = None) -> DataFrame:
    """Return alerts for journal entries where the available balance crosses zero or the account is first locked."""
    details = F.struct("seq", "client", "tx", "ts", "available", "total")
    zero_crossings = entries.filter(_crosses_zero()).select(
        details.alias("entry"),
        F.when(F.col("available") < 0, "overdrawn")
        .otherwise("recovered")
        .alias("alert"),
    )
    locks = (
        entries.filter(applied("chargeback"))
        .groupBy("client")
        .agg(F.min_by(details, "pos").alias("entry"))
    )
    if previous_accounts is not None:
        locks = locks.join(previous_accounts.filter("locked"), "client", "left_anti")
    all_alerts = zero_crossings.union(locks.select("entry", F.lit("locked"))).select(
        "entry.*", "alert"
    )
    return all_alerts.select("seq", "client", "tx", "ts", "alert", "available", "total")


def _crosses_zero() -> Column:
    available = F.col("available")
    return (available < 0) != (available < available_change())


class WallClockLedger(FeedJob):
    """Maintains `accounts` for a feed without usable event times, holding withdrawals by processing time.

    A row's arrival time is its micro-batch timestamp, which Spark records in the checkpoint, so a retried
    batch sees the same timestamps. A rate source triggers steps even without input, to release rows that are due.
    """

    schema = ACCOUNT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        hold: timedelta = MINIMAL_HOLD,
    ):
        super().__init__(spark, inbox, output)
        self.hold = hold
        self.queue = HoldQueue(spark, output)
        self.ledger = LiveLedger(spark, output, FEED_ORDER)

    def flows(self) -> list[Flow]:
        ticks = (
            self.spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .select()
        )
        stream = self.feed().unionByName(ticks, allowMissingColumns=True)
        return [
            Flow(
                "ledger",
                stream.withColumn("arrived_at", F.current_timestamp()),
                self._handle,
            )
        ]

    def main_table(self) -> KeyedTable:
        return self.ledger.accounts

    def close(self) -> None:
        """Wait for the last withdrawal hold to expire, then drain the queue."""
        time.sleep(max(0.0, self.queue.progress().last_effective / 1e6 - time.time()))
        if drained := self.queue.drain():
            self._post(*drained)

    def _handle(self, batch: DataFrame, step: int) -> None:
        now_micros = get_max_timestamp(batch, "arrived_at")
        feed_rows = batch.filter("seq IS NOT NULL").drop("arrived_at")
        if feed_rows.isEmpty() and not self.queue.has_due(now_micros + 1, step):
            return
        timestamped = cleansing.get_valid_deliveries(feed_rows).withColumn(
            "arrived_at", F.timestamp_micros(F.lit(now_micros))
        )
        new_rows = hold_withdrawals(
            timestamped.drop("ts", "received_at"), self.hold, clock="arrived_at"
        )
        run_concurrently(
            self.spark,
            lambda: self._post(
                self.queue.advance(new_rows, now_micros + 1, step), step
            ),
            lambda: self.set_aside(feed_rows, step),
        )

    def _post(self, due_rows: DataFrame, step: int) -> None:
        """Deduplicate rows to their first arrival and post them. Redeliveries differ only in their timing columns."""
        timing_columns = ("arrived_at", "effective_at", "turn")
        grouped = due_rows.groupBy(*due_rows.drop(*timing_columns).columns)
        with Scratch(self.spark) as scratch:
            self.ledger.post(
                scratch.stage(
                    grouped.agg(*(F.min(name).alias(name) for name in timing_columns))
                ),
                step,
            )
