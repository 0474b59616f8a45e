"""Streaming monitors that need no ledger: hourly volumes, fast disputes and client sessions.

The first two use Spark's built-in stateful operators, with a watermark limiting state to the last few days.
There are nearly as many sessions as rows, so they are built per micro-batch and only open ones are kept as state.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import MONEY_TYPE, money_sum
from tallyhouse.operators.cleansing import TRANSFER_KINDS, is_kind
from tallyhouse.session import create_local_df, run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import (
    AppendTable,
    IndexedTable,
    KeyedTable,
    SnapshotTable,
    Table,
)
from tallyhouse.streaming.feed import LATENESS, EventTimeJob
from tallyhouse.streaming.hold_queue import HoldQueue
from tallyhouse.streaming.job import Flow


class Monitor(EventTimeJob):
    """A job with one watermarked query and a second query that writes the side tables.

    If the feed is not in `received_at` order, an on-time row may arrive behind the watermark.
    Every new row that may have been dropped for this reason is recorded in the `out_of_order` table.
    """

    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, lateness)
        self.out_of_order = AppendTable(spark, f"{output}/out_of_order")
        self._arrivals = IndexedTable(spark, f"{output}/arrivals", ["seq"])
        self._frontiers = SnapshotTable(spark, f"{output}/frontier")

    def watch(self) -> Flow:
        """Return the monitor's main query definition."""
        raise NotImplementedError

    def set_aside(self, batch: DataFrame, step: int) -> None:
        write_rejected_and_late = super().set_aside
        run_concurrently(
            self.spark,
            lambda: write_rejected_and_late(batch, step),
            lambda: self._check_order(batch, step),
        )

    def flows(self) -> list[Flow]:
        return [self.watch(), Flow("side_tables", self.feed(), self.set_aside)]

    def events(self, condition: Column, *columns: str) -> DataFrame:
        """Return deduplicated, valid, on-time rows matching `condition`, as `seq`, a watermarked `ts` and `columns`.

        A sender whose clock runs ahead must not advance the watermark past rows that have yet to arrive.
        A second watermark is therefore defined on arrival time, on a branch that emits no rows, and Spark
        uses the minimum of the two.
        """
        feed = self.feed()
        event_rows = _deduplicate_within_partitions(
            self.timely(feed).filter(condition).select("seq", "ts", *columns)
        )
        arrival_times = feed.select(F.col("received_at").alias("ts"))

        def add_watermark(df: DataFrame) -> DataFrame:
            # The extra second keeps rows that are exactly at the lateness limit.
            return df.withWatermark(
                "ts", _format_interval(self.lateness + timedelta(seconds=1))
            )

        ts, max_ts = F.col("ts"), utc.max_timestamp()
        watermark_branch = add_watermark(arrival_times).filter(ts > max_ts)
        combined = (
            add_watermark(event_rows)
            .filter(ts < max_ts)
            .unionByName(watermark_branch, allowMissingColumns=True)
        )
        return combined.dropDuplicates(["seq", "ts"])

    def _check_order(self, batch: DataFrame, step: int) -> None:
        snapshot = self._frontiers.read(before=step)
        previous_watermark = (
            -utc.FOREVER_MICROS if snapshot is None else snapshot.first().frontier
        )
        behind_watermark = self.timely(batch).filter(
            F.unix_micros("ts") < previous_watermark
        )
        if snapshot is not None and not behind_watermark.isEmpty():
            seen = self._arrivals.lookup(behind_watermark, step)
            self.out_of_order.commit(
                behind_watermark.join(seen, "seq", "left_anti").distinct(), step
            )
        self._arrivals.commit(batch.select("seq"), step)
        self._frontiers.commit(
            create_local_df(
                self.spark,
                [(max(previous_watermark, self.frontier(batch)),)],
                "frontier bigint",
            ),
            step,
        )


class PartnerVolume(Monitor):
    """Maintains the `hourly_volume` table: row counts and amounts per hour, partner and kind."""

    schema = (
        "hour_start timestamp, partner_id bigint, kind string, "
        f"partner_name string, row_count bigint, amount {MONEY_TYPE}"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        partners: DataFrame,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, lateness)
        self.partners = partners
        self.volume = KeyedTable(
            spark, f"{output}/hourly_volume", ["hour_start", "partner_id", "kind"]
        )

    def main_table(self) -> KeyedTable:
        return self.volume

    def watch(self) -> Flow:
        hourly_volume = (
            self.events(F.lit(True), "partner_id", "kind", "amount")
            .groupBy(F.window("ts", "1 hour"), "partner_id", "kind")
            .agg(
                F.count("*").alias("row_count"),
                money_sum("amount", F.col("amount") > 0).alias("amount"),
            )
            .join(self.partners, "partner_id", "left")
            .selectExpr(
                "window.start AS hour_start",
                "partner_id",
                "kind",
                "partner_name",
                "row_count",
                "amount",
            )
        )
        return Flow(
            "volume",
            hourly_volume,
            _make_idempotent_sink(self.volume, self.volume.upsert),
            "update",
        )


class FastDisputes(Monitor):
    """Appends to `alerts` each deposit-dispute pair where the dispute follows the deposit by at most `within`."""

    schema = (
        "dispute_seq bigint, deposit_seq bigint, client bigint, tx bigint, "
        f"amount {MONEY_TYPE}, deposited_at timestamp, disputed_at timestamp"
    )

    # This format keeps join state in one state store per partition instead of four.
    settings = {**Monitor.settings, "spark.sql.streaming.join.stateFormatVersion": "3"}

    # Deposits with the same ID and period are salted across this many state partitions. Disputes are replicated to all.
    SALTS = 4

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        within: timedelta = timedelta(hours=72),
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, lateness)
        self.within = within
        self.alerts = AppendTable(spark, f"{output}/alerts")

    def main_table(self) -> AppendTable:
        return self.alerts

    def watch(self) -> Flow:
        """Join on the ID, a salt and a time bucket of length `within`, so that only rows close in time are compared."""
        period = utc.floor_div(
            F.unix_micros("ts"), max(1, utc.duration_to_micros(self.within))
        )
        deposits = (
            self.events(
                is_kind("deposit") & (F.col("amount") > 0), "client", "tx", "amount"
            )
            .withColumns(
                {"period": period, "salt": F.pmod(F.hash("seq"), F.lit(self.SALTS))}
            )
            .withColumnsRenamed({"seq": "deposit_seq", "ts": "deposited_at"})
        )
        disputes = (
            self.events(is_kind("dispute"), "client", "tx")
            .withColumn("period", F.explode(F.array(period - 1, period)))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(self.SALTS - 1))))
            .withColumnsRenamed({"seq": "dispute_seq", "ts": "disputed_at"})
        )
        key_conditions = [
            F.expr(f"deposit.{key} = dispute.{key}")
            for key in ("client", "tx", "period", "salt")
        ]
        time_range_condition = f"disputed_at >= deposited_at AND disputed_at <= deposited_at + INTERVAL {_format_interval(self.within)}"
        pairs = deposits.alias("deposit").join(
            disputes.alias("dispute"), [*key_conditions, F.expr(time_range_condition)]
        )
        columns = (
            "dispute_seq",
            "deposit_seq",
            "deposit.client",
            "deposit.tx",
            "amount",
            "deposited_at",
            "disputed_at",
        )
        return Flow(
            "pairs",
            pairs.select(*columns),
            _make_idempotent_sink(self.alerts, self.alerts.commit),
        )


class ClientSessions(Monitor):
    """Sessionizes each client's deposits and withdrawals, and appends closed sessions to `sessions`.

    Rows are buffered in a queue until its watermark guarantees that no earlier row can arrive.
    Sessions that later rows may still extend are stored in the `open_sessions` table.
    """

    schema = (
        "client bigint, started_at timestamp, ended_at timestamp, "
        f"deposits bigint, withdrawals bigint, deposited {MONEY_TYPE}, withdrawn {MONEY_TYPE}"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output, lateness)
        self.gap = gap
        self.sessions = AppendTable(spark, f"{output}/sessions")
        self.queue = HoldQueue(spark, output)
        self.open_sessions = SnapshotTable(spark, f"{output}/open_sessions")

    def main_table(self) -> AppendTable:
        return self.sessions

    def close(self) -> None:
        """Advance the watermark to its maximum, closing every session. No further input can be processed."""
        if drained := self.queue.drain():
            self._extend(*drained)

    def watch(self) -> Flow:
        return Flow("sessions", self.feed(), self._handle)

    def _handle(self, batch: DataFrame, step: int) -> None:
        """Sessionize a batch. Duplicates share a timestamp, so they are released together or fall behind the watermark."""
        is_in_order = F.unix_micros("ts") >= self.queue.progress(step).frontier
        transfers = self.timely(batch).filter(is_kind(*TRANSFER_KINDS) & is_in_order)
        new_rows = transfers.select(
            "seq", F.col("ts").alias("effective_at"), "client", "kind", "amount"
        )
        self._extend(self.queue.advance(new_rows, self.frontier(batch), step), step)

    def _extend(self, due_rows: DataFrame, step: int) -> None:
        """Merge rows released from the queue into the open sessions, and append the sessions that are now closed."""
        bursts = _aggregate_bursts(due_rows.distinct(), self.gap)
        open_sessions = self.open_sessions.read(before=step)
        watermark = self.queue.progress(before=step + 1).frontier
        is_closed = (
            F.unix_micros("ended_at") + utc.duration_to_micros(self.gap) < watermark
        )
        with Scratch(self.spark) as scratch:
            sessions = scratch.stage(
                _merge_bursts_into_sessions(
                    bursts if open_sessions is None else bursts.union(open_sessions),
                    self.gap,
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.open_sessions.commit(sessions.filter(~is_closed), step),
                lambda: self.sessions.commit(sessions.filter(is_closed), step),
            )


def _aggregate_bursts(transfers: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate transfers by client and time bucket of length `gap`. A bucket's rows always share a session."""
    period = utc.floor_div(
        F.unix_micros("effective_at"), max(1, utc.duration_to_micros(gap))
    )
    is_positive = F.col("amount") > 0
    return (
        transfers.groupBy("client", period.alias("period"))
        .agg(
            F.min("effective_at").alias("started_at"),
            F.max("effective_at").alias("ended_at"),
            F.count_if(is_kind("deposit")).alias("deposits"),
            F.count_if(is_kind("withdraw")).alias("withdrawals"),
            money_sum("amount", is_kind("deposit") & is_positive).alias("deposited"),
            money_sum("amount", is_kind("withdraw") & is_positive).alias("withdrawn"),
        )
        .drop("period")
    )


def _merge_bursts_into_sessions(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge non-overlapping bursts into sessions. Even a hot client has at most one new burst per time bucket."""
    client_window = Window.partitionBy("client").orderBy("started_at")
    exceeds_gap = utc.micros_between(
        F.lag("ended_at").over(client_window), "started_at"
    ) > utc.duration_to_micros(gap)
    return (
        bursts.withColumn("after_gap", exceeds_gap)
        .withColumn(
            "session",
            F.count_if("after_gap").over(
                client_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("client", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("deposits", "withdrawals")),
            *(money_sum(name).alias(name) for name in ("deposited", "withdrawn")),
        )
        .drop("session")
    )


def _make_idempotent_sink(
    table: Table, write: Callable[[DataFrame, int], object]
) -> Callable[[DataFrame, int], None]:
    """Return a sink that writes each step once. Retried batches are still evaluated so that operators commit state."""

    def write_batch(batch: DataFrame, step: int) -> None:
        if step in table.commits():
            batch.write.format("noop").mode("append").save()
        else:
            write(batch, step)

    return write_batch


def _format_interval(duration: timedelta) -> str:
    return f"{utc.duration_to_micros(duration)} microseconds"


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by `seq` up front, since streaming `dropDuplicates` shuffles every duplicate."""

    def deduplicate_by_seq(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["seq"].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_by_seq, df.schema)
