"""Streaming source for the payment feed, with side tables for rejected and late rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions import utc
from tallyhouse.operators import cleansing
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.tables import IndexedTable
from tallyhouse.streaming.hold_queue import get_max_timestamp
from tallyhouse.streaming.job import StreamJob

LATENESS = timedelta(hours=48)


class FeedJob(StreamJob):
    """A job that streams the feed from Parquet files and writes rejected rows to the `quarantine` table."""

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self.quarantine = IndexedTable(spark, f"{output}/quarantine", ["seq"])

    def feed(self) -> DataFrame:
        """Return a stream of raw rows from the files in the input directory."""
        return self.reader().schema(SCHEMAS["payment_feed"]).parquet(self.inbox)

    def set_aside(self, batch: DataFrame, step: int) -> None:
        """Quarantine the rejected rows of a raw micro-batch."""
        self.quarantine.add_unseen(cleansing.get_rejected_rows(batch), step)


class EventTimeJob(FeedJob):
    """An event-time job over a feed that arrives in `received_at` order.

    A row received more than `lateness` after its `ts` is written to the `too_late` table. The check uses
    only the row itself, so results do not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, inbox, output)
        self.lateness = lateness
        self.too_late = IndexedTable(spark, f"{output}/too_late", ["seq"])

    def timely(self, feed: DataFrame) -> DataFrame:
        """Return the valid rows received within the allowed lateness, including redeliveries."""
        return cleansing.get_valid_deliveries(feed.filter(~self._is_too_late()))

    def frontier(self, batch: DataFrame) -> int:
        """Return the watermark after a raw micro-batch: the earliest event time a future on-time row can have."""
        return get_max_timestamp(batch, "received_at") - utc.duration_to_micros(
            self.lateness
        )

    def set_aside(self, batch: DataFrame, step: int) -> None:
        quarantine_rejected = super().set_aside
        late_rows = cleansing.transactions(batch.filter(self._is_too_late()))
        run_concurrently(
            self.spark,
            lambda: quarantine_rejected(batch, step),
            lambda: self.too_late.add_unseen(late_rows, step),
        )

    def _is_too_late(self) -> Column:
        return utc.micros_between("ts", "received_at") > utc.duration_to_micros(
            self.lateness
        )
