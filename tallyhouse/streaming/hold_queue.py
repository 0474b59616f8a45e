"""A queue that buffers rows until no earlier row can arrive.

Each row is written once, in the step in which it arrives, however long it is buffered. A monotonic
watermark (`frontier`) alone determines which rows have been released. Timestamps here are in microseconds.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.utc import FOREVER_MICROS
from tallyhouse.session import create_local_df
from tallyhouse.sources.tables import AppendTable, SnapshotTable


class QueueProgress(NamedTuple):
    """Queue state after a step.

    Rows effective before the watermark `frontier` have been released. `latest` maps a step to the maximum
    `effective_at` of its rows, for this step and each earlier step that still had pending rows.
    """

    frontier: int
    latest: dict[int, int]

    @property
    def waiting(self) -> dict[int, int]:
        """The entries of `latest` for steps that still have pending rows."""
        return {
            step: max_effective_at
            for step, max_effective_at in self.latest.items()
            if max_effective_at >= self.frontier
        }

    @property
    def last_effective(self) -> int:
        """The maximum `effective_at` across all steps in `latest`."""
        return max(self.latest.values(), default=-FOREVER_MICROS)


class HoldQueue:
    """A persistent queue backed by the `queue` and `queue_progress` tables."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.rows = AppendTable(spark, f"{output}/queue")
        self.marks = SnapshotTable(spark, f"{output}/queue_progress")

    def progress(self, before: int | None = None) -> QueueProgress:
        """Return the queue state after the latest step, or after the latest step earlier than `before`."""
        snapshot = self.marks.read(before)
        return (
            QueueProgress(-FOREVER_MICROS, {})
            if snapshot is None
            else QueueProgress(*snapshot.first())
        )

    def advance(self, new_rows: DataFrame, watermark: int, step: int) -> DataFrame:
        """Enqueue `new_rows` and release the rows whose `effective_at` is before `watermark`."""
        previous = self.progress(step)
        self.rows.commit(new_rows.sortWithinPartitions("effective_at"), step)
        queued = self.rows.read_commit(step)
        current = QueueProgress(
            max(watermark, previous.frontier),
            {**previous.waiting, step: get_max_timestamp(queued, "effective_at")},
        )
        self.marks.commit(
            create_local_df(
                self.spark, [current], "frontier bigint, latest map<bigint, bigint>"
            ),
            step,
        )
        if previous.waiting:
            queued = queued.unionByName(self._waiting_rows(previous))
        return queued.filter(_effective_before(current.frontier))

    def has_due(self, watermark: int, step: int) -> bool:
        """Return whether advancing to `watermark` would release any row that is already queued."""
        previous = self.progress(step)
        return (
            bool(previous.waiting)
            and not self._waiting_rows(previous)
            .filter(_effective_before(watermark))
            .isEmpty()
        )

    def drain(self) -> tuple[DataFrame, int] | None:
        """Release all pending rows in the odd-numbered step after the last micro-batch. Return None if no batch ran."""
        last_step = max(self.marks.commits(), default=None)
        if last_step is None:
            return None
        step = last_step | 1
        return (
            self.advance(
                self.rows.read_commit(last_step).limit(0), FOREVER_MICROS, step
            ),
            step,
        )

    def _waiting_rows(self, progress: QueueProgress) -> DataFrame:
        return self.rows.read_commit(*progress.waiting).filter(
            ~_effective_before(progress.frontier)
        )


def get_max_timestamp(df: DataFrame, column: str) -> int:
    """Return the maximum of a timestamp column in microseconds, or `-FOREVER_MICROS` if there are no rows."""
    return df.agg(
        F.coalesce(F.max(F.unix_micros(column)), F.lit(-FOREVER_MICROS))
    ).first()[0]


def _effective_before(watermark: int) -> Column:
    return F.col("effective_at") < F.timestamp_micros(F.lit(watermark))
