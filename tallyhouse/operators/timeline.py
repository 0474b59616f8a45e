"""Skew-aware running aggregates over each key's ordered rows.

A window function puts all rows of a key in one task, and adaptive execution cannot split it. So
`apply_per_key` first detects hot keys, which exceed one task's share of the rows. Regular keys use
plain windows over a single shuffle. Hot keys are range-partitioned into consecutive slices; each
slice is windowed independently and then merged with the aggregate of the preceding slices. Both
paths give the same exact result, so the choice only affects performance.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.session import input_bytes, shuffle_partitions
from tallyhouse.sources.scratch import Scratch, stage

SLICE = "slice"

# A key with fewer rows than this is never worth slicing, however small the rest of the input is.
MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Use one slice per core, adding more only to keep each within this multiple of `minSliceRows`.
_LARGEST_SLICE_FACTOR = 40

# Rows sampled per `minSliceRows` input rows to estimate key sizes, which is accurate to about 5%.
_PROBES_PER_SLICE = 400

# Inputs smaller than `minSliceRows` times this many bytes fit easily in one task and skip sampling.
_BYTES_PER_ROW = 100

# Target task size, measured in stored input bytes, when rows fan out after the shuffle.
_FANNED_OUT_TASK_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` over a key's ordered rows. Nulls are ignored."""

    method: str
    value: Column
    inclusive: bool = True

    def before(self) -> "Running":
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, inclusive=False)

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate expression over an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        if self.method == "sum":
            return F.coalesce(F.sum(self.value).over(frame), F.lit(0))
        if self.method == "max":
            return F.max(self.value).over(frame)
        agg_func = F.first if self.method == "first" else F.last
        return agg_func(self.value, ignorenulls=True).over(frame)

    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate expression for a whole group ordered by `sort_key`."""
        if self.method in ("sum", "max"):
            return F.call_function(self.method, self.value)
        agg_func = F.min_by if self.method == "first" else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two consecutive row ranges."""
        if self.method == "sum":
            return F.coalesce(earlier, F.lit(0)) + later
        if self.method == "max":
            return F.greatest(earlier, later)
        return (
            F.coalesce(earlier, later)
            if self.method == "first"
            else F.coalesce(later, earlier)
        )


def total(value: Column) -> Running:
    """Return a running sum that starts at zero."""
    return Running("sum", value)


def count(condition: Column | None = None) -> Running:
    """Return a running row count, optionally limited to rows matching `condition`."""
    return total(F.lit(1) if condition is None else F.when(condition, 1))


def running_max(value: Column) -> Running:
    """Return a running maximum."""
    return Running("max", value)


def first(value: Column) -> Running:
    """Return a running aggregate that keeps the first non-null value."""
    return Running("first", value)


def latest(value: Column) -> Running:
    """Return a running aggregate that keeps the most recent non-null value."""
    return Running("last", value)


class Timeline:
    """Window operations on rows partitioned by key, where each key fits in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.group = list(keys)

    @cached_property
    def place(self) -> Column:
        """The sort key that orders a key's rows, as a single comparable struct."""
        return F.struct(*self.order)

    def window(self, *within: str) -> WindowSpec:
        """Return an ordered window partitioned by the `group` and `within` columns."""
        return Window.partitionBy(*self.group, *within).orderBy(*self.order)

    def accumulate(
        self, df: DataFrame, *within: str, **aggregates: Running
    ) -> DataFrame:
        """Add running aggregates per key, further partitioned by any `within` columns."""
        window = self.window(*within)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def earliest(self, df: DataFrame, **conditions: Column) -> DataFrame:
        """Add a column per condition with the sort key of each key's first matching row, or null."""
        key_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                name: self._earliest(cond).over(key_window)
                for name, cond in conditions.items()
            }
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Return the rows with each `group` contiguous and sorted within a single partition."""
        return df.sortWithinPartitions(*self.group, *self.order)

    def drop_copies(self, df: DataFrame, *within: str) -> DataFrame:
        """Deduplicate on the sort key, reusing the next window's sort to make duplicates adjacent."""
        window = self.window(*within)
        is_duplicate = reduce(
            and_,
            (F.lag(name).over(window).eqNullSafe(F.col(name)) for name in self.order),
        )
        return (
            df.withColumn("is_copy", is_duplicate).filter("NOT is_copy").drop("is_copy")
        )

    def reorder(
        self, df: DataFrame, order: Sequence[str]
    ) -> tuple[DataFrame, "Timeline"]:
        """Return the same rows and a new timeline that sorts each key by `order`."""
        return df, Timeline(self.keys, order)

    def _earliest(self, condition: Column) -> Column:
        return F.min(F.when(condition, self.place))


class SlicedTimeline(Timeline):
    """Timeline for hot keys, whose rows are tagged with a slice id.

    Each operation reads its input twice, once for per-slice aggregates and once for the final rows,
    so it materializes that input first. Only the latest materialized table is kept, so operations
    must be chained, each taking the output of the previous one.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], num_slices: int):
        super().__init__(keys, order)
        self.group = [*keys, SLICE]
        self.slices = num_slices
        self._pinned_in: Scratch | None = None
        self._shuffled_since_pin = True

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize `df` unless it is still cheap to read. This also keeps slice ids stable across retries."""
        if self._shuffled_since_pin:
            previous_scratch, self._pinned_in = self._pinned_in, Scratch(
                df.sparkSession
            )
            df, self._shuffled_since_pin = self._pinned_in.stage(df), False
            if previous_scratch:
                previous_scratch.discard()
        return df

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into roughly equal slices, with ids that increase in sort order."""
        return df.repartitionByRange(self.slices, *self.keys, *self.order).withColumn(
            SLICE, F.spark_partition_id()
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        self._shuffled_since_pin = True
        return super().in_order(df.repartitionById(self.slices, F.col(SLICE)))

    def reorder(
        self, df: DataFrame, order: Sequence[str]
    ) -> tuple[DataFrame, Timeline]:
        df = self.pin(df)
        new_timeline = SlicedTimeline(self.keys, order, self.slices)
        new_timeline._pinned_in = self._pinned_in
        return new_timeline.cut(df), new_timeline

    def accumulate(
        self, df: DataFrame, *within: str, **aggregates: Running
    ) -> DataFrame:
        df = self.pin(df)
        self._shuffled_since_pin = True
        if within and not find_hot_keys(df, [*self.keys, *within]):
            return Timeline(self.keys, self.order).accumulate(df, *within, **aggregates)

        prefix_df = self._carries(df, within, aggregates)
        join_keys = [*self.group, *within]
        if within:
            joined_df = df.join(prefix_df, join_keys, "left")
        else:
            # Safe to broadcast: one row per slice boundary, and no more slices than shuffle partitions.
            joined_df = self.in_order(
                df.join(F.broadcast(prefix_df), join_keys, "left")
            )
        window = self.window(*within)
        prefix = F.col("carried")
        merged_cols = {
            name: agg.merge(prefix[name], agg.over(window))
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(merged_cols).drop("carried")

    def earliest(self, df: DataFrame, **conditions: Column) -> DataFrame:
        df = self.pin(df)
        first_match_cols = (
            self._earliest(cond).alias(name) for name, cond in conditions.items()
        )
        first_match_df = stage(df.groupBy(*self.keys).agg(*first_match_cols))
        # Safe to broadcast: one row per hot key, and fewer hot keys than shuffle partitions.
        return df.join(F.broadcast(first_match_df), self.keys)

    def _carries(
        self, df: DataFrame, within: Sequence[str], aggregates: dict[str, Running]
    ) -> DataFrame:
        """Return the aggregates of all preceding slices as `carried`, for each slice after a key's first."""
        group_cols = [*self.group, *within]
        partial_aggs = (
            agg.summary(self.place).alias(name) for name, agg in aggregates.items()
        )
        window = Window.partitionBy(*self.keys, *within).orderBy(SLICE)
        prefix_aggs = (
            replace(agg, value=F.col(name)).before().over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return (
            df.groupBy(*group_cols)
            .agg(*partial_aggs)
            .select(
                *group_cols,
                F.struct(*prefix_aggs).alias("carried"),
                F.row_number().over(window).alias("slice_no"),
            )
            .filter("slice_no > 1")
            .drop("slice_no")
        )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    distinct: bool = False,
    census: DataFrame | None = None,
    first_within: Sequence[str] = (),
    shares: int | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply `transform` to regular keys with a `Timeline` and to hot keys with a `SlicedTimeline`.

    `order` must be unique within a key; with `distinct`, exact duplicates are dropped first. This
    needs no extra sort if `first_within` matches the `within` of the first aggregates in `transform`.

    Key sizes are estimated eagerly from `census`, which can be any DataFrame that is cheap to read
    and has the key columns with similar row counts per key. If omitted, `df` is staged and used instead.
    See `find_hot_keys` for `shares`.

    If `transform` emits `fan_out` rows per input row, the shuffle size understates the downstream work.
    Tasks are then sized explicitly so they sort in memory, and the long-running hot-key tasks start first.
    """
    spark = df.sparkSession

    def apply_unsliced(subset_df: DataFrame) -> DataFrame:
        partition_args = [_fan_out_task_count(df, fan_out)] if fan_out > 1 else []
        partitioned_df = subset_df.repartition(*partition_args, *keys)
        timeline = Timeline(keys, order)
        return transform(
            (
                timeline.drop_copies(partitioned_df, *first_within)
                if distinct
                else partitioned_df
            ),
            timeline,
        )

    if (
        input_bytes(df if census is None else census)
        < min_slice_rows(spark) * _BYTES_PER_ROW
    ):
        return apply_unsliced(df)
    if census is None:
        df = census = stage(df)
    hot_keys = find_hot_keys(census, keys, shares)
    if not hot_keys:
        return apply_unsliced(df)

    hot_df, regular_df = _split_by_keys(df, hot_keys.select(keys))
    sliced_timeline = SlicedTimeline(
        keys, order, _slice_count(spark, sum(hot_keys["rows"].to_pylist()))
    )
    hot_result = transform(
        sliced_timeline.cut(hot_df.distinct() if distinct else hot_df), sliced_timeline
    ).drop(SLICE)
    regular_result = apply_unsliced(regular_df)
    return (
        hot_result.select(*regular_result.columns).union(regular_result)
        if fan_out > 1
        else regular_result.unionByName(hot_result)
    )


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    census: DataFrame | None = None,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates over each key's ordered rows. See `apply_per_key` for the arguments."""
    return apply_per_key(
        df,
        keys,
        order,
        lambda subset_df, timeline: timeline.accumulate(subset_df, **aggregates),
        distinct,
        census,
    )


def add_global_rank(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based `rank` column over the whole DataFrame sorted by `order`.

    Each range partition is numbered by its own task, and only the partition sizes are collected.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    # The upper bits hold the partition id, and the lower 33 hold the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    numbered_df = stage(
        sorted_df.withColumns({SLICE: F.spark_partition_id(), "rank": row_index + 1})
    )
    partition_sizes = dict(numbered_df.groupBy(SLICE).count().collect())
    offsets = F.lit(
        np.cumsum(
            [
                0,
                *(
                    partition_sizes.get(partition_id, 0)
                    for partition_id in range(num_partitions)
                ),
            ]
        )
    )
    return numbered_df.withColumn(
        "rank", F.get(offsets, F.col(SLICE)) + F.col("rank")
    ).drop(SLICE)


def find_hot_keys(
    census: DataFrame, keys: Sequence[str], shares: int | None = None
) -> pa.Table:
    """Return the keys larger than an average shuffle partition, with their estimated size in `rows`.

    By definition there are always fewer hot keys than shuffle partitions. As in Spark's range
    partitioner, sampling only affects the plan; every row is still processed.
    If `shares` is below the shuffle partition count, a key must exceed `1 / shares` of all rows instead.
    """
    min_rows = min_slice_rows(census.sparkSession)
    num_partitions = shuffle_partitions(census.sparkSession)
    fraction = min(1.0, _PROBES_PER_SLICE / min_rows)
    observation = Observation()
    sample_df = (
        census.select(*keys)
        .sample(fraction, seed=0)
        .observe(observation, F.count("*").alias("count"))
    )
    sizes_df = sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("rows"))
    top_keys = (
        sizes_df.filter(F.col("rows") > min_rows)
        .dropna()
        .orderBy(F.desc("rows"))
        .limit(num_partitions)
        .toArrow()
    )
    if not top_keys:
        return top_keys
    threshold = (
        observation.get["count"]
        / fraction
        / min(num_partitions, shares or num_partitions)
    )
    return top_keys.filter([size > threshold for size in top_keys["rows"].to_pylist()])


def _split_by_keys(df: DataFrame, key_table: pa.Table) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is in `key_table` and all other rows.

    A single integer key uses a filter. Unlike a join, it is pushed down, so each side parses only its own rows.
    """
    keys = key_table.column_names
    if len(keys) == 1 and pa.types.is_integer(key_table[0].type):
        key = F.col(keys[0])
        is_match = key.isin(key_table[0].to_pylist())
        return df.filter(is_match), df.filter(key.isNull() | ~is_match)
    keys_df = F.broadcast(df.sparkSession.createDataFrame(key_table))
    return df.join(keys_df, keys, "left_semi"), df.join(keys_df, keys, "left_anti")


def _fan_out_task_count(df: DataFrame, fan_out: int) -> int:
    spark = df.sparkSession
    target = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes(df) * fan_out / _FANNED_OUT_TASK_BYTES),
    )
    return min(target, shuffle_partitions(spark) * fan_out)


def _slice_count(spark: SparkSession, num_rows: float) -> int:
    max_slices = math.ceil(num_rows / min_slice_rows(spark))
    target = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(max_slices / _LARGEST_SLICE_FACTOR),
    )
    return min(target, max_slices, shuffle_partitions(spark))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never sliced."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
