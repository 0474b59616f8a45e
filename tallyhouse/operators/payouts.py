"""Evaluate withdrawals for whole accounts and for skewed accounts that are split into slices.

A chunk of an account's history (the `stretch` column) can be evaluated independently given two inputs:
the total paid out before it, and which of its retries repeat an unpaid request. All chunks are first
scanned speculatively, in parallel, from estimated inputs. One pass is often enough, because the
verdicts of a well-funded chunk do not depend on earlier payouts.

If an estimate affected the result, each further pass rescans the account's first stale chunk, whose inputs
are by then exact, making its result final. Later chunks are included through a lookahead that grows only
while it succeeds and has a fixed budget. The total is at most three scans per chunk, and the result is exact.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from decimal import Decimal, localcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, StructField, StructType

from tallyhouse.functions.money import MONEY_QUANTUM
from tallyhouse.operators.payout_scan import (
    NO_REQUEST,
    PAID,
    REFUSED,
    SCAN_INPUT_COLUMNS,
    scan_requests,
    scan_to_ends,
)
from tallyhouse.operators.timeline import (
    SLICE,
    SlicedTimeline,
    Timeline,
    min_slice_rows,
    total,
)
from tallyhouse.session import create_local_df
from tallyhouse.sources.scratch import Scratch, stage

_SUM_TYPE = DecimalType(38, 4)

# Each pass reads only withdrawal rows, which are few and narrow, so consecutive slices are grouped into chunks.
# The target number of requests per chunk is this multiple of `minSliceRows`.
_CHUNK_FACTOR = 20

# An account's key column values, followed by a chunk id.
ChunkKey = tuple


class SpeculativeScan(NamedTuple):
    """A chunk's scan result: it pays out `paid`, provided that prior payouts total between `low` and `high`."""

    paid: Decimal = Decimal(0)
    low: Decimal | None = None
    high: Decimal | None = None

    def nearest_start(self, spent: Decimal) -> Decimal:
        """Clamp `spent` to the range of prior payout totals for which this scan is valid."""
        if self.low is not None and spent < self.low:
            return self.low
        return spent if self.high is None else min(spent, self.high)


def decide_withdrawals(
    rows: DataFrame, timeline: Timeline, *columns: str, has_requests: bool = True
) -> DataFrame:
    """Return each row's `verdict` and resulting `available` balance, with `amount` and any of `columns` present.

    `rows` must have `tx`, `amount`, `request`, `retry` and `funds` (see `scan_requests`). If `has_requests`
    is false, nothing is paid out, so the scan is skipped and `available` equals `funds`.
    """
    if not has_requests:
        return rows.withColumns(
            {"verdict": F.lit(NO_REQUEST).cast(ByteType()), "available": F.col("funds")}
        )
    return _scan(
        _prepare_scan_input(rows, timeline, columns), timeline.group
    ).withColumn("available", F.expr("funds - spent"))


def compute_closing_rows(
    rows: DataFrame, timeline: Timeline, *columns: str
) -> DataFrame:
    """Return the account key, `available` and `columns` for a few rows per account, including its last row.

    Transferring rows to and from Python costs more than the scan, so this is much cheaper than `decide_withdrawals`.
    """
    last_rows_df = _scan(
        _prepare_scan_input(rows, timeline, columns), timeline.group, scan_to_ends
    )
    return last_rows_df.selectExpr(
        *timeline.keys, "funds - spent AS available", *columns
    )


def _prepare_scan_input(
    rows: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    if isinstance(timeline, SlicedTimeline):
        rows = _independent_slices(timeline.pin(rows), timeline)
    required_columns = {*timeline.group, *SCAN_INPUT_COLUMNS, *columns}
    return timeline.in_order(rows).select(
        *(name for name in rows.columns if name in required_columns)
    )


def _scan(
    ordered: DataFrame, group: list[str], scan: Callable = scan_requests
) -> DataFrame:
    schema = StructType(
        [
            *ordered.schema,
            StructField("verdict", ByteType()),
            StructField("spent", _SUM_TYPE),
        ]
    )
    return ordered.mapInArrow(partial(scan, group=group), schema)


def _independent_slices(rows: DataFrame, timeline: SlicedTimeline) -> DataFrame:
    """Adjust `funds` and `retry` so that each slice can be scanned independently.

    Slices are ranges over all skewed accounts combined, so there are fewer than two per shuffle
    partition. This bounds the size of everything collected or broadcast in this module.
    """
    slice_counts_df = stage(
        rows.groupBy(*timeline.group).agg(F.count_if("request").alias("requests"))
    )
    slice_counts = slice_counts_df.collect()
    chunk_by_slice = _assign_slice_groups(
        slice_counts, _CHUNK_FACTOR * min_slice_rows(rows.sparkSession)
    )
    chunk_keys = sorted(
        {(*account, chunk_by_slice[slice_id]) for *account, slice_id, _ in slice_counts}
    )
    with Scratch(rows.sparkSession) as scratch:
        requests_df = _link_next_requests(
            rows, timeline, F.get(F.lit(chunk_by_slice), F.col(SLICE)).alias("stretch")
        )
        # Write one file per chunk so that each pass reads only the chunks it scans.
        staged_df = scratch.stage(
            requests_df.repartitionById(chunk_by_slice[-1] + 1, F.col("stretch"))
        )
        results_df = _MultiPassScanner(staged_df, timeline).until_settled(chunk_keys)

    spent_before = (
        total(F.col("paid"))
        .before()
        .over(Window.partitionBy(*timeline.keys).orderBy(SLICE))
    )
    offsets_df = (
        slice_counts_df.unionByName(results_df, allowMissingColumns=True)
        .groupBy(*timeline.group)
        .agg(F.sum("paid").alias("paid"))
        .select(*timeline.group, spent_before.alias("spent_before"))
    )
    return _apply_scan_results(
        rows.join(F.broadcast(offsets_df), timeline.group), results_df, timeline
    ).drop("spent_before")


def _assign_slice_groups(slice_counts: Sequence[tuple], max_requests: int) -> list[int]:
    """Return the chunk id of each slice, given rows that end in a slice id and its request count."""
    request_counts = [0] * (
        max((slice_id for *_, slice_id, _ in slice_counts), default=0) + 1
    )
    for *_, slice_id, count in slice_counts:
        request_counts[slice_id] += count
    chunk_by_slice, chunk_id, chunk_size = [], 0, 0
    for count in request_counts:
        if chunk_size and chunk_size + count > max_requests:
            chunk_id, chunk_size = chunk_id + 1, 0
        chunk_by_slice.append(chunk_id)
        chunk_size += count
    return chunk_by_slice


def _link_next_requests(
    rows: DataFrame, timeline: SlicedTimeline, chunk_id: Column
) -> DataFrame:
    """Return the withdrawal requests, linking the last one per `tx` and slice to the `next` one for that `tx`, if any."""
    join_keys = [*timeline.keys, *timeline.order]
    requests_df = rows.filter("request").select(
        *join_keys, SLICE, chunk_id, *SCAN_INPUT_COLUMNS
    )
    tx_bounds_df = requests_df.groupBy(*timeline.group, "stretch", "tx").agg(
        F.min(timeline.place).alias("place"), F.max(timeline.place).alias("last")
    )
    next_request = F.lead(F.struct("stretch", "place")).over(
        Window.partitionBy(*timeline.keys, "tx").orderBy(SLICE)
    )
    links_df = tx_bounds_df.select(*timeline.keys, "last.*", next_request.alias("next"))
    return requests_df.join(links_df.filter("next IS NOT NULL"), join_keys, "left")


def _apply_scan_results(
    rows: DataFrame, results_df: DataFrame, timeline: SlicedTimeline
) -> DataFrame:
    """Subtract `spent_before` from `funds`, and clear `retry` on the next request of each unpaid `tx`."""
    reopened_df = results_df.filter("next IS NOT NULL").select(
        *timeline.keys, "next.place.*", F.lit(True).alias("reopened")
    )
    return (
        rows.join(reopened_df, [*timeline.keys, *timeline.order], "left")
        .withColumns(
            {
                "funds": F.expr("funds - spent_before"),
                "retry": F.expr("retry AND reopened IS NULL"),
            }
        )
        .drop("reopened")
    )


class _MultiPassScanner:
    """Scan the withdrawal requests of skewed accounts repeatedly until the results converge.

    The results contain the `SpeculativeScan` fields per slice, plus one row per link to the `next`
    request of a `tx` that the slice left unpaid.
    """

    def __init__(self, requests_df: DataFrame, timeline: SlicedTimeline):
        self.requests = requests_df
        self.timeline = timeline
        self.group = [*timeline.keys, "stretch"]

    def until_settled(self, stretches: list[ChunkKey]) -> DataFrame:
        """Rescan until no chunk is stale, and return the results of each chunk's latest scan."""
        results_df = self.requests.select(
            *self.group, SLICE, "next", F.col("funds").alias("paid")
        ).limit(0)
        pending, invalidated = dict.fromkeys(stretches, Decimal(0)), set()
        lookahead, lookahead_size, lookahead_budget = [], 1, len(stretches)
        while pending:
            previous_df = results_df
            results_df = stage(self._rescan(pending, results_df))
            scans, newly_invalidated = self._digest(results_df, previous_df)
            invalidated = invalidated.difference(pending) | newly_invalidated
            stale = {
                key: spent
                for key, spent in _chain(stretches, scans).items()
                if key in invalidated or scans[key].nearest_start(spent) != spent
            }
            lookahead_size = (
                2 * lookahead_size
                if lookahead and stale.keys().isdisjoint(lookahead)
                else 1
            )
            first_stale = {key[:-1]: key for key in reversed(stale)}
            lookahead = [key for key in stale if key != first_stale[key[:-1]]][
                : min(lookahead_size, lookahead_budget)
            ]
            lookahead_budget -= len(lookahead)
            pending = {key: stale[key] for key in (*first_stale.values(), *lookahead)}
        return results_df

    def _rescan(
        self, spent_before: dict[ChunkKey, Decimal], results_df: DataFrame
    ) -> DataFrame:
        schema = StructType(
            [
                *self.requests.select(*self.group).schema,
                StructField("spent_before", _SUM_TYPE),
            ]
        )
        estimates = [(*key, spent) for key, spent in spent_before.items()]
        offsets_df = F.broadcast(
            create_local_df(self.requests.sparkSession, estimates, schema)
        )
        pending_df = self.requests.filter(
            F.col("stretch").isin(*{key[-1] for key in spent_before})
        )
        sorted_df = (
            _apply_scan_results(
                pending_df.join(offsets_df, self.group),
                results_df.filter("next.stretch > stretch"),
                self.timeline,
            )
            .repartitionById(max(key[-1] for key in spent_before) + 1, F.col("stretch"))
            .sortWithinPartitions(*self.group, *self.timeline.order)
        )

        is_paid = F.col("verdict") == PAID
        is_refused = F.col("verdict") == REFUSED
        amount = F.col("amount")
        max_spent_before = F.expr("spent_before + funds - spent")
        new_results_df = (
            _scan(sorted_df, self.group)
            .groupBy(
                *self.group, SLICE, F.when(is_refused, F.col("next")).alias("next")
            )
            .agg(
                F.sum(F.when(is_paid, amount).otherwise(0)).alias("paid"),
                F.max(
                    F.when(
                        is_refused & (amount > 0),
                        max_spent_before - amount + F.lit(MONEY_QUANTUM),
                    )
                ).alias("low"),
                F.min(F.when(is_paid, max_spent_before)).alias("high"),
            )
        )
        return new_results_df.unionByName(
            results_df.join(offsets_df, self.group, "left_anti"),
            allowMissingColumns=True,
        )

    def _digest(
        self, results_df: DataFrame, previous: DataFrame
    ) -> tuple[dict[ChunkKey, SpeculativeScan], set[ChunkKey]]:
        """Collect each chunk's latest `SpeculativeScan` and the chunks whose reopened retries changed in the last pass."""
        scans_df = results_df.groupBy(*self.group).agg(
            F.struct(F.sum("paid"), F.max("low"), F.min("high")).alias("trial")
        )
        new_links_df, old_links_df = (
            df.filter("next.stretch > stretch").select(*self.timeline.keys, "next.*")
            for df in (results_df, previous)
        )
        changed_df = (
            new_links_df.union(old_links_df)
            .groupBy(*new_links_df.columns)
            .count()
            .filter("count = 1")
            .select(*self.group)
            .distinct()
        )

        scans = defaultdict(SpeculativeScan)
        invalidated = set()
        for *key, scan_fields in scans_df.unionByName(
            changed_df, allowMissingColumns=True
        ).collect():
            if scan_fields is None:
                invalidated.add(tuple(key))
            else:
                scans[tuple(key)] = SpeculativeScan(*scan_fields)
        return scans, invalidated


def _chain(
    stretches: list[ChunkKey], trials: dict[ChunkKey, SpeculativeScan]
) -> dict[ChunkKey, Decimal]:
    """Return the total paid before each chunk: exact up to an account's first stale scan, estimated after it."""
    spent, spent_before = defaultdict(Decimal), {}
    with localcontext(prec=_SUM_TYPE.precision):
        for key in stretches:
            account, scan = key[:-1], trials[key]
            spent_before[key] = spent[account]
            spent[account] = max(
                spent[account], scan.nearest_start(spent[account]) + scan.paid
            )
    return spent_before
