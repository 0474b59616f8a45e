"""Sequential withdrawal scan, the only ledger step that cannot be expressed as a window function.

Whether a withdrawal is paid depends on which earlier ones were paid: rejecting one can leave funds
for a later, smaller one. This scan tracks the running total over Arrow batches using exact integers.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

SCAN_INPUT_COLUMNS = ["request", "retry", "tx", "amount", "funds"]
NO_REQUEST, PAID, REFUSED, DUPLICATE = range(4)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_requests(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append `verdict` and `spent`, the group's cumulative payouts, to each row.

    Rows must be sorted and contiguous per account or slice, as identified by the `group` columns.
    `request` flags a withdrawal to evaluate, `retry` flags one whose `tx` was requested before, and
    `funds` is the available balance before subtracting the group's payouts.
    """
    spent, unpaid_tx_ids, last_key = 0, set(), None
    for batch in filter(len, batches):
        keys = batch.select(group)
        start_mask = _group_start_mask(keys, last_key)
        last_key = keys[-1:].to_pylist()
        scan_mask = start_mask | _to_bool_array(batch["request"])
        scan_rows = batch.select(SCAN_INPUT_COLUMNS).filter(scan_mask)
        verdicts, running_totals = [], [spent]
        for is_group_start, is_request, is_retry, tx, amount, funds in zip(
            start_mask[scan_mask].tolist(),
            _to_bool_array(scan_rows["request"]).tolist(),
            _to_bool_array(scan_rows["retry"]).tolist(),
            scan_rows["tx"].fill_null(0).to_numpy().tolist(),
            _decimals_to_scaled_ints(scan_rows["amount"]),
            _decimals_to_scaled_ints(scan_rows["funds"]),
        ):
            if is_group_start:
                spent, unpaid_tx_ids = 0, set()
            if not is_request:
                verdict = NO_REQUEST
            elif is_retry and tx not in unpaid_tx_ids:
                verdict = DUPLICATE
            elif 0 < amount <= funds - spent:
                verdict = PAID
                spent += amount
                unpaid_tx_ids.discard(tx)
            else:
                verdict = REFUSED
                unpaid_tx_ids.add(tx)
            verdicts.append(verdict)
            running_totals.append(spent)

        batch_verdicts = np.full(len(scan_mask), NO_REQUEST, np.int8)
        batch_verdicts[scan_mask] = verdicts
        batch_totals = _scaled_ints_to_decimals(running_totals).take(
            np.cumsum(scan_mask)
        )
        yield batch.append_column("verdict", pa.array(batch_verdicts)).append_column(
            "spent", batch_totals
        )


def scan_to_ends(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Run `scan_requests` and keep only the last row of each group in each batch."""
    for batch in scan_requests(batches, group):
        yield batch.filter(np.roll(_group_start_mask(batch.select(group), None), -1))


def _group_start_mask(keys: pa.RecordBatch, last_key: list[dict] | None) -> np.ndarray:
    key_changed = np.any(
        [
            _to_bool_array(pc.not_equal(column[1:], column[:-1]))
            for column in keys.columns
        ],
        axis=0,
    )
    return np.concatenate([[keys[:1].to_pylist() != last_key], key_changed])


def _to_bool_array(column: pa.BooleanArray) -> np.ndarray:
    return column.fill_null(False).to_numpy(zero_copy_only=False)


def _decimals_to_scaled_ints(column: pa.Decimal128Array) -> list[int]:
    """Convert scale-4 decimals to integer ten-thousandths, much faster than using `decimal.Decimal`."""
    word_pairs = np.frombuffer(
        column.buffers()[1], "<u8,<i8", len(column), column.offset * 16
    )
    return [low + (high << 64) for low, high in word_pairs.tolist()]


def _scaled_ints_to_decimals(units: list[int]) -> pa.Decimal128Array:
    packed = b"".join(value.to_bytes(16, "little", signed=True) for value in units)
    return pa.Array.from_buffers(
        pa.decimal128(38, 4), len(units), [None, pa.py_buffer(packed)]
    )
