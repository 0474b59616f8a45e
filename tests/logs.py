"""Helpers for building small transaction logs. All clients, IDs and amounts are synthetic."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.inputs import SCHEMAS

START = datetime(2025, 1, 1, tzinfo=UTC)
CLEAN_SCHEMA = "seq bigint, ts timestamp, kind string, client bigint, tx bigint, amount decimal(28,4)"
KIND_BY_LETTER = {
    "d": "deposit",
    "w": "withdraw",
    "x": "dispute",
    "r": "resolve",
    "c": "chargeback",
}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from dicts. `schema` is a DDL string or an input table name."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a DataFrame from dicts. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_records(rows: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as timezone-aware datetimes."""
    return rows.toArrow().to_pylist()


def parse_shorthand(
    text: str, client: int = 1, unit: timedelta = timedelta(hours=1)
) -> list[dict]:
    """Parse tokens such as `d1:10`, `w2:4@3` and `x1@5>9` into raw feed rows.

    Each token is a letter for the transaction kind and a transaction ID, optionally followed by
    `:amount`, `@event time` and `>arrival time`.
    """
    rows = []
    for position, token in enumerate(text.split(), 1):
        letter, tx, amount, event_offset, arrival_offset = re.fullmatch(
            r"(\w)(\d+)(?::([^@]+))?(?:@(\d+))?(?:>(\d+))?", token
        ).groups()
        rows.append(
            {
                "seq": client * 1000 + position,
                "ts": START + int(event_offset or 0) * unit,
                "received_at": START + int(arrival_offset or event_offset or 0) * unit,
                "partner_id": 1,
                "type": KIND_BY_LETTER[letter],
                "client": client,
                "tx": int(tx),
                "amount": amount,
            }
        )
    return rows


def random_log(
    seed: int, size: int, chargebacks: float = 0.01, ids: int = 150
) -> list[dict]:
    """Generate cleansed rows with ID collisions and frequent insufficient funds, skewed so client 1 has about half."""
    rng = random.Random(seed)
    rows = []
    for seq in range(size):
        kind = rng.choices(
            list(KIND_BY_LETTER.values()), [0.3, 0.45, 0.1, 0.14, chargebacks]
        )[0]
        amount = Decimal(rng.choice([-1, 0, *range(1, 12)])) / rng.choice([1, 1, 8])
        rows.append(
            {
                "seq": seq,
                "ts": START + timedelta(hours=seq // 3 - rng.choice([0, 0, 0, 5, 40])),
                "kind": kind,
                "client": rng.choice([1, rng.choice([2, rng.randrange(3, 12)])]),
                "tx": rng.choice([0, *rng.sample(range(ids), 7)]),
                "amount": amount if kind in ("deposit", "withdraw") else None,
            }
        )
    return rows


def sort_by_effective_time(rows: list[dict], hold: timedelta) -> list[dict]:
    """Sort cleansed rows by effective time, delaying withdrawals by `hold`, and add `effective_at`."""
    delays = [hold if row["kind"] == "withdraw" else timedelta(0) for row in rows]
    keyed_rows = [
        ((row["ts"] + delay, not delay, row["seq"]), row)
        for row, delay in zip(rows, delays)
    ]
    return [
        {**row, "effective_at": key[0]}
        for key, row in sorted(keyed_rows, key=lambda pair: pair[0])
    ]


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the physical plan has no Generate (parsing), Join or Aggregate node to recompute."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return not re.search("Generate|Join|Aggregate", plan.getvalue())
