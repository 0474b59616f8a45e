"""Small edge-case input tables with many ties, duplicates, nulls and invalid values.

All data is synthetic, and many of the strings are intentionally malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.logs import make_arrow_table

FIRST_DAY = datetime(2025, 3, 20, tzinfo=UTC)
HALF_HOUR = timedelta(minutes=30)

TYPE_WEIGHTS = {
    "deposit": 30,
    "withdraw": 36,
    "dispute": 14,
    "resolve": 8,
    "chargeback": 3,
    "withdrawal": 2,
}
EDGE_CASE_TYPES = [
    "\u3000deposit\t",
    " withdraw",
    "Deposit",
    "deposit\u200b",
    "fee",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-3",
    "+4.",
    ".5",
    "1_0.2_5",
    "_1",
    "\u00a07 ",
    "1e1",
    "1,5",
    "NaN",
    "2.00005",
    "2.00015",
    "0.00005",
    "-0.00009",
    "3.000050000000000001",
    "1.1234567890123456789",
]
HUGE_AMOUNT = "31415926535897932384.62645"
ALIASES = {
    "withdrawal": "withdraw",
    "Deposit": "withdrawal",
    "fee": None,
    "dispute": "deposit",
}
HEADERS = [
    '"type",client,"tx",amount',
    "\ufefftype,client,tx,amount",
    " \n\ntype,client,tx,amount",
]
BAD_HEADERS = [
    "type,tx,client,amount",
    "type,client,tx",
    "type,client,tx,amount,tx",
    "type, client,tx,amount",
    "\t",
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "type,client,tx,amount",
    "dispute,1,1",
    "deposit,1,1,1,1",
    ",,,",
    '"a""b",1,2,"1,5"',
    "a\rb",
]
EDGE_CASE_KEYS = [
    "007",
    "+1",
    " 2\t",
    "-1",
    "1.0",
    "",
    '""',
    "9223372036854775807",
    "9223372036854775808",
    "\u0661",
]


def write(output_dir: Path, seed: int = 0) -> str:
    """Generate all input tables, write them to `output_dir` and return its path."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    tables = {
        "payment_feed": feed,
        "partner_files": _generate_files(rng, feed),
        "account_exports": _generate_exports(rng),
        "balance_inquiries": _generate_inquiries(rng, feed),
        "partners": [
            {
                "partner_id": partner_id,
                "partner_name": name,
                "dispute_window_ms": window,
            }
            for partner_id, name, window in [
                (1, "Twin", 0),
                (2, "Twin", 3_600_000),
                (3, None, None),
                (4, "Odd", -5),
            ]
        ],
        "type_aliases": [
            {"spelling": alias, "kind": kind} for alias, kind in ALIASES.items()
        ],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given input tables to `output_dir` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate bursts of rows around quarter end and after idle months, with timestamps that hit every boundary."""
    rows = []
    for _ in range(1200):
        client = rng.choice([1, 1, 1, 2, *rng.sample(range(3, 30), 3)])
        kind = rng.choices(list(TYPE_WEIGHTS), list(TYPE_WEIGHTS.values()))[0]
        day = FIRST_DAY + timedelta(
            days=rng.choice([0, *range(8, 15), 30, 41, 42, 110])
        )
        ts = day + HALF_HOUR * rng.randrange(4)
        delay = timedelta(
            hours=rng.choice([0] * 12 + [1, 24, 25, 48, 49, 700, -3, -900])
        )
        if kind == "chargeback" and client == 1 and ts < FIRST_DAY + timedelta(days=42):
            kind = "resolve"
        edge_case_amounts = (
            EDGE_CASE_AMOUNTS if client < 3 else [*EDGE_CASE_AMOUNTS, HUGE_AMOUNT]
        )
        tx_id = client * 100 + rng.randrange(80 if client == 1 else 8)
        rows.append(
            {
                "ts": ts,
                "received_at": ts + delay,
                "partner_id": rng.choice([1, 2, 3, 4, 5, None]),
                "type": _maybe_edge_case(rng, kind, EDGE_CASE_TYPES),
                "client": _maybe_edge_case(rng, client, [None, -1, 2**40, 99]),
                "tx": _maybe_edge_case(
                    rng,
                    tx_id,
                    [None, -1, 0 if client < 4 else 2**60 + client // 2, tx_id + 100],
                ),
                "amount": _maybe_edge_case(
                    rng, str(rng.randrange(1, 40) / 4), edge_case_amounts, 0.15
                ),
            }
        )
    rows.sort(key=lambda row: row["received_at"])
    rows = [{**row, "seq": 7 * index - 50} for index, row in enumerate(rows)]
    rows += rng.choices(rows, k=60) + [rows[100]] * 40
    rng.shuffle(rows)
    return rows


def _generate_files(rng: random.Random, feed: list[dict]) -> list[dict]:
    def format_csv_line(row: dict) -> str:
        keys = [
            _maybe_edge_case(rng, row[name], EDGE_CASE_KEYS, 0.02)
            for name in ("client", "tx")
        ]
        fields = [
            "" if value is None else str(value)
            for value in (row["type"], *keys, row["amount"])
        ]
        quoted = rng.random() < 0.2
        return ",".join(
            '"' + field.replace('"', '""') + '"' if quoted else field
            for field in fields
        )

    contents = [
        None,
        "",
        "type,client,tx,amount",
        "type,client,tx,amount\r\ndeposit,1,1,5\r\ndispute,1,1,\r",
    ]
    eligible_rows = [
        row for row in feed if row["client"] in (1, 2, 3, 4) and (row["tx"] or 0) > 0
    ]
    for _ in range(36):
        header = _maybe_edge_case(rng, rng.choice(HEADERS), BAD_HEADERS, 0.2)
        sampled_rows = rng.sample(eligible_rows, rng.choice([3, 8, 50]))
        lines = [
            _maybe_edge_case(rng, format_csv_line(row), EDGE_CASE_LINES, 0.03)
            for row in sampled_rows
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        contents.append(
            line_ending.join([header, *lines]) + rng.choice(["", line_ending])
        )
    contents += contents[:8]
    return [
        {
            "file_id": file_id,
            "partner_id": rng.choice([1, 2, None]),
            "connection_id": rng.choice([1, 1, 1, 2]),
            "file_seq": rng.choice([None, -1, 0, *range(1, 25)]),
            "file_name": "same name.csv",
            "landed_at": FIRST_DAY
            + timedelta(days=rng.choice([0, 12, 30]), milliseconds=rng.randrange(3)),
            "content": content,
        }
        for file_id, content in zip(rng.sample(range(-5, 200), len(contents)), contents)
    ]


def _generate_exports(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in range(160):
        available = rng.choice([0, 5, -2])
        held = rng.choice([0, 0, 0, 3, 3, -1])
        balances = {"available": available, "held": held, "total": available + held}
        formatted = {
            name: rng.choice(["{}", "{}.0000", " {}.000000 "]).format(value)
            for name, value in balances.items()
        }
        rows.append(
            {
                "row_id": row_id,
                "exported_at": datetime(
                    2024, rng.choice([8, 9, 11, 12]), 1, tzinfo=UTC
                ),
                "client": _maybe_edge_case(rng, rng.randrange(15, 40), [None, -1]),
                **{
                    name: _maybe_edge_case(rng, text, [*EDGE_CASE_AMOUNTS, HUGE_AMOUNT])
                    for name, text in formatted.items()
                },
                "locked": rng.choice([False] * 6 + [True, True, None]),
            }
        )
    hot_client_row = {
        **rows[0],
        "row_id": 160,
        "client": 1,
        "available": "50",
        "held": "1",
        "total": "51",
        "locked": False,
    }
    invalid_export_row = {
        **rows[0],
        "row_id": 161,
        "exported_at": datetime(2024, 10, 1, tzinfo=UTC),
        "client": None,
    }
    return [*rows, hot_client_row, invalid_export_row]


def _generate_inquiries(rng: random.Random, feed: list[dict]) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(microseconds=-1),
        timedelta(days=-400),
        timedelta(days=400),
    ]
    return [
        {
            "inquiry_id": inquiry_id,
            "client": row["client"],
            "as_of": _maybe_edge_case(rng, row["ts"] + rng.choice(offsets), [None]),
        }
        for inquiry_id, row in enumerate(rng.choices(feed, k=200))
    ]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default
