from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators import payouts
from tallyhouse.operators.holds import END_OF_INPUT, NO_HOLD, hold_withdrawals
from tallyhouse.operators.ledger import (
    BALANCE_COLUMNS,
    OpeningState,
    build_claims_journal,
    get_closing_balances,
    feed_journal,
    replay,
)
from tallyhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests import row_by_row
from tests.logs import (
    CLEAN_SCHEMA,
    KIND_BY_LETTER,
    START,
    make_df,
    sort_by_effective_time,
    random_log,
    collect_records,
    parse_shorthand,
)

# Each case is (input rows, final (available, held, locked), rejection reasons by row number).
NO_HOLD_CASES = {
    "a deposit is cut": ("d1:1.00019", ("1.0001", 0, False), {}),
    "withdrawal ties go to even": (
        "d1:10 w2:1.00005 w3:1.00015",
        ("7.9998", 0, False),
        {},
    ),
    "rounding precedes the check": (
        "d1:10 w2:0.00005 w3:0.00006",
        ("9.9999", 0, False),
        {2: "non_positive_amount"},
    ),
    "a refused deposit opens": (
        "d1:0.00009",
        (0, 0, False),
        {1: "non_positive_amount"},
    ),
    "first good deposit wins": (
        "d1:-5 d1:7 d1:9",
        (7, 0, False),
        {1: "non_positive_amount", 3: "duplicate_tx"},
    ),
    "no deposit, no account": ("w1:5 x1", None, {1: "no_account", 2: "no_account"}),
    "the exact balance": ("d1:10 w2:10", (0, 0, False), {}),
    "a retry": (
        "d1:10 w2:20 w2:4 w2:4",
        (6, 0, False),
        {2: "insufficient_funds", 4: "duplicate_tx"},
    ),
    "a paid id outranks a zero": (
        "d1:10 w2:0 w2:4 w2:0",
        (6, 0, False),
        {2: "non_positive_amount", 4: "duplicate_tx"},
    ),
    "a retry from before the opening": (
        "w2:4 d1:10 w2:4",
        (6, 0, False),
        {1: "no_account"},
    ),
    "separate id spaces": ("d1:10 w1:3", (7, 0, False), {}),
    "a refusal lets the next through": (
        "d1:10 w2:7 w3:5 w4:3",
        (0, 0, False),
        {3: "insufficient_funds"},
    ),
    "withdrawals cannot be disputed": (
        "d1:10 w2:4 x2",
        (6, 0, False),
        {3: "unknown_deposit"},
    ),
    "an early dispute": (
        "x1 d1:10 r1 c1",
        (10, 0, False),
        {1: "no_account", 3: "not_disputed", 4: "not_disputed"},
    ),
    "a repeated dispute": ("d1:10 x1 x1", (0, 10, False), {3: "already_disputed"}),
    "a dispute's amount is ignored": ("d1:10 x1:3", (0, 10, False), {}),
    "no chargeback after a resolve": (
        "d1:10 x1 r1 c1",
        (10, 0, False),
        {4: "not_disputed"},
    ),
    "disputed again": ("d1:10 x1 r1 x1 c1", (0, 0, True), {}),
    "charged back twice": ("d1:10 x1 c1 x1 c1", (-10, 0, True), {}),
    "spent funds charged back": ("d1:10 w2:8 x1 c1", (-8, 0, True), {}),
    "the lock spares claims": (
        "d1:10 d2:5 x1 c1 d3:7 w4:1 x3 x2",
        (0, 5, True),
        {5: "account_locked", 6: "account_locked", 7: "unknown_deposit"},
    ),
    "amounts beyond 64 bits": (
        "d1:99999999999999999999.9999 d2:0.0001 w3:99999999999999999999 w4:1.0001 x1 w5:1",
        ("-99999999999999999998.9999", "99999999999999999999.9999", False),
        {4: "insufficient_funds", 6: "insufficient_funds"},
    ),
}

TEN_HOUR_HOLD_CASES = {
    "a dispute inside the window": (
        "d1:1000@0 w2:1000@1 x1@10",
        (0, 1000, False),
        {2: "insufficient_funds"},
    ),
    "a dispute at the release": ("d1:1000@0 w2:1000@1 x1@11", (-1000, 1000, False), {}),
    "funded while pending": ("w1:5@0 d2:10@1", (5, 0, False), {}),
    "locked while pending": (
        "d1:10@0 d2:10@1 w3:5@2 x1@3 c1@4",
        (10, 0, True),
        {3: "account_locked"},
    ),
}

INDEFINITE_HOLD_CASES = {
    "every dispute overtakes": (
        "d1:1000@0 w2:1000@1 x1@9000",
        (0, 1000, False),
        {2: "insufficient_funds"},
    ),
}

COMPARED_COLUMNS = ("pos", "outcome", "moved", *BALANCE_COLUMNS)


def index_by_seq(entries, columns=COMPARED_COLUMNS):
    return {entry["seq"]: tuple(entry[name] for name in columns) for entry in entries}


@pytest.mark.parametrize(
    "cases, hold",
    [
        (NO_HOLD_CASES, NO_HOLD),
        (TEN_HOUR_HOLD_CASES, timedelta(hours=10)),
        (INDEFINITE_HOLD_CASES, END_OF_INPUT),
    ],
)
def test_balances_and_rejections_match_expected(spark, cases, hold):
    rows = [
        row
        for client, (shorthand, _, _) in enumerate(cases.values())
        for row in parse_shorthand(shorthand, client)
    ]
    journal = feed_journal(make_df(spark, rows, "payment_feed"), hold)
    entries = collect_records(journal)
    closing_balances = {
        row.client: (row.available, row.held, row.locked)
        for row in get_closing_balances(journal).collect()
    }
    for client, (name, (_, final_state, expected_rejections)) in enumerate(
        cases.items()
    ):
        outcomes = {
            entry["seq"] % 1000: entry["outcome"]
            for entry in entries
            if entry["client"] == client
        }
        rejections = {
            row_number: outcome
            for row_number, outcome in outcomes.items()
            if outcome != "applied"
        }
        assert rejections == expected_rejections, name
        assert closing_balances.get(client) == (
            final_state
            and (Decimal(final_state[0]), Decimal(final_state[1]), final_state[2])
        ), name


@pytest.mark.parametrize(
    "seed, chargebacks, ids", [(1, 0, 400), (2, 0, 40), (3, 0.004, 150)]
)
def test_random_logs_match_reference_ledger(spark, either_path, seed, chargebacks, ids):
    rows = random_log(seed, 1500, chargebacks, ids)
    hold = timedelta(hours=6)
    rows_with_duplicates = rows + rows[::7]
    journal = collect_records(
        replay(
            hold_withdrawals(make_df(spark, rows_with_duplicates, CLEAN_SCHEMA), hold)
        )
    )
    assert len(journal) == len(rows)
    assert index_by_seq(journal) == index_by_seq(
        row_by_row.journal(sort_by_effective_time(rows, hold))
    )


def test_retries_are_tracked_across_slices_for_multiple_accounts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    rows = random_log(7, 1500, chargebacks=0, ids=250)
    assert index_by_seq(
        collect_records(replay(make_df(session, rows, CLEAN_SCHEMA), ["seq"]))
    ) == index_by_seq(row_by_row.journal(rows))


STEPS = st.tuples(
    st.sampled_from(list(KIND_BY_LETTER.values())),
    st.integers(0, 2),
    st.integers(-1, 5),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(STEPS, min_size=4, max_size=16), min_size=30, max_size=30))
def test_generated_short_histories_match_reference_ledger(spark, histories):
    rows = [
        {
            "seq": client * 100 + index,
            "kind": kind,
            "client": client,
            "tx": tx,
            "amount": Decimal(amount) if kind in ("deposit", "withdraw") else None,
        }
        for client, steps in enumerate(histories)
        for index, (kind, tx, amount) in enumerate(steps)
    ]
    assert index_by_seq(
        collect_records(replay(make_df(spark, rows, CLEAN_SCHEMA), ["seq"]))
    ) == index_by_seq(row_by_row.journal(rows))


def test_account_can_span_arrow_batches(spark):
    rows = random_log(4, 600, chargebacks=0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        journal = collect_records(replay(make_df(spark, rows, CLEAN_SCHEMA), ["seq"]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert index_by_seq(journal) == index_by_seq(row_by_row.journal(rows))


def test_hot_account_with_sufficient_funds_settles_in_one_pass(
    spark, slicing, monkeypatch
):
    passes, original_chain = [], payouts._chain
    monkeypatch.setattr(
        payouts, "_chain", lambda *args: passes.append(1) or original_chain(*args)
    )
    shorthand = " ".join(f"d{tx}:10 w{tx}:9" for tx in range(200))
    [account] = collect_records(
        get_closing_balances(
            feed_journal(
                make_df(spark, parse_shorthand(shorthand), "payment_feed"), NO_HOLD
            )
        )
    )
    assert (account["available"], len(passes)) == (200, 1)


def test_rescan_cost_is_linear_when_funds_are_repeatedly_insufficient(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "14")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    scan_sizes = []
    original_rescan = payouts._MultiPassScanner._rescan
    monkeypatch.setattr(
        payouts._MultiPassScanner,
        "_rescan",
        lambda *args: scan_sizes.append(len(args[1])) or original_rescan(*args),
    )

    rows = [{**row, "client": 1} for row in random_log(8, 700, chargebacks=0, ids=2000)]
    assert index_by_seq(
        collect_records(replay(make_df(session, rows, CLEAN_SCHEMA), ["seq"]))
    ) == index_by_seq(row_by_row.journal(rows))
    num_slices = scan_sizes[0]
    assert num_slices >= 12 and len(scan_sizes) > 2
    assert sum(scan_sizes) <= 3 * num_slices


def test_replay_resumes_from_opening_state(spark, either_path):
    rows = random_log(5, 1200, chargebacks=0.006, ids=90)
    initial_df = replay(make_df(spark, rows[:500], CLEAN_SCHEMA), ["seq"])
    resumed_df = replay(
        make_df(spark, rows[500:], CLEAN_SCHEMA),
        ["seq"],
        opening=OpeningState(get_closing_balances(initial_df), initial_df),
    )
    expected = [entry for entry in row_by_row.journal(rows) if entry["seq"] >= 500]
    assert index_by_seq(
        collect_records(resumed_df), COMPARED_COLUMNS[1:]
    ) == index_by_seq(expected, COMPARED_COLUMNS[1:])


def test_claims_journal_does_not_depend_on_withdrawals(spark, either_path):
    rows = [
        {**row, "type": row["kind"], "amount": str(row["amount"] or "")}
        for row in random_log(6, 900, 0.02, 30)
    ]
    feed = make_df(spark, rows, "payment_feed")
    expected = collect_records(feed_journal(feed).filter("kind != 'withdraw'"))
    assert index_by_seq(
        collect_records(build_claims_journal(feed)), ("outcome", "moved")
    ) == index_by_seq(expected, ("outcome", "moved"))


def test_empty_feed_produces_no_accounts(spark):
    assert (
        collect_records(
            get_closing_balances(feed_journal(make_df(spark, [], "payment_feed")))
        )
        == []
    )


def test_hot_key_with_only_invalid_rows_is_excluded(spark, slicing):
    invalid_rows = [
        {"seq": seq, "ts": START, "type": "fee", "client": 9, "tx": seq}
        for seq in range(50)
    ]
    journal = feed_journal(
        make_df(spark, invalid_rows + parse_shorthand("d1:3"), "payment_feed")
    )
    assert [
        (entry["client"], entry["total"]) for entry in collect_records(journal)
    ] == [(1, 3)]


def test_negative_hold_raises_value_error(spark):
    with pytest.raises(ValueError, match="negative"):
        hold_withdrawals(make_df(spark, [], CLEAN_SCHEMA), timedelta(seconds=-1))


def test_replay_without_withdrawals_matches_reference_ledger(spark, either_path):
    rows = random_log(9, 600, chargebacks=0.01, ids=60)
    journal = replay(
        make_df(spark, rows, CLEAN_SCHEMA), ["seq"], with_withdrawals=False
    )
    assert index_by_seq(collect_records(journal)) == index_by_seq(
        row_by_row.journal([row for row in rows if row["kind"] != "withdraw"])
    )
