"""Test reports on small synthetic feeds against hand-computed rows. Times are in hours unless a test says otherwise."""

from datetime import date, timedelta

import pytest

from tallyhouse.operators import ledger
from tallyhouse.reports import (
    accounts,
    balances,
    disputes,
    feeds,
    hold_studies,
    withdrawals,
)
from tests.logs import START, make_df, collect_records, parse_shorthand

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture
def feed(spark):
    def make_feed(*client_histories, unit=HOUR):
        rows = [
            row
            for client, shorthand in enumerate(client_histories, 1)
            for row in parse_shorthand(shorthand, client, unit)
        ]
        return make_df(spark, rows + rows[::3], "payment_feed")

    return make_feed


def collect_sorted_rows(report, *columns):
    return sorted(
        tuple(row[name] for name in columns or report.columns)
        for row in collect_records(report)
    )


def test_pending_withdrawals_at_both_window_boundaries(feed):
    feed_df = feed("d1:10@0 w2:1@76 w3:2@77 w4:-5@90 w3:4@100>500 w5:8@101", "w1:3@99")
    assert collect_sorted_rows(
        withdrawals.find_pending_withdrawals(feed_df, START + 100 * HOUR)
    ) == [
        (1003, 1, 3, 2, START + 101 * HOUR, 1, 2, 9),
        (1004, 1, 4, -5, START + 114 * HOUR, 2, 2, 9),
        (1005, 1, 3, 4, START + 124 * HOUR, 3, 6, 9),
        (2001, 2, 1, 3, START + 123 * HOUR, 1, 3, None),
    ]


def test_rows_during_hold_are_ordered_before_withdrawal(feed):
    feed_df = feed("d1:10@0 w2:1@1 w3:1@2 x1@24 r1@25 d4:1@26")
    assert collect_sorted_rows(
        feeds.sequence_by_effective_time(feed_df), "pos", "seq", "overtaken_by"
    ) == [
        (1, 1001, 0),
        (2, 1004, 0),
        (3, 1002, 1),
        (4, 1005, 0),
        (5, 1003, 2),
        (6, 1006, 0),
    ]


def test_arrival_lateness_is_measured_per_client(feed):
    assert collect_sorted_rows(
        feeds.sequence_by_arrival(
            feed("d1:1@5 d2:junk@9 d3:1@3 d4:1@4 d5:1@5", "d1:1@0")
        )
    ) == [
        (1001, 1, 1, None, 0),
        (1003, 1, 2, 1001, 7_200_000_000),
        (1004, 1, 3, 1003, 3_600_000_000),
        (1005, 1, 4, 1004, 0),
        (2001, 2, 1, None, 0),
    ]


def test_lock_blocks_pending_withdrawals(feed):
    feed_df = feed(
        "d1:10@0 d2:5@0 w3:1@1 c2@2 w4:1@20 x1@29 c1@30 d5:1@31 x2@32 c2@33",
        "d1:5@0 c1@1 d2:1@2",
    )
    assert collect_sorted_rows(
        accounts.summarize_locked_accounts(ledger.build_lock_journal(feed_df))
    ) == [(1, 1007, START + 30 * HOUR, 1, 10, 1, 1, 1)]


def test_withdrawals_cannot_use_held_funds(feed):
    journal = ledger.feed_journal(
        feed("d1:10 d2:5 x2 w3:12 w4:10", "w1:1"), withdrawals_only=True
    )
    assert collect_sorted_rows(
        withdrawals.decisions(journal),
        "seq",
        "outcome",
        "available_before",
        "shortfall",
    ) == [
        (1004, "insufficient_funds", 10, 2),
        (1005, "applied", 10, None),
        (2001, "no_account", None, None),
    ]


def test_retries_produce_at_most_one_payout(feed):
    feed_df = feed("d2:10@0 w2:20@1 w2:0@2 w2:4@3 w2:3@4 w2:-1@5 w3:99@6 w3:98@7")
    assert collect_sorted_rows(
        withdrawals.summarize_retries(
            ledger.feed_journal(feed_df, withdrawals_only=True)
        )
    ) == [
        (1, 2, 5, 1004, START + 27 * HOUR, 4, 2, 2, 3),
        (1, 3, 2, None, None, None, 2, 0, 0),
    ]


def test_as_of_balances_include_withdrawal_at_release_time(spark, feed):
    client_hours = [
        (1, 4),
        (1, 5),
        (1, 29),
        (1, 30),
        (1, 30),
        (1, 9000),
        (1, None),
        (2, 9000),
        (None, 30),
    ]
    inquiries = [
        {
            "inquiry_id": inquiry_id,
            "client": client,
            "as_of": hour and START + hour * HOUR,
        }
        for inquiry_id, (client, hour) in enumerate(client_hours)
    ]
    journal = ledger.feed_journal(feed("d1:10@5>800 w2:4@6 x1@40", "x1@0"))
    balances_df = balances.as_of(
        journal, make_df(spark, inquiries, "balance_inquiries")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            balances_df, "inquiry_id", "has_account", "available", "held"
        )
    ] == [
        (False, None, None),
        (True, 10, 0),
        (True, 10, 0),
        (True, 6, 0),
        (True, 6, 0),
        (True, -4, 10),
        (False, None, None),
        (False, None, None),
        (False, None, None),
    ]


def test_statements_include_inactive_months(feed):
    journal = ledger.feed_journal(feed("d1:31@21 d2:62@59 w3:31@68 x1@79", unit=DAY))
    assert collect_sorted_rows(balances.build_monthly_statements(journal)) == [
        (1, date(2025, 1, 1), 0, 31, 0, 0, 31, 0, pytest.approx(10)),
        (1, date(2025, 2, 1), 31, 0, 0, 0, 31, 0, pytest.approx(31)),
        (1, date(2025, 3, 1), 31, 62, 31, 0, 62, 31, pytest.approx(72)),
    ]


def test_disputes_move_through_aging_buckets(feed):
    # January ends at day 31 and February at day 59.
    feed_df = feed(
        "d1:1@0 d2:2@0 d3:4@0 x1@1 x2@24 x3@25 r3@31", "d1:8@0 x1@2 c1@58", unit=DAY
    )
    assert collect_sorted_rows(
        disputes.compute_aging(
            disputes.build_cases(ledger.build_claims_journal(feed_df)),
            ledger.feed_journal(feed_df),
        )
    ) == [
        (date(2025, 1, 1), 0, 1, 1, 4),
        (date(2025, 1, 1), 7, 2, 2, 10),
        (date(2025, 1, 1), 30, 1, 1, 1),
        (date(2025, 2, 1), 30, 2, 1, 3),
    ]


def test_velocity_window_excludes_lower_bound_and_includes_ties(feed):
    feed_df = feed("w9:16@0 d1:10@1 w2:1@24 w3:2@25 w4:4@25 w5:0@25 d6:1@26")
    assert collect_sorted_rows(withdrawals.compute_velocity(feed_df)) == [
        (1001, 1, 16, 1, 16, 0, 0, None),
        (1003, 1, 1, 1, 1, 1, 10, START + HOUR),
        (1004, 1, 2, 3, 7, 0, 0, START + HOUR),
        (1005, 1, 4, 3, 7, 0, 0, START + HOUR),
    ]


def test_payouts_consume_deposits_in_fifo_order(feed):
    feed_df = feed("d1:5@0 d2:3@1 d3:9@2 w4:2@3 w5:99@4 w6:6@5 w7:1@6 x2@50 c2@51")
    assert collect_sorted_rows(
        withdrawals.allocate_funding_fifo(ledger.feed_journal(feed_df))
    ) == [
        (1004, 1001, 1, 2, False),
        (1006, 1001, 1, 3, False),
        (1006, 1002, 1, 3, True),
        (1007, 1003, 1, 1, False),
    ]


def test_shortest_safe_hold_ends_after_dispute_opens(feed):
    histories = [
        "d1:10@0 w2:8@1 x1@4",
        "d1:10@0 d2:3@0 w3:8@1 w4:2@2 x1@21",
        "d1:10@0 w2:1@1 x1@31",
        "d1:10@0 x1@1",
    ]
    assert collect_sorted_rows(
        hold_studies.find_shortest_safe_hold(feed(*histories, unit=DAY))
    ) == [
        (1, -8, 4, 8, 0),
        (2, -7, 21, 10, 2),
        (3, -1, None, 1, None),
    ]


def test_hold_changes_outcomes_directly_and_indirectly(feed):
    assert collect_sorted_rows(
        hold_studies.find_outcome_changes(feed("d1:5@0 w2:8@1 w3:4@2 d4:5@3 w5:1@4"))
    ) == [
        (1002, 1, 2, 8, "insufficient_funds", "applied"),
        (1003, 1, 3, 4, "applied", "insufficient_funds"),
    ]
