"""Compare every exact query with its reference SQL statement."""

import duckdb
import pytest

from tallyhouse.operators import ledger
from tallyhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from tallyhouse.plans import common, sql
from tallyhouse.sources.lookup import PREFILTER_THRESHOLD_SETTING
from tallyhouse.sources.scratch import stage
from tests.plain_sql import (
    Comparison,
    DuckDbReference,
    assert_same_rows,
    selected_names,
)

EXACT_QUERIES = sql.list_statement_names()

# The queries that all others build on.
CORE_QUERIES = [
    "account_balances",
    "classify_transactions",
    "dispute_cases",
    "ledger_journal",
    "rejected_rows",
    "settle_csv_files",
    "validate_account_exports",
]

# The queries that apply their own per-key ordering instead of relying only on journal order.
ORDER_DEPENDENT_QUERIES = [
    "account_status_history",
    "balances_as_of",
    "cash_out_disputes",
    "chargeback_losses",
    "dispute_cases",
    "file_sequence_audit",
    "filter_known_accounts",
    "hold_outcome_changes",
    "hold_withdrawals",
    "open_accounts",
    "pending_withdrawals",
    "sequence_by_client",
    "settle_csv_files",
    "trace_withdrawal_funding",
    "union_partner_feeds",
    "upsert_account_table",
    "withdrawal_velocity",
    "apply_withdrawals",
    "lock_accounts",
]


@pytest.fixture(scope="module")
def supplied(request, spark, data_dir):
    with Comparison(
        spark, data_dir, selected_names(request, "test_on_the_supplied_tables")
    ) as comparison:
        yield comparison


@pytest.fixture(scope="module")
def sliced(request, spark, odd_dir):
    """Force slicing and prefiltering on the edge-case tables. The journal is tested separately, so it is built once."""
    session = spark.newSession()
    journal = stage(common.journal(session, odd_dir))
    original_feed_journal = ledger.feed_journal

    def get_cached_journal(
        feed, columns=ledger.JOURNAL_COLUMNS, withdrawals_only=False
    ):
        return (
            original_feed_journal(feed, withdrawals_only=True)
            if withdrawals_only
            else journal.select(*columns)
        )

    session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    session.conf.set(PREFILTER_THRESHOLD_SETTING, "0")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ledger, "feed_journal", get_cached_journal)
        with Comparison(
            session, odd_dir, selected_names(request, "test_with_busy_keys_sliced")
        ) as comparison:
            yield comparison


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_on_odd_tables(odd, name):
    odd.check(name)


def test_sql_statements_are_self_contained(tiny_dir):
    reference = DuckDbReference(tiny_dir)
    standalone_result = reference.connection.sql(
        sql.build_statement("dispute_cases")
    ).to_arrow_table()
    assert_same_rows(standalone_result, reference.result("dispute_cases"))
    assert all(
        len(duckdb.extract_statements(sql.build_statement(name))) == 1
        for name in EXACT_QUERIES
    )
