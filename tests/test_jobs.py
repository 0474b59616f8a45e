"""Tests for batch job output, idempotency and recovery after failure."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.jobs import account_updates, publishing
from tallyhouse.operators.holds import NO_HOLD
from tallyhouse.operators.ledger import feed_journal
from tallyhouse.plans import settlement
from tallyhouse.reports import balances
from tallyhouse.sources.tables import KeyedTable, SnapshotTable
from tests.logs import START, make_df, is_plain_scan, collect_records, parse_shorthand

DAY = timedelta(days=1)


def make_feed(spark, *histories):
    """Build a feed with one client per shorthand history, with time offsets in days."""
    rows = [
        row
        for client, history in enumerate(histories, 1)
        for row in parse_shorthand(history, client, DAY)
    ]
    return make_df(spark, rows, "payment_feed")


def read_stored_totals(spark, output_dir, before=None):
    return {
        row.client: row.total
        for row in KeyedTable(spark, f"{output_dir}/accounts", ["client"])
        .read(before)
        .collect()
    }


def test_settlement_overwrites_previous_output(spark, tmp_path):
    publishing.settle_feed(
        make_feed(spark, "d1:5", "d1:6 d2:junk"), NO_HOLD, str(tmp_path)
    )
    accounts = publishing.settle_feed(
        make_feed(spark, "d1:7 w2:1e3"), NO_HOLD, str(tmp_path)
    )
    assert [(row.client, row.total) for row in accounts.collect()] == [(1, 7)]
    quarantine = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    assert [(row.type, row.amount, row.reason) for row in quarantine.collect()] == [
        ("withdraw", "1e3", "bad_amount")
    ]


def test_cli_settles_feed(spark, tmp_path):
    make_feed(spark, "d1:5@0 w2:5@0 x1@2", "d1:5@0 w2:5@0 x1@3").write.parquet(
        f"{tmp_path}/feed"
    )
    cli.main(["settle-feed", f"{tmp_path}/feed", f"{tmp_path}/out", "--hold", "3d"])
    assert read_stored_totals(spark, tmp_path / "out") == {1: 5, 2: 0}


def test_feed_with_schema_mismatch_is_rejected(spark, tmp_path):
    make_feed(spark, "d1:5").drop("tx").withColumn("amount", F.lit(5.0)).write.parquet(
        f"{tmp_path}/payment_feed.parquet"
    )
    with pytest.raises(ValueError, match="tx bigint, amount string"):
        settlement.account_balances(spark, str(tmp_path))


def test_date_partitioned_tables_are_read_and_overwritten_by_partition(spark, tmp_path):
    journal = publishing.publish_journal(
        feed_journal(make_feed(spark, "d1:5@0 w2:1@1", "d1:9@2")), str(tmp_path)
    )
    partitions = {file.split("/")[-2] for file in journal.inputFiles()}
    assert partitions == {"effective_date=2025-01-01", "effective_date=2025-01-03"}

    publishing.publish_daily_balances(journal, str(tmp_path))
    rewritten = publishing.publish_daily_balances(
        journal.filter("client = 2"), str(tmp_path)
    )
    assert sorted(row[:3] for row in rewritten.collect()) == [
        (1, date(2025, 1, 1), 5),
        (2, date(2025, 1, 3), 9),
    ]


def test_unbalanced_postings_are_not_published(spark, tmp_path):
    postings = balances.build_postings(feed_journal(make_feed(spark, "d1:5 x1")))
    with pytest.raises(publishing.UnbalancedPostingsError):
        publishing.publish_postings(postings.filter("book != 'held'"), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_monthly_runs_resume_after_failure(spark, tmp_path, monkeypatch):
    # A withdrawal is pending at the end of January, and a January dispute arrives late, in February.
    feed = make_feed(
        spark, "d1:10@0 w2:4@30", "d1:10@0 w2:10@5 x1@3>40 d3:junk@41", "d1:1@0"
    )
    failing_job = account_updates.MonthlySettlement(spark, str(tmp_path))
    failing_job.run(feed, 2025, 1)
    monkeypatch.setattr(failing_job.accounts, "upsert", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_job.catch_up(feed)
    assert read_stored_totals(spark, tmp_path) == {1: 10, 2: 0, 3: 1}

    resumed_job = account_updates.MonthlySettlement(spark, str(tmp_path))
    change_log = collect_records(
        resumed_job.catch_up(feed.filter("month(received_at) = 2")).orderBy(
            "cutoff", "client"
        )
    )
    assert [
        (row["cutoff"].month, row["change"], row["client"], row["total"])
        for row in change_log
    ] == [
        (2, "inserted", 1, 10),
        (2, "inserted", 2, 0),
        (2, "inserted", 3, 1),
        (3, "updated", 1, 6),
        (3, "updated", 2, 10),
    ]
    assert read_stored_totals(spark, tmp_path) == {1: 6, 2: 10, 3: 1}
    assert resumed_job.quarantine.read().count() == 1

    files_before = set(tmp_path.rglob("*"))
    resumed_job.catch_up(feed)
    assert set(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="after month 202502"):
        resumed_job.run(feed, 2024, 12)


def test_monthly_run_replays_history_only_for_clients_with_late_rows(spark, tmp_path):
    # Client 2's late dispute causes a withdrawal applied in January to be rejected, so its ID can be reused in March.
    feed = make_feed(
        spark,
        "d1:10@0 w2:4@1 w2:1@35 x1@36 r1@70",
        "d1:10@0 w2:10@5 x1@3>40 r1@60 w2:3@61",
    )
    job = account_updates.MonthlySettlement(spark, str(tmp_path))
    job.catch_up(feed)
    seqs_by_run = {
        run: sorted(row.seq for row in job.decisions.read_commit(run).collect())
        for run in (202502, 202503)
    }
    assert seqs_by_run == {
        202502: [1003, 1004, 2001, 2002, 2003],
        202503: [1005, 2004, 2005],
    }
    assert read_stored_totals(spark, tmp_path) == {1: 6, 2: 7}


def test_feed_merge_is_idempotent(spark, tmp_path):
    base_row = {
        "exported_at": START,
        "available": "10",
        "held": "2",
        "total": "12",
        "locked": False,
    }
    rows = [{**base_row, "row_id": n, "client": n} for n in (1, 3)] + [
        {**base_row, "row_id": 9, "client": 1, "total": "0"}
    ]
    exports = make_df(spark, rows, "account_exports")
    feed = make_feed(spark, "w1:4", "d1:1")
    for _ in range(2):
        merged = account_updates.roll_forward_accounts(
            exports, feed, str(tmp_path)
        ).collect()
        assert sorted((row.client, row.total, row.change) for row in merged) == [
            (1, 8, "updated"),
            (2, 1, "inserted"),
            (3, 12, "unchanged"),
        ]
    [quarantined_row] = (
        SnapshotTable(spark, f"{tmp_path}/export_quarantine").read().collect()
    )
    assert (quarantined_row.row_id, quarantined_row.total, quarantined_row.verdict) == (
        9,
        "0",
        "total_mismatch",
    )


def test_restatement_preserves_closed_period_balances(spark, tmp_path):
    feed = make_feed(spark, "d1:3@0 w2:5@2 d3:4@1>20", "d1:6@0", "d1:2@9>10")
    for _ in range(2):
        report = account_updates.restate_closed_period(
            feed, START + 10 * DAY, str(tmp_path)
        ).collect()
        balance_changes = sorted(
            (row.client, row.closed_available, row.restated_available) for row in report
        )
        assert balance_changes == [(1, 3, 2), (3, None, 2)]
        assert read_stored_totals(spark, tmp_path) == {1: 2, 2: 6, 3: 2}
    assert read_stored_totals(spark, tmp_path, before=1) == {1: 3, 2: 6}


def test_monthly_run_materializes_replay_inputs_once(spark, tmp_path, monkeypatch):
    materialized_flags = []
    original_replay = account_updates.ledger.replay

    def replay_spy(rows, opening, **kwargs):
        if opening:
            materialized_flags.extend(
                map(is_plain_scan, (rows, opening.accounts, opening.journal))
            )
        return original_replay(rows, opening=opening, **kwargs)

    monkeypatch.setattr(account_updates.ledger, "replay", replay_spy)
    feed = make_feed(spark, "d1:10@0 w2:4@35", "d1:10@0 w2:10@5 x1@3>40")
    account_updates.MonthlySettlement(spark, str(tmp_path)).catch_up(feed)
    assert read_stored_totals(spark, tmp_path) == {1: 6, 2: 10}
    assert materialized_flags == [True] * 3
