"""Tests for streaming job state across micro-batches, boundary conditions, and crash recovery."""

import os
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.utc import EPOCH
from tallyhouse.operators import payouts
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import stage
from tallyhouse.streaming import balances, live_ledger
from tallyhouse.streaming.balances import AccountAlerts, LiveBalances, WallClockLedger
from tallyhouse.streaming.deadlines import HeldWithdrawals, OverdueDisputes
from tallyhouse.streaming.monitors import ClientSessions, FastDisputes, PartnerVolume
from tests import row_by_row
from tests.logs import (
    CLEAN_SCHEMA,
    START,
    make_arrow_table,
    make_df,
    is_plain_scan,
    random_log,
    collect_records,
    parse_shorthand,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "output")


def write_to_inbox(job, rows):
    """Write rows to a new Parquet file in the job's inbox."""
    inbox = Path(job.inbox)
    pq.write_table(
        make_arrow_table(rows, "payment_feed"),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def write_and_process(job, rows):
    write_to_inbox(job, rows)
    job.catch_up()


def column_values(df, *columns):
    return sorted(
        tuple(row[column] for column in columns) for row in collect_records(df)
    )


def crash_after_write(monkeypatch, job, table):
    """Fail a micro-batch right after it commits to the given table, then restart the job."""
    original_commit = table.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(table, "commit", lambda *args: (original_commit(*args), 1 / 0))
        job.catch_up()
    job.catch_up()


def test_alerts_and_balances_survive_crash_and_late_redeliveries(
    spark, folders, monkeypatch
):
    job = AccountAlerts(spark, *folders)
    rows = parse_shorthand("d1:10 w2:8 w3:5 d4:junk x1 d5:20 w2:1 c1 x1 c1")
    write_and_process(job, rows[:5])
    assert column_values(job.result(), "seq", "alert") == [(1005, "overdrawn")]

    write_to_inbox(job, rows[5:8] + rows[2:4])
    crash_after_write(monkeypatch, job, job.ledger.accounts)
    write_and_process(job, rows)
    assert column_values(job.result(), "seq", "alert") == [
        (1005, "overdrawn"),
        (1006, "recovered"),
        (1008, "locked"),
    ]
    assert column_values(
        job.ledger.accounts.read(), "total", "locked", "applied_rows"
    ) == [(2, True, 7)]
    assert column_values(job.quarantine.read(), "seq", "reason") == [
        (1004, "bad_amount")
    ]


def test_idle_client_withdrawal_is_released_by_other_traffic(
    spark, folders, monkeypatch
):
    job = HeldWithdrawals(spark, *folders)
    idle_rows = parse_shorthand("d1:10@0 w2:6@1")
    disputed_rows = parse_shorthand(
        "d1:10@0 w2:6@1 x1@24>72 w3:1@24>73 w4:1@74", client=2
    )
    write_and_process(job, [])
    write_and_process(job, idle_rows + disputed_rows[:2])
    assert collect_records(job.result()) == []

    write_to_inbox(job, disputed_rows[2:] + idle_rows)
    crash_after_write(monkeypatch, job, job.payouts)
    expected = [(1002, "applied"), (2002, "insufficient_funds"), (2004, "too_late")]
    assert column_values(job.result(), "seq", "outcome") == expected
    assert column_values(job.too_late.read(), "seq") == [(2004,)]

    for _ in range(2):
        job.close()
        assert column_values(job.result(), "seq", "outcome") == [
            *expected,
            (2005, "insufficient_funds"),
        ]


def test_overdue_disputes_are_reported_once_and_only_after_deadline(spark, folders):
    job = OverdueDisputes(spark, *folders, deadline=100 * HOUR)
    repeated = "x1@1 x1@50"
    resolved_at_deadline = "x1@1 r1@101>149"
    reopened = "x1@1 r1@102 x1@103"
    histories = [
        f"d1:5@0 {events}"
        for events in (repeated, resolved_at_deadline, reopened, "x1@104", "w2:1@203")
    ]
    rows = [
        row
        for client, history in enumerate(histories, 1)
        for row in parse_shorthand(history, client)
    ]
    write_and_process(
        job, [row for row in rows if row["received_at"] < START + 140 * HOUR]
    )
    assert collect_records(job.result()) == []
    write_and_process(
        job, [row for row in rows if row["received_at"] >= START + 140 * HOUR]
    )
    assert column_values(job.result(), "dispute_seq") == [(1002,), (3002,)]
    job.close()
    assert column_values(job.result(), "dispute_seq") == [(1002,), (3002,), (3004,)]


def test_wall_clock_ledger_releases_withdrawals_without_new_input(spark, folders):
    hold = timedelta(seconds=3)
    job = WallClockLedger(spark, *folders, hold=hold)
    write_to_inbox(
        job,
        parse_shorthand("d1:10 w2:4 w3:1") + parse_shorthand("d1:10 w2:4 x1", client=2),
    )
    [query] = job.start("1 second")
    try:
        deadline = time.monotonic() + 180
        while (
            len(job.ledger.accounts.commits()) < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert column_values(job.result(), "client", "available") == [(1, 5), (2, 0)]
    release_commit = max(job.ledger.journal.commits())
    released_rows = collect_records(job.ledger.journal.read_commit(release_commit))
    released_at = EPOCH + timedelta(microseconds=job.queue.progress().frontier)
    assert [row["kind"] for row in released_rows] == ["withdraw"] * 3
    assert all(
        released_at > row["effective_at"] == row["arrived_at"] + hold
        for row in released_rows
    )


def test_row_redelivered_while_on_hold_is_deduplicated(spark, folders, monkeypatch):
    job = WallClockLedger(spark, *folders, hold=HOUR)
    rows = parse_shorthand("d1:10 w2:4 w3:20")
    write_and_process(job, rows)
    write_and_process(job, rows[1:])
    assert column_values(job.result(), "available") == [(10,)]

    sleep_durations = []
    monkeypatch.setattr(
        balances, "time", SimpleNamespace(sleep=sleep_durations.append, time=time.time)
    )
    job.close()
    assert 3000 < sleep_durations[0] <= 3600
    assert column_values(job.ledger.journal.read(), "seq", "available") == [
        (1001, 10),
        (1002, 6),
        (1003, 6),
    ]


def test_backlog_is_split_into_micro_batches(spark, folders):
    job = LiveBalances(spark, *folders)
    job.batch_bytes = 1
    for file_index, row in enumerate(parse_shorthand("d1:10 w2:4")):
        write_to_inbox(job, [row])
        os.utime(f"{job.inbox}/{file_index}.parquet", (0, file_index * 86_400 * 30 + 1))
    job.catch_up()
    assert list(job.ledger.accounts.commits()) == [0, 2]
    assert column_values(job.result(), "available", "applied_rows") == [(6, 2)]


def test_out_of_order_row_is_reported_instead_of_posted(spark, folders):
    job = LiveBalances(spark, *folders)
    client1_rows, client2_rows, client3_rows = (
        parse_shorthand(history, client)
        for client, history in enumerate(["d1:10 w2:10 x1", "d1:5 w2:1", "d1:7"], 1)
    )
    write_and_process(job, [client1_rows[0], client1_rows[2], client2_rows[1]])
    write_and_process(
        job,
        client1_rows + client2_rows + parse_shorthand("d1:3", client=0) + client3_rows,
    )
    assert column_values(job.result(), "client", "available", "held") == [
        (0, 3, 0),
        (1, 0, 10),
        (3, 7, 0),
    ]
    assert column_values(job.ledger.out_of_order.read(), "seq", "last_seq") == [
        (1002, 1003),
        (2001, 2002),
    ]


def test_monitor_reports_new_rows_behind_watermark(spark, folders):
    job = FastDisputes(spark, *folders)
    rows = parse_shorthand("d1:5@0 x1@1 d2:1@500")
    write_and_process(job, [rows[0], rows[2]])
    write_and_process(job, rows)
    assert column_values(job.out_of_order.read(), "seq") == [(1002,)]


def test_old_deposits_remain_disputable_after_journal_is_indexed(spark, folders):
    job = LiveBalances(spark, *folders)
    job.ledger.journal.FOLD_EVERY = 1
    rows = parse_shorthand("d1:10 w2:4 x1 w2:1 c1")
    for batch in rows[:2], rows[1:3], rows:
        write_and_process(job, batch)
    assert column_values(job.result(), "total", "locked", "applied_rows") == [
        (-4, True, 4)
    ]


def test_sender_clock_skew_does_not_make_other_rows_late(spark, folders, monkeypatch):
    job = PartnerVolume(
        spark,
        *folders,
        make_df(spark, [{"partner_id": 1, "partner_name": "One"}], "partners"),
    )
    rows = parse_shorthand("d1:1@0 d2:2@5000>1 d3:4@48 d4:8@0>48 d5:16@0>49")
    write_and_process(job, rows[:2])
    write_and_process(job, rows[2:3])
    write_to_inbox(job, rows)
    crash_after_write(monkeypatch, job, job.volume)
    assert column_values(job.result(), "hour_start", "row_count", "amount") == [
        (START, 2, 9),
        (START + 48 * HOUR, 1, 4),
        (START + 5000 * HOUR, 1, 2),
    ]
    assert column_values(job.too_late.read(), "seq") == [(1005,)]


def test_dispute_arriving_before_its_deposit_is_matched(spark, folders):
    job = FastDisputes(spark, *folders)
    rows = parse_shorthand("d1:5@0 x2@80 d3:1@120 x1@72>120 x1@73>120 d2:7@80>120")
    for batch in (rows[:2], rows[2:3], rows[3:] + rows[1:2]):
        write_and_process(job, batch)
    assert column_values(job.result(), "dispute_seq", "deposit_seq") == [
        (1002, 1006),
        (1004, 1001),
    ]


def test_late_row_merges_two_sessions(spark, folders):
    job = ClientSessions(spark, *folders)
    rows = parse_shorthand(
        "d1:5@0 w2:3@60 d3:1@91 w4:-2@30>100", unit=timedelta(minutes=1)
    )
    write_and_process(job, rows[:3])
    write_and_process(job, rows[3:])
    assert collect_records(job.result()) == []
    job.close()
    assert column_values(
        job.result(), "started_at", "deposits", "withdrawals", "withdrawn"
    ) == [
        (START, 1, 2, 3),
        (START + timedelta(minutes=91), 1, 0, 0),
    ]


def spy_on_ledger_posts(monkeypatch, job):
    """Return a list that records whether the input to each ledger post is a plain scan (cheap to re-read)."""
    plain_scan_flags = []
    original_post = job.ledger.post
    monkeypatch.setattr(
        job.ledger,
        "post",
        lambda df, step: plain_scan_flags.append(is_plain_scan(df))
        or original_post(df, step),
    )
    return plain_scan_flags


def test_wall_clock_ledger_deduplicates_once_per_step(spark, folders, monkeypatch):
    job = WallClockLedger(spark, *folders)
    plain_scan_flags = spy_on_ledger_posts(monkeypatch, job)
    write_and_process(job, parse_shorthand("d1:10 d2:4") * 2)
    assert column_values(job.result(), "total") == [(14,)]
    assert plain_scan_flags == [True]


def test_open_session_is_stored_as_one_row_and_survives_crash(
    spark, folders, monkeypatch
):
    job = ClientSessions(spark, *folders, lateness=timedelta(minutes=10))
    rows = parse_shorthand(
        "d1:1@0 d2:2@31 d3:4@45 d4:8@85 d5:16@75>85 d6:32@116",
        unit=timedelta(minutes=1),
    )
    write_and_process(job, rows[:4] * 2)
    assert column_values(job.result(), "deposits", "deposited") == [(1, 1)]
    assert column_values(job.open_sessions.read(), "deposits", "deposited") == [(2, 6)]

    write_to_inbox(job, rows)
    crash_after_write(monkeypatch, job, job.sessions)
    for _ in range(2):
        job.close()
        assert column_values(job.result(), "deposits", "deposited") == [
            (1, 1),
            (1, 32),
            (4, 30),
        ]


def test_only_potentially_out_of_order_rows_are_joined_with_accounts(
    spark, tmp_path, monkeypatch
):
    joined_rows = []
    original_join = live_ledger.join_evenly
    monkeypatch.setattr(
        live_ledger,
        "join_evenly",
        lambda *args: joined_rows.extend(collect_records(args[0]))
        or original_join(*args),
    )
    ledger = live_ledger.LiveLedger(spark, str(tmp_path), ["seq"])
    rows = random_log(1, 60)
    rows[10]["client"] = 99
    ledger.post(make_df(spark, rows[:10] + rows[11:30], CLEAN_SCHEMA), 0)
    ledger.post(make_df(spark, rows, CLEAN_SCHEMA), 2)
    assert [row["seq"] for row in joined_rows] == [10]
    expected = sorted(
        (entry["seq"], entry["outcome"], entry["total"])
        for entry in row_by_row.journal(rows)
    )
    assert column_values(ledger.journal.read(), "seq", "outcome", "total") == expected


def test_overdue_disputes_job_passes_no_rows_to_payout_scan(
    spark, folders, monkeypatch
):
    scanned_files, original_scan = [], payouts._scan
    monkeypatch.setattr(
        payouts,
        "_scan",
        lambda *args: scanned_files.extend(args[0].inputFiles())
        or original_scan(*args),
    )
    job = OverdueDisputes(spark, *folders)
    write_and_process(job, parse_shorthand("d1:5@0 d2:3@0 x1@1 d3:1@900"))
    assert column_values(job.result(), "dispute_seq", "amount") == [(1003, 5)]
    assert column_values(job.ledger.accounts.read(), "available", "held", "total") == [
        (3, 5, 8)
    ]
    assert not [path for path in scanned_files if job.output in path]


def test_alerts_only_read_accounts_with_candidate_entries(spark, folders, monkeypatch):
    job = AccountAlerts(spark, *folders)
    alerting_rows = parse_shorthand("d1:10 w2:8 x1 c1 x1 c1")
    normal_rows = parse_shorthand("d1:5 w2:5 d3:1", client=2)
    write_and_process(job, alerting_rows[:4] + normal_rows[:1])
    clients_read = []
    original_read = job.ledger.accounts.read

    def spy_on_read(*args, **kwargs):
        accounts_df = original_read(*args, **kwargs)
        clients_read.extend(column_values(accounts_df, "client"))
        return accounts_df

    monkeypatch.setattr(job.ledger.accounts, "read", spy_on_read)
    write_and_process(job, alerting_rows[4:] + normal_rows[1:])
    assert column_values(job.result(), "seq", "alert") == [
        (1003, "overdrawn"),
        (1004, "locked"),
    ]
    assert clients_read == [(1,)]


def test_journal_lookup_does_not_parse_batch(spark, folders, monkeypatch):
    job = LiveBalances(spark, *folders)
    valid_history = parse_shorthand("d1:10 x1")
    malformed_history = parse_shorthand("d1:5 d1:junk", client=2)
    write_and_process(job, [valid_history[0], malformed_history[0]])
    plain_scan_flags = []
    original_lookup = job.ledger.journal.lookup

    def spy_on_lookup(ids_df, step):
        plain_scan_flags.append(is_plain_scan(ids_df))
        return original_lookup(ids_df, step)

    monkeypatch.setattr(job.ledger.journal, "lookup", spy_on_lookup)
    write_and_process(job, [valid_history[1], malformed_history[1]])
    assert plain_scan_flags == [True]
    assert column_values(
        job.result(), "client", "available", "held", "applied_rows"
    ) == [(1, 0, 10, 2), (2, 5, 0, 1)]
    assert column_values(job.ledger.accounts.read_commit(2), "client") == [(1,)]
