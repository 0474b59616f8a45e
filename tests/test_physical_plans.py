"""Test the physical plan properties that determine scalability."""

import re
from datetime import timedelta

import pytest

from tallyhouse.jobs.publishing import compute_feed_balances
from tallyhouse.operators import ledger, payouts
from tallyhouse.plans import common
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.reports import hold_studies, summaries
from tallyhouse.sources.scratch import Scratch
from tests.logs import make_df, parse_shorthand


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_journal_uses_one_scan_one_shuffle_and_two_sorts(spark, tiny_dir, plan_of):
    plan = plan_of(common.journal(spark, tiny_dir))
    assert [
        count_operators(plan, name)
        for name in ("Scan", "Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 2, 1]
    assert "Join" not in plan


def test_balances_prune_columns_and_parse_once(spark, tiny_dir, plan_of):
    plan = plan_of(compute_feed_balances(common.feed(spark, tiny_dir)))
    assert (
        "ReadSchema: struct<seq:bigint,ts:timestamp,type:string,client:bigint,tx:bigint,amount:string>"
        in plan
    )
    assert plan.count("replace(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "dedup_deposits",
        "open_disputes",
        "hold_withdrawals",
        "open_accounts",
        "withdrawal_velocity",
        "lock_accounts",
    ],
)
def test_queries_without_balances_shuffle_once_and_stay_in_jvm(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert count_operators(plan, "Exchange") == 1
    assert not re.search("Arrow|Python|Join", plan)


@pytest.mark.parametrize(
    "name", ["apply_withdrawals", "dedup_withdrawals", "hold_outcome_changes"]
)
def test_payout_scan_receives_only_withdrawals(spark, tiny_dir, monkeypatch, name):
    scan_inputs, original_scan = [], payouts._scan
    monkeypatch.setattr(
        payouts,
        "_scan",
        lambda df, group: scan_inputs.append(df) or original_scan(df, group),
    )
    QUERIES[name](spark, tiny_dir)
    assert {row.kind for row in scan_inputs[0].collect()} == {"withdraw"}


def test_header_validation_uses_one_scan_and_no_explode(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["validate_feed_headers"](spark, tiny_dir))
    assert [
        count_operators(plan, name) for name in ("Scan", "Generate", "Exchange")
    ] == [1, 0, 0]
    assert count_operators(plan_of(QUERIES["parse_keys"](spark, tiny_dir)), "Scan") == 1


@pytest.mark.parametrize(
    "name", ["score_unusual_activity", "lock_accounts", "format_accounts"]
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    spark, tiny_dir, plan_of, either_path, monkeypatch, name
):
    plans, original_stage = [], Scratch.stage
    monkeypatch.setattr(
        Scratch,
        "stage",
        lambda scratch, df: plans.append(plan_of(df)) or original_stage(scratch, df),
    )
    plans.append(plan_of(QUERIES[name](spark, tiny_dir)))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", "".join(plans))


def test_audit_sample_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(summaries.draw_audit_sample(common.journal(spark, tiny_dir)))
    assert re.search(r"row_number\(\), 50, Partial", plan)


def test_hot_account_is_not_resliced_per_hold(spark, slicing, monkeypatch):
    slice_calls = []
    original_independent_slices = payouts._independent_slices
    monkeypatch.setattr(
        payouts,
        "_independent_slices",
        lambda *args: slice_calls.append(args) or original_independent_slices(*args),
    )
    feed = make_df(
        spark,
        parse_shorthand("d1:5@0 w2:5@0 x1@3 r1@4 d3:1@5 d4:1@6") * 20,
        "payment_feed",
    )
    holds = {hours: timedelta(hours=hours) for hours in range(1, 7)}
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    journals = ledger.build_journals_by_hold(feed, holds, ["available"])
    assert dict(journals.groupBy("setting").min("available").collect()) == {
        1: -5,
        2: -5,
        3: -5,
        4: 0,
        5: 0,
        6: 0,
    }
    assert not slice_calls


def test_rows_are_replicated_per_hold_after_single_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(
        ledger.build_journals_by_hold(
            common.feed(spark, tiny_dir), hold_studies.CANDIDATE_HOLDS, ["available"]
        )
    )
    assert count_operators(plan, "Exchange") == 1
    assert not re.search(r"hashpartitioning\([^)]*setting", plan)
