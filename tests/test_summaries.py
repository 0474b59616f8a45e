"""Validate approximate aggregates and the audit sample against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import pytest

from tallyhouse.plans import common, insights
from tallyhouse.reports import summaries
from tests.logs import collect_records
from tests.plain_sql import DuckDbReference, assert_same_rows


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(folder):
    return DuckDbReference(folder).result("classify_transactions").to_pylist()


def test_approx_active_clients_within_tolerance(spark, folder, clean):
    clients_by_day = defaultdict(list)
    for row in clean:
        clients_by_day[row["ts"].date()].append(row["client"])
    estimates = insights.approx_active_clients(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(clients)) for day, clients in clients_by_day.items()
    )
    for day, _, daily, monthly in estimates:
        for estimate, window_days in ((daily, 1), (monthly, 30)):
            exact = len(
                {
                    client
                    for offset in range(window_days)
                    for client in clients_by_day.get(day - timedelta(days=offset), ())
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_amount_quantiles_within_tolerance(spark, folder, clean):
    amounts_by_group = defaultdict(list)
    for row in clean:
        if (row["amount"] or 0) > 0:
            amounts_by_group[row["partner_id"], row["kind"]].append(row["amount"])
    estimates = insights.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*group, len(amounts)) for group, amounts in amounts_by_group.items()
    )
    for row in estimates:
        amounts = amounts_by_group[row.partner_id, row.kind]
        for name, quantile in summaries.QUANTILES.items():
            assert row[name] in amounts
            assert (
                sum(amount < row[name] for amount in amounts) / len(amounts)
                <= quantile + 0.005
            )
            assert (
                sum(amount <= row[name] for amount in amounts) / len(amounts)
                >= quantile - 0.005
            )


def test_approx_heavy_clients_match_exact_counts(spark, folder):
    counts = Counter(
        row["client"]
        for row in collect_records(common.feed(spark, folder).filter("client >= 0"))
    )
    heavy_hitters = [
        (client, count, counts.total())
        for client, count in counts.items()
        if count * 200 >= counts.total()
    ]
    assert sorted(
        map(tuple, insights.approx_heavy_clients(spark, folder).collect())
    ) == sorted(heavy_hitters)


def test_audit_sample_is_stratified_and_deterministic(spark, folder):
    journal_df = common.journal(spark, folder)
    seqs_by_stratum = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in collect_records(journal_df):
        seqs_by_stratum[row["kind"], row["outcome"]].append(row["seq"])
    sample = insights.audit_sample(spark, folder).toArrow()
    for row in sample.to_pylist():
        samples_by_stratum[row["kind"], row["outcome"]].append(row)

    for stratum, seqs in seqs_by_stratum.items():
        sampled_seqs = {row["seq"] for row in samples_by_stratum[stratum]}
        assert (
            len(sampled_seqs & set(seqs))
            == len(samples_by_stratum[stratum])
            == min(50, len(seqs))
        )
        assert {row["stratum_rows"] for row in samples_by_stratum[stratum]} == {
            len(seqs)
        }
        assert sum(
            row["weight"] for row in samples_by_stratum[stratum]
        ) == pytest.approx(len(seqs))
        assert (
            len(seqs) < 100
            or 10 <= sum(seq < median(seqs) for seq in sampled_seqs) <= 40
        )
    assert_same_rows(summaries.draw_audit_sample(journal_df.repartition(3)), sample)
