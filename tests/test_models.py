"""Test the models for quality on holdout periods, data leakage, and handling of degenerate inputs."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import anomalies, dispute_risk, forecast, risk, segments
from tallyhouse.operators import cleansing, ledger
from tallyhouse.plans import common, insights
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import SnapshotTable
from tests.logs import START, make_df, collect_records, parse_shorthand
from tests.plain_sql import assert_same_rows

ACCOUNTS_SCHEMA = "client bigint, deposits bigint, withdrawals bigint, disputes bigint, deposited decimal(28,4)"


@pytest.fixture(scope="module")
def journal(spark, data_root):
    return stage(common.journal(spark, os.path.join(data_root, "sf0.1")))


def area_under_roc(scores, labels):
    """Compute ROC AUC from score ranks: the probability that a positive example scores above a negative one."""
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_chargeback_model_meets_auc_threshold_on_holdout(spark, journal, tmp_path):
    predictions = dispute_risk.predict_chargebacks(
        journal, insights.RISK_SPLIT, str(tmp_path)
    ).toPandas()
    holdout_df = journal.where(
        ledger.applied("dispute") & (F.col("effective_at") >= insights.RISK_SPLIT)
    )
    assert sorted(predictions.dispute_seq) == sorted(
        row.seq for row in holdout_df.collect()
    )
    assert predictions.probability.between(0, 1).all()
    closed_disputes = predictions[predictions.status != "open"]
    auc = area_under_roc(
        closed_disputes.probability, closed_disputes.status == "charged_back"
    )
    assert auc >= 0.70
    assert SnapshotTable(
        spark, f"{tmp_path}/quality"
    ).read().first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_dispute_model_meets_auc_threshold_on_holdout(spark, journal, tmp_path):
    predictions = dispute_risk.predict_deposit_disputes(
        journal, insights.RISK_SPLIT, str(tmp_path)
    ).toPandas()
    holdout_df = journal.where(
        ledger.applied("deposit") & (F.col("effective_at") >= insights.RISK_SPLIT)
    )
    assert len(predictions) == holdout_df.count()
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc(predictions.probability, predictions.disputed) >= 0.68


def test_features_do_not_leak_future_or_simultaneous_events(spark):
    histories = [
        "d1:5@0 w2:2@1 x1@30 d4:9@40",
        "d1:5@0 w2:2@1 x1@30 r1@30 d3:70@40 x3@40 d4:9@40 x4@41 c4@42",
    ]
    rows = [
        row
        for client, shorthand in enumerate(histories)
        for row in parse_shorthand(shorthand, client)
    ]
    journal_df = stage(ledger.feed_journal(make_df(spark, rows, "payment_feed")))

    deposit_examples = dispute_risk.build_deposit_examples(journal_df).where(
        "amount = 9"
    )
    assert sorted((row.client, row.label) for row in deposit_examples.collect()) == [
        (0, False),
        (1, True),
    ]
    assert deposit_examples.drop("client", "seq", "label").distinct().count() == 1

    dispute_examples = dispute_risk.build_dispute_examples(journal_df).where("tx = 1")
    assert sorted((row.client, row.label) for row in dispute_examples.collect()) == [
        (0, None),
        (1, False),
    ]
    assert (
        dispute_examples.drop(
            "client", "dispute_seq", "status", "closed_seq", "closed_at", "label"
        )
        .distinct()
        .count()
        == 1
    )


def test_saved_model_handles_unseen_categories_and_single_class_training(
    spark, tmp_path
):
    examples = spark.range(200).selectExpr(
        "id / 100 AS size", "id % 3 AS sender", "id + id % 7 * 9 > 150 AS label"
    )
    unseen_df = spark.range(2).selectExpr(
        "id * 2.0D AS size", "nullif(id * 99, 0) AS sender"
    )

    def fit_and_score(train_df):
        risk.RiskModel(spark, str(tmp_path), ["size"], "sender").fit(train_df)
        reloaded_model = risk.RiskModel(spark, str(tmp_path), ["size"], "sender")
        return [row.probability for row in reloaded_model.score(unseen_df).collect()]

    low_score, high_score = fit_and_score(examples)
    assert 0 <= low_score < 0.5 < high_score <= 1
    assert fit_and_score(examples.repartition(3)) == [low_score, high_score]
    assert len(set(fit_and_score(examples.where("label")))) == 1
    assert fit_and_score(examples.limit(0)) == [0.5, 0.5]


def test_segmentation_has_low_inertia_and_is_deterministic(spark, journal, tmp_path):
    segmented_df = segments.segment_accounts(journal, str(tmp_path))
    segmented_pdf = segmented_df.toPandas()
    log_features = np.log1p(segmented_pdf[list(segments.FEATURE_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        (
            (
                scaled_features
                - scaled_features.groupby(segmented_pdf.segment).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(segmented_pdf.segment) == set(range(5))
    assert inertia <= 0.4 * (scaled_features**2).to_numpy().sum()
    assert segments.fit(segmented_df.repartition(5), 5) == segments.Segmentation.load(
        spark, f"{tmp_path}/segmentation"
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_segments(spark, distinct):
    deposit_counts = [0] * 3000 + list(range(distinct))
    rows = [
        {"deposits": count, "withdrawals": 0, "disputes": 2, "deposited": count}
        for count in deposit_counts
    ]
    accounts = make_df(spark, rows, ACCOUNTS_SCHEMA)
    assignments = (
        segments.fit(accounts, 5)
        .assign(accounts)
        .select("deposits", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == distinct


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, journal, tmp_path
):
    start = insights.FORECAST_START
    forecast_df = forecast.forecast_payouts(journal, start, str(tmp_path))
    daily_payouts = {}
    for row in collect_records(
        journal.where(ledger.applied("withdraw")).select(
            "partner_id", "effective_at", "moved"
        )
    ):
        key = row["partner_id"], row["effective_at"].date()
        daily_payouts[key] = daily_payouts.get(key, 0) + row["moved"]

    rows = forecast_df.collect()
    model_sse = 0.0
    baseline_sse = 0.0
    assert len(rows) == 28 * len(
        {
            partner
            for partner, day in daily_payouts
            if partner is not None and day < start
        }
    )
    for partner, day, actual, prediction in rows:
        assert actual == daily_payouts.get((partner, day), 0) and prediction >= 0
        model_sse += (prediction - float(actual)) ** 2
        baseline_sse += (
            float(
                daily_payouts.get(
                    (partner, start + timedelta(days=(day - start).days % 7 - 7)), 0
                )
                - actual
            )
            ** 2
        )
    assert model_sse < baseline_sse
    assert SnapshotTable(spark, f"{tmp_path}/errors").read().first()[
        1:
    ] == pytest.approx((model_sse, baseline_sse))

    history_only_df = forecast.build_forecast(
        forecast.aggregate_daily_payouts(journal.where(F.col("effective_at") < start)),
        start,
        28,
    )
    assert_same_rows(
        history_only_df.drop("actual", "baseline"), forecast_df.drop("actual")
    )


def test_injected_anomalies_rank_first_against_per_account_baselines(spark):
    def make_baseline(amount):
        return " ".join(
            f"d{day}:{amount + day % 3}@{24 * day + 12}" for day in range(60)
        )

    burst = " ".join(f"w{tx}:20@{24 * 60 + 12}" for tx in range(40))
    histories = [
        make_baseline(20) + f" w1:9000@{24 * 60 + 12}",
        make_baseline(20) + " " + burst,
        make_baseline(9000),
        "d1:30@12",
    ]
    rows = [
        row
        for client, shorthand in enumerate(histories)
        for row in parse_shorthand(shorthand, client)
    ]
    clean_df = cleansing.transactions(make_df(spark, rows, "payment_feed"))
    ranked = anomalies.score_daily_anomalies(clean_df).orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 184))
    anomaly_date = START.date() + timedelta(days=60)
    top_anomalies = {
        (row.client, row.activity_date, row.stands_out) for row in ranked[:2]
    }
    assert top_anomalies == {(0, anomaly_date, "size"), (1, anomaly_date, "burst")}
    assert ranked[1].score > 3 * ranked[2].score
