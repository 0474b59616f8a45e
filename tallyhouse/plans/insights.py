"""Queries for aggregation, sampling, graph analysis and machine learning."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import publishing
from tallyhouse.models import anomalies, dispute_risk, forecast, segments
from tallyhouse.operators.cleansing import transactions
from tallyhouse.plans.common import load_claims, feed, resolve_output_dir, journal
from tallyhouse.reports import rings, summaries

# Training cutoffs: the risk models and the forecast only train on data known before these dates.
RISK_SPLIT = datetime(2025, 5, 1, tzinfo=UTC)
FORECAST_START = date(2025, 6, 1)


def outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up applied and rejected transactions by month, kind and outcome, with subtotals."""
    return summaries.build_outcome_rollup(journal(spark, data_dir))


def approx_active_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily client sketches and use them to estimate daily and 30-day active clients."""
    return summaries.estimate_active_clients(
        publishing.publish_client_sketches(
            feed(spark, data_dir), resolve_output_dir(spark, output)
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per partner and kind, for setting limits."""
    return summaries.estimate_amount_quantiles(feed(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that account for at least 0.5% of the feed's rows."""
    return summaries.find_heavy_hitters(feed(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 50 journal rows per kind and outcome."""
    return summaries.draw_audit_sample(journal(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by shared transaction ids."""
    return rings.find_linked_groups(load_claims(spark, data_dir, withdrawals=True))


def distance_to_locked_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's shortest-path distance to a locked account via shared transaction ids."""
    return rings.compute_distances_to_locked(
        load_claims(spark, data_dir, withdrawals=True)
    )


def predict_chargebacks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each new dispute ends in a chargeback."""
    return dispute_risk.predict_chargebacks(
        journal(spark, data_dir), RISK_SPLIT, resolve_output_dir(spark, output)
    )


def predict_deposit_disputes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each new deposit is disputed within 14 days."""
    return dispute_risk.predict_deposit_disputes(
        load_claims(spark, data_dir), RISK_SPLIT, resolve_output_dir(spark, output)
    )


def segment_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts into five behavioral segments."""
    return segments.segment_accounts(
        journal(spark, data_dir), resolve_output_dir(spark, output)
    )


def forecast_withdrawal_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each partner's daily payouts over a four-week horizon."""
    return forecast.forecast_payouts(
        journal(spark, data_dir), FORECAST_START, resolve_output_dir(spark, output)
    )


def score_unusual_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account-days by deviation from the account's baseline activity pattern and amounts."""
    return anomalies.score_daily_anomalies(
        transactions(feed(spark, data_dir), "client", "ts", "kind", "amount")
    )
