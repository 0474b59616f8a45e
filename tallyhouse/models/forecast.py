"""Daily payout forecasts per partner, for liquidity planning.

A forecast is the partner's recent level times a weekday seasonality factor. Per-partner data is noisy,
so the level is an exponentially weighted average and the weekday factors are pooled across partners.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import money_sum, money_or_zero
from tallyhouse.jobs.publishing import publish_table
from tallyhouse.operators.ledger import applied
from tallyhouse.sources.scratch import stage, staging_scope

HALF_LIFE_DAYS = 28


def forecast_payouts(
    journal: DataFrame, start: date, output_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Return forecasts and actuals for `horizon_days` days from `start`, fitting only on earlier payouts.

    Writes the `forecast` table, and an `errors` table with the sum of squared errors for both the
    forecast and a seasonal naive baseline that repeats the last week.
    """
    with staging_scope(journal.sparkSession):
        forecast = publish_table(
            build_forecast(
                stage(aggregate_daily_payouts(journal)), start, horizon_days
            ),
            f"{output_dir}/forecast",
        )
    errors = (
        F.sum((F.col(name) - F.col("actual")) ** 2).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    publish_table(
        forecast.agg(F.count("*").alias("partner_days"), *errors),
        f"{output_dir}/errors",
    )
    return forecast.drop("baseline")


def aggregate_daily_payouts(journal: DataFrame) -> DataFrame:
    """Return the payout count and total per partner and day, omitting days with no payouts."""
    return (
        journal.filter(applied("withdraw") & F.col("partner_id").isNotNull())
        .groupBy("partner_id", utc.to_utc_date("effective_at").alias("payout_date"))
        .agg(F.count("*").alias("payouts"), money_sum("moved").alias("paid"))
    )


def build_forecast(payouts: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return `actual`, `forecast` and `baseline` per forecast day for each partner seen before `start`."""
    age = F.datediff(F.lit(start), "payout_date")
    weekday = F.weekday("payout_date")
    paid = F.col("paid").cast("double")
    history = payouts.filter(F.col("payout_date") < F.lit(start))

    # Estimate weekly seasonality from counts, which are less noisy than amounts. Apply add-one smoothing.
    history_days, *counts = history.agg(
        F.max(age),
        *(F.sum(F.when(weekday == day, F.col("payouts"))) for day in range(7)),
    ).first()
    counts = [1 + (count or 0) for count in counts]
    weekday_factors = F.lit([7 * count / sum(counts) for count in counts])

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = (1 - decay ** (history_days or 1)) / (1 - decay)
    last_week = (
        F.sum(F.when((age <= 7) & (weekday == day), paid).otherwise(0))
        for day in range(7)
    )
    partner_stats = history.groupBy("partner_id").agg(
        (
            F.sum((paid * F.pow(decay, age - 1)).cast("decimal(38,6)")).cast("double")
            / total_weight
        ).alias("level"),
        F.array(*last_week).alias("last_week"),
    )
    forecast_dates = utc.date_sequence(
        F.lit(start), F.lit(start + timedelta(days=horizon_days - 1))
    )
    return (
        partner_stats.withColumn("payout_date", F.explode(forecast_dates))
        .join(payouts, ["partner_id", "payout_date"], "left")
        .select(
            "partner_id",
            "payout_date",
            money_or_zero("paid").alias("actual"),
            (F.col("level") * weekday_factors[weekday]).alias("forecast"),
            F.col("last_week")[weekday].alias("baseline"),
        )
    )
