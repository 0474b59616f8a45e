"""Account-days that depart from the account's own habits, found without labels.

Each day is compared with the account's other active days, so that it cannot hide in its own
baseline. An account with few days borrows from the spread and the averages of all accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import money_sum
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import is_kind, positive_transfers
from tallyhouse.sources.scratch import stage

# How many of its own days the population's mean and its variance are worth in an account's baseline.
_MEAN_PRIOR_DAYS, _VARIANCE_PRIOR_DAYS = 1, 10

# Keeps a measure that hardly varies from turning a trifle into an outlier.
_LEAST_VARIANCE = 0.1


def unusual_days(transactions: DataFrame) -> DataFrame:
    """Every account-day with its `score`, the measure that stands out most, and its `rank` for review.

    The score is the length of the day's upward departures, in standard deviations: more requests
    (`burst`), larger ones (`size`), more of them before 06:00 UTC (`night`), or a longer `silence`.
    """
    days = stage(_measured_days(transactions))
    measures = ("burst", "size", "night", "silence")
    overall = (
        F.struct(F.round(F.avg(name), 8), F.round(F.var_pop(name), 8))
        for name in measures
    )
    population = days.agg(*overall).first()
    departures = {
        name: _departure(name, *moments) for name, moments in zip(measures, population)
    }

    strongest = F.greatest(
        *(
            F.struct(F.col(name).alias("departure"), F.lit(name).alias("name"))
            for name in measures
        )
    )
    scored = days.withColumns(departures).select(
        "client",
        "activity_date",
        "requests",
        "deposited",
        "withdrawn",
        F.round(F.sqrt(sum(F.col(name) ** 2 for name in measures)), 6).alias("score"),
        F.when(strongest["departure"] > 0, strongest["name"]).alias("stands_out"),
    )
    return timeline.ranked(scored, F.desc("score"), "client", "activity_date")


def _measured_days(transactions: DataFrame) -> DataFrame:
    at_night = utc.hour("ts") < 6
    previous_day = F.lag("activity_date").over(
        Window.partitionBy("client").orderBy("activity_date")
    )
    return (
        positive_transfers(transactions)
        .groupBy("client", utc.day("ts").alias("activity_date"))
        .agg(
            F.count("*").alias("requests"),
            money_sum("amount", is_kind("deposit")).alias("deposited"),
            money_sum("amount", is_kind("withdraw")).alias("withdrawn"),
            F.log(F.count("*")).alias("burst"),
            F.log1p(F.max("amount")).alias("size"),
            F.log1p(F.count_if(at_night)).alias("night"),
        )
        .withColumn("silence", F.log(F.datediff("activity_date", previous_day)))
    )


def _departure(
    measure: str, overall_mean: float | None, overall_variance: float | None
) -> Column:
    """By how many standard deviations a day exceeds the account's other days; zero if it does not.

    The window holds one row per day, in a fixed order so that its sums are repeatable.
    """
    value = F.col(measure)
    by_day = Window.partitionBy("client").orderBy("activity_date")
    account = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = F.count(value).over(account) - 1
    total = F.sum(value).over(account) - value
    squares = F.sum(value * value).over(account) - value * value
    mean = F.try_divide(
        total + _MEAN_PRIOR_DAYS * (overall_mean or 0.0), others + _MEAN_PRIOR_DAYS
    )
    scatter = squares - 2 * mean * total + others * mean * mean
    variance = (scatter + _VARIANCE_PRIOR_DAYS * (overall_variance or 0.0)) / (
        others + _VARIANCE_PRIOR_DAYS
    )
    return F.greatest(
        (value - mean) / F.sqrt(F.greatest(variance, F.lit(_LEAST_VARIANCE))),
        F.lit(0.0),
    )
