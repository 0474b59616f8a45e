"""What-if analysis of alternative dispute windows, used to choose the withdrawal hold."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleansing import is_kind
from tallyhouse.operators.holds import (
    END_OF_INPUT,
    MINIMAL_HOLD,
    NO_HOLD,
    STANDARD_HOLD,
    Hold,
)
from tallyhouse.operators.ledger import (
    BALANCE_COLUMNS,
    applied,
    get_closing_balances,
    feed_journal,
    build_journals_by_hold,
)
from tallyhouse.session import create_local_df
from tallyhouse.sources.lookup import semi_join
from tallyhouse.sources.scratch import stage

CANDIDATE_HOLDS = {
    "none": NO_HOLD,
    "1ms": MINIMAL_HOLD,
    "1h": timedelta(hours=1),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
    "end_of_input": END_OF_INPUT,
}

# Number of shortest holds evaluated in the first pass over all overdrawn accounts.
_INITIAL_CANDIDATES = 7

_EXPOSURE_COLUMNS = ("client", "kind", "moved", "available")


def sweep_holds(
    feed: DataFrame, holds: Mapping[str, Hold] = CANDIDATE_HOLDS
) -> DataFrame:
    """Return one row per candidate hold, summarizing paid withdrawals and the resulting overdrafts."""
    accounts_df = get_closing_balances(
        build_journals_by_hold(
            feed, holds, ("client", "pos", "kind", "outcome", "moved", *BALANCE_COLUMNS)
        ),
        F.count_if(applied("withdraw")).alias("paid"),
        money_sum("moved", is_kind("withdraw")).alias("paid_amount"),
        F.count_if(F.col("outcome") == "insufficient_funds").alias("unfunded"),
        account=("client", "setting"),
    )
    settings_df = create_local_df(
        feed.sparkSession, [(name,) for name in holds], "setting string"
    )
    is_overdrawn = F.col("available") < 0
    return (
        accounts_df.unionByName(settings_df, allowMissingColumns=True)
        .groupBy("setting")
        .agg(
            F.sum("paid").alias("paid"),
            money_sum("paid_amount").alias("paid_amount"),
            F.sum("unfunded").alias("unfunded"),
            F.count_if(is_overdrawn).alias("overdrawn_accounts"),
            money_sum(-F.col("available"), is_overdrawn).alias("overdraft"),
            money_sum("held").alias("held"),
            F.count_if("locked").alias("locked_accounts"),
        )
        .fillna(0, ["paid", "unfunded"])
    )


def find_outcome_changes(feed: DataFrame, hold: Hold = STANDARD_HOLD) -> DataFrame:
    """Return withdrawals whose outcome differs with and without the hold, including indirect effects."""
    holds = {"outcome_without": NO_HOLD, "outcome_with": hold}
    return (
        build_journals_by_hold(
            feed,
            holds,
            ("seq", "client", "tx", "amount", "outcome"),
            withdrawals_only=True,
        )
        .groupBy("seq", "client", "tx", "amount")
        .agg(
            *(
                F.max(F.when(F.col("setting") == name, F.col("outcome"))).alias(name)
                for name in holds
            )
        )
        .filter("outcome_without != outcome_with")
    )


def find_shortest_safe_hold(feed: DataFrame, days: range = range(2, 31)) -> DataFrame:
    """For each account that was ever overdrawn, find the shortest hold in `days` that prevents any overdraft.

    A longer hold is not always safer, so binary search does not apply. Most accounts are safe with one
    of the first few candidates, so only the remaining accounts are replayed with the longer holds.
    """
    journal = feed_journal(feed, columns=_EXPOSURE_COLUMNS)
    overdrawn_df = stage(
        journal.groupBy("client")
        .agg(*_exposure_aggregates())
        .filter("worst_available < 0")
    )
    safe_holds_df = stage(
        _find_first_safe_hold(feed, overdrawn_df, days[:_INITIAL_CANDIDATES])
    )
    if remaining_days := days[_INITIAL_CANDIDATES:]:
        safe_holds_df = safe_holds_df.union(
            _find_first_safe_hold(
                feed,
                overdrawn_df.join(safe_holds_df, "client", "left_anti"),
                remaining_days,
            )
        )
    return overdrawn_df.join(safe_holds_df, "client", "left").select(
        "client", "worst_available", "safe_days", "withdrawn", "safe_withdrawn"
    )


def _find_first_safe_hold(
    feed: DataFrame, accounts: DataFrame, days: range
) -> DataFrame:
    holds = {num_days: timedelta(days=num_days) for num_days in days}
    return (
        build_journals_by_hold(
            semi_join(feed, accounts, ["client"]), holds, _EXPOSURE_COLUMNS
        )
        .groupBy("client", "setting")
        .agg(*_exposure_aggregates())
        .filter("worst_available >= 0")
        .groupBy("client")
        .agg(
            F.min("setting").alias("safe_days"),
            F.min_by("withdrawn", "setting").alias("safe_withdrawn"),
        )
    )


def _exposure_aggregates() -> list[Column]:
    return [
        F.min("available").alias("worst_available"),
        money_sum("moved", is_kind("withdraw")).alias("withdrawn"),
    ]
