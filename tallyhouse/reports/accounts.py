"""Account status reports: openings and locked, dormant or overdrawn accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import get_valid_deliveries, is_kind
from tallyhouse.operators.holds import FEED_ORDER, STANDARD_HOLD, Hold, hold_withdrawals
from tallyhouse.operators.ledger import (
    BALANCE_COLUMNS,
    applied,
    get_closing_balances,
    closing_balance_aggregates,
    has_account,
)
from tallyhouse.sources.scratch import stage


def find_account_openings(feed: DataFrame, hold: Hold = STANDARD_HOLD) -> DataFrame:
    """Return each account's opening deposit and the time it was first funded.

    No ledger replay is needed because an account's first positive deposit is never rejected.
    """
    effective_df = hold_withdrawals(get_valid_deliveries(feed), hold)
    is_funding = (is_kind("deposit") & (F.col("amount") > 0)).alias("funds")
    events_df = effective_df.select(
        "client",
        *FEED_ORDER,
        "effective_at",
        "partner_id",
        is_kind("deposit").alias("opens"),
        is_funding,
    )
    numbered_df = timeline.accumulate(
        events_df,
        ["client"],
        FEED_ORDER,
        distinct=True,
        census=feed,
        pos=timeline.count(),
    )
    return (
        numbered_df.filter("opens")
        .groupBy("client")
        .agg(
            F.min_by("seq", "pos").alias("opened_seq"),
            F.min("pos").alias("opened_pos"),
            F.min("effective_at").alias("opened_at"),
            F.min_by("partner_id", "pos").alias("partner_id"),
            F.min(F.when(F.col("funds"), F.col("effective_at"))).alias("funded_at"),
        )
    )


def classify_account_existence(
    feed: DataFrame, hold: Hold = STANDARD_HOLD
) -> DataFrame:
    """Classify non-deposit rows by whether the account existed at the time: `known`, `too_early` or `never_opened`."""
    events_df = hold_withdrawals(get_valid_deliveries(feed), hold).select(
        "client", *FEED_ORDER, "effective_at", "kind"
    )

    def compare_with_opening(
        df: DataFrame, client_timeline: timeline.Timeline
    ) -> DataFrame:
        opening = F.col("opening")
        status = (
            F.when(opening.isNull(), "never_opened")
            .when(opening < client_timeline.place, "known")
            .otherwise("too_early")
        )
        non_deposits_df = client_timeline.earliest(
            df, opening=is_kind("deposit")
        ).filter(~is_kind("deposit"))
        opened_at = opening["effective_at"].alias("opened_at")
        return non_deposits_df.select(
            "seq", "client", "kind", status.alias("standing"), opened_at
        )

    order_columns = [*FEED_ORDER, "effective_at"]
    return timeline.apply_per_key(
        events_df,
        ["client"],
        order_columns,
        compare_with_opening,
        distinct=True,
        census=feed,
    )


def summarize_locked_accounts(journal: DataFrame) -> DataFrame:
    """Return each locked account with the chargeback that locked it and counts of transactions blocked since."""
    is_blocked = F.col("outcome") == "account_locked"
    chargeback_pos = F.when(~is_blocked, F.col("pos"))
    lock_columns = {
        "lock_seq": "seq",
        "locked_at": "effective_at",
        "tx": "tx",
        "amount": "moved",
    }
    return (
        journal.filter(applied("chargeback") | is_blocked)
        .groupBy("client")
        .agg(
            *(
                F.min_by(column, chargeback_pos).alias(name)
                for name, column in lock_columns.items()
            ),
            F.count_if(is_kind("deposit")).alias("blocked_deposits"),
            F.count_if(is_kind("withdraw")).alias("blocked_withdrawals"),
            (F.count(chargeback_pos) - 1).alias("later_chargebacks"),
        )
    )


def build_status_periods(journal: DataFrame) -> DataFrame:
    """Return the contiguous periods in which each account was `good`, `disputed`, `overdrawn` or `locked`."""
    status = (
        F.when(F.col("locked"), "locked")
        .when(F.col("available") < 0, "overdrawn")
        .when(F.col("held") > 0, "disputed")
        .otherwise("good")
    )
    status_df = journal.filter(has_account()).select(
        "client", "pos", "effective_at", "available", status.alias("status")
    )
    is_period_start = ~F.col("status").eqNullSafe(F.col("previous"))

    def assign_period_numbers(
        df: DataFrame, client_timeline: timeline.Timeline
    ) -> DataFrame:
        with_previous_df = client_timeline.accumulate(
            df, previous=timeline.latest(F.col("status")).before()
        )
        return client_timeline.accumulate(
            with_previous_df, own_period=timeline.count(is_period_start)
        )

    # The first row of a period also provides the end timestamp of the previous period.
    row_period = F.col("own_period")
    periods = F.when(
        is_period_start & (row_period > 1), F.array(row_period - 1, row_period)
    ).otherwise(F.array(row_period))
    is_in_period = F.col("period_no") == row_period
    return (
        timeline.apply_per_key(status_df, ["client"], ["pos"], assign_period_numbers)
        .withColumn("period_no", F.explode(periods))
        .groupBy(
            "client",
            "period_no",
            F.when(is_in_period, F.col("status"))
            .otherwise(F.col("previous"))
            .alias("status"),
        )
        .agg(
            F.min("effective_at").alias("valid_from"),
            F.min(F.when(~is_in_period, F.col("effective_at"))).alias("valid_to"),
            F.min(F.when(is_in_period, F.col("available"))).alias("lowest_available"),
        )
    )


def find_dormant_accounts(journal: DataFrame, idle_days: int = 60) -> DataFrame:
    """Return funded accounts with no deposit or withdrawal for at least `idle_days` as of the end of the journal."""
    clients_df = stage(
        journal.groupBy("client").agg(
            *closing_balance_aggregates(),
            F.max(F.when(applied("deposit", "withdraw"), F.col("effective_at"))).alias(
                "last_active_at"
            ),
            F.max("effective_at").alias("last_row_at"),
        )
    )
    journal_end = clients_df.select(F.max("last_row_at")).scalar()
    days_inactive = utc.full_days_between("last_active_at", journal_end)
    inactivity_df = clients_df.select(
        "client", *BALANCE_COLUMNS, "last_active_at", days_inactive.alias("idle_days")
    )
    return inactivity_df.filter(
        (F.col("total") > 0) & (F.col("idle_days") >= idle_days)
    )


def find_most_overdrawn(journal: DataFrame, per_partner: int = 10) -> DataFrame:
    """Return the most overdrawn accounts per opening partner, with their shares of that partner's total overdraft.

    Spark applies the top-N limit within each task before the shuffle, so partner skew is not a problem.
    """
    available = F.col("available")
    causes_overdraft = (
        applied("dispute") & (available < 0) & (available + F.col("moved") >= 0)
    )
    accounts_df = get_closing_balances(
        journal,
        F.min_by("partner_id", F.when(is_kind("deposit"), F.col("pos"))).alias(
            "partner_id"
        ),
        F.max(F.when(causes_overdraft, F.col("effective_at"))).alias("overdrawn_since"),
    )
    overdrawn_df = stage(
        accounts_df.filter(available < 0).withColumn("overdraft", -available)
    )
    rank = F.row_number().over(
        Window.partitionBy("partner_id").orderBy(F.desc("overdraft"), "client")
    )
    totals_df = overdrawn_df.groupBy(F.col("partner_id").alias("partner")).agg(
        F.sum("overdraft").alias("owed")
    )
    share = (F.col("overdraft").cast("double") / F.col("owed").cast("double")).alias(
        "overdraft_share"
    )
    return (
        overdrawn_df.withColumn("place", rank)
        .filter(F.col("place") <= per_partner)
        .join(totals_df, F.col("partner_id").eqNullSafe(F.col("partner")))
        .select(
            "client",
            "partner_id",
            "place",
            "overdraft",
            "overdrawn_since",
            "locked",
            share,
        )
    )
