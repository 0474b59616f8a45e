"""Withdrawal reports: decisions, retries, pending withdrawals, velocity and FIFO funding allocation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import MONEY_TYPE, money_sum
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import (
    TRANSFER_KINDS,
    get_valid_deliveries,
    is_kind,
    filter_positive_transfers,
)
from tallyhouse.operators.holds import FEED_ORDER, STANDARD_HOLD, hold_withdrawals
from tallyhouse.operators.ledger import applied, settle
from tallyhouse.sources.lookup import semi_join
from tallyhouse.sources.scratch import stage


def decisions(journal: DataFrame) -> DataFrame:
    """Return each withdrawal with its outcome, the available balance before it and any shortfall."""
    available_before = F.col("available") + F.col("moved")
    shortfall = F.when(
        F.col("outcome") == "insufficient_funds", F.col("amount") - available_before
    )
    return journal.filter(is_kind("withdraw")).select(
        "seq",
        "client",
        "tx",
        "amount",
        F.col("effective_at").alias("released_at"),
        "outcome",
        available_before.cast(MONEY_TYPE).alias("available_before"),
        shortfall.cast(MONEY_TYPE).alias("shortfall"),
    )


def summarize_retries(journal: DataFrame) -> DataFrame:
    """Summarize attempts per client and withdrawal ID: the payout, if any, and the duplicate payouts prevented.

    Every attempt after a payout is `duplicate_tx` or `account_locked`. Neither outcome occurs before it.
    """
    outcome = F.col("outcome")
    amount = F.col("amount")
    is_duplicate = outcome == "duplicate_tx"
    attempts_before_payout = F.count_if(
        ~outcome.isin("applied", "duplicate_tx", "account_locked")
    )
    payout_cols = {"paid_seq": "seq", "paid_at": "effective_at", "amount": "amount"}
    return (
        journal.filter(is_kind("withdraw"))
        .groupBy("client", "tx")
        .agg(
            F.count("*").alias("attempts"),
            *(
                F.max(F.when(applied(), F.col(column))).alias(name)
                for name, column in payout_cols.items()
            ),
            F.when(F.bool_or(applied()), attempts_before_payout)
            .otherwise(F.count("*"))
            .alias("refused_before"),
            F.count_if(is_duplicate).alias("duplicates"),
            money_sum(amount, is_duplicate & (amount > 0)).alias("duplicate_amount"),
        )
    )


def find_pending_withdrawals(
    feed: DataFrame, cutoff: datetime, hold: timedelta = STANDARD_HOLD
) -> DataFrame:
    """Return the withdrawals on hold at `cutoff`, with their queue position and the available balance at that time.

    Only clients with a pending withdrawal are replayed, and only up to the cutoff.
    """
    feed_to_cutoff = feed.filter(F.col("ts") <= utc.timestamp_literal(cutoff))
    recent = feed_to_cutoff.filter(F.col("ts") > utc.timestamp_literal(cutoff - hold))
    pending = stage(
        hold_withdrawals(get_valid_deliveries(recent).filter(is_kind("withdraw")), hold)
    )
    queues = timeline.accumulate(
        pending,
        ["client"],
        FEED_ORDER,
        distinct=True,
        census=pending,
        queue_pos=timeline.count(),
        queued_amount=timeline.total(F.when(F.col("amount") > 0, F.col("amount"))),
    )
    history = semi_join(feed_to_cutoff, pending, ["client"])
    effective = hold_withdrawals(get_valid_deliveries(history), hold).filter(
        F.col("effective_at") <= utc.timestamp_literal(cutoff)
    )
    balances = stage(settle(effective, census=history).select("client", "available"))
    return queues.join(balances, "client", "left").select(
        "seq",
        "client",
        "tx",
        "amount",
        F.col("effective_at").alias("release_at"),
        "queue_pos",
        F.col("queued_amount").cast(MONEY_TYPE),
        "available",
    )


def compute_velocity(
    feed: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each withdrawal request, total the client's requested deposits and withdrawals over the trailing `window`.

    Each transfer is added to the running totals at its timestamp and subtracted one window later. A request
    reads the totals after all updates at its own timestamp. The cost is linear regardless of rows per window.
    """
    add_sign, expire_sign, read_sign = 1, -1, 0

    def build_event(event_time: Column, sign: int) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(sign == read_sign).alias("reads"),
            F.lit(sign).alias("sign"),
        )

    ts, sign = F.col("ts"), F.col("sign")
    events = (
        filter_positive_transfers(get_valid_deliveries(feed))
        .select(
            "*",
            F.inline(
                F.array(
                    build_event(ts, add_sign),
                    build_event(utc.add_duration(ts, window), expire_sign),
                    build_event(ts, read_sign),
                )
            ),
        )
        .filter(is_kind("withdraw") | ~F.col("reads"))
        .select("client", "at", "reads", "seq", "sign", "kind", "amount")
    )
    running_totals = timeline.accumulate(
        events,
        ["client"],
        ["at", "reads", "seq"],
        distinct=True,
        census=feed,
        withdrawals=timeline.total(F.when(is_kind("withdraw"), sign)),
        withdrawn=timeline.total(F.when(is_kind("withdraw"), sign * F.col("amount"))),
        deposits=timeline.total(F.when(is_kind("deposit"), sign)),
        deposited=timeline.total(F.when(is_kind("deposit"), sign * F.col("amount"))),
        last_deposit_at=timeline.running_max(
            F.when(is_kind("deposit") & (sign == add_sign), F.col("at"))
        ),
    )
    return (
        running_totals.filter("reads")
        .withColumns(
            {name: F.col(name).cast(MONEY_TYPE) for name in ("withdrawn", "deposited")}
        )
        .select(
            "seq",
            "client",
            "amount",
            "withdrawals",
            "withdrawn",
            "deposits",
            "deposited",
            "last_deposit_at",
        )
    )


def allocate_funding_fifo(journal: DataFrame) -> DataFrame:
    """Allocate each payout to the deposits that funded it, in FIFO order.

    Separate running totals map a client's deposits and payouts to intervals of cumulative amount.
    Each interval start begins a new overlap between one deposit and one payout, so a single
    sweep-line pass finds all overlaps without pairwise comparisons.
    """
    transfers = (
        journal.filter(applied(*TRANSFER_KINDS, "chargeback"))
        .groupBy("client", "tx", is_kind("withdraw").alias("payout"))
        .agg(
            F.min("pos").alias("pos"),
            F.min_by("seq", "pos").alias("seq"),
            F.max("amount").alias("amount"),
            F.bool_or(is_kind("chargeback")).alias("charged_back"),
        )
        .drop("tx")
    )

    def find_overlaps(df: DataFrame, pos_timeline: timeline.Timeline) -> DataFrame:
        cumulative = pos_timeline.accumulate(
            df, "payout", end=timeline.total(F.col("amount"))
        )
        intervals, amount_timeline = pos_timeline.reorder(
            cumulative.withColumn("start", F.expr("end - amount")), ["start", "payout"]
        )
        interval = F.struct("seq", "end", "charged_back")
        is_payout = F.col("payout")
        return amount_timeline.accumulate(
            intervals,
            source=timeline.latest(F.when(~is_payout, interval)),
            target=timeline.latest(F.when(is_payout, interval)),
        )

    return (
        timeline.apply_per_key(transfers, ["client"], ["pos"], find_overlaps)
        .filter(F.col("target").isNotNull())
        .select(
            F.col("target.seq").alias("withdrawal_seq"),
            F.col("source.seq").alias("deposit_seq"),
            "client",
            (F.least("source.end", "target.end") - F.col("start"))
            .cast(MONEY_TYPE)
            .alias("amount"),
            "source.charged_back",
        )
        .filter(F.col("amount") > 0)
    )
