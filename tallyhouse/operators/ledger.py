"""Compute transaction outcomes and running account balances.

Each account's rows are applied in order. A row is rejected with the first matching reason below,
and a rejected row does not change the balances:

    any kind    no_account           no deposit row, applied or rejected, has opened the account
    deposit     account_locked, duplicate_tx, non_positive_amount
    withdraw    account_locked, duplicate_tx, non_positive_amount, insufficient_funds
    dispute     already_disputed, unknown_deposit
    resolve     not_disputed
    chargeback  not_disputed

Deposits increase the available funds and withdrawals decrease them. A dispute moves its deposit's
amount from available to held, a resolve moves it back, and a chargeback removes it and permanently
locks the account. Claims (disputes, resolves and chargebacks) ignore the lock, and a closed dispute
can be reopened.

Only withdrawals depend on a balance. Deposits and claims are therefore evaluated first, using running
aggregates per transaction id, and withdrawals are then evaluated against the resulting funds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.operators import payouts
from tallyhouse.operators.cleansing import (
    CLAIM_KINDS,
    TRANSFER_KINDS,
    get_valid_deliveries,
    is_kind,
)
from tallyhouse.operators.holds import (
    FEED_ORDER,
    STANDARD_HOLD,
    Hold,
    hold_micros,
    hold_withdrawals,
)
from tallyhouse.operators.payout_scan import DUPLICATE, PAID
from tallyhouse.operators.timeline import (
    SLICE,
    SlicedTimeline,
    Timeline,
    count,
    first,
    latest,
    apply_per_key,
    total,
)

BALANCE_COLUMNS = ("available", "held", "total", "locked")
ACCOUNT_SCHEMA = f"client bigint, available {MONEY_TYPE}, held {MONEY_TYPE}, total {MONEY_TYPE}, locked boolean"

# Minimum set of live feed columns required by `replay`.
FEED_INPUT_COLUMNS = ("client", *FEED_ORDER, "kind", "tx", "amount")

# Output columns of a feed's journal.
JOURNAL_COLUMNS = (
    "seq",
    "client",
    "pos",
    "effective_at",
    "partner_id",
    "kind",
    "tx",
    "amount",
    "outcome",
    "moved",
    *BALANCE_COLUMNS,
)

# Columns that `OpeningState` requires from prior entries, in addition to the account key and `tx`.
TX_STATE_COLUMNS = ("kind", "amount", "outcome")

# Sort key for a feed's deposits and claims, whose relative order is the same under any hold.
CLAIM_ORDER = ("effective_at", "seq")

# State rows from previous runs sort before new rows by `era`, with the transaction id as a tiebreaker.
_ERA, _TIEBREAK = "era", "tiebreak"
_EARLIER_DEPOSIT, _EARLIER_WITHDRAWAL, _EARLIER_DISPUTE, _OPENING, _NEW = range(5)

# `deposit` is the deposit already credited under the row's `tx`; `disputed` is true while its amount is held.
_CLAIM_OUTCOME_SQL = """
    CASE
        WHEN kind IN ('withdraw', 'opening') THEN NULL
        WHEN opened_by IS NULL OR place < opened_by THEN 'no_account'
        WHEN kind = 'deposit' THEN CASE
            WHEN place > locked_by THEN 'account_locked'
            WHEN deposit IS NOT NULL THEN 'duplicate_tx'
            WHEN amount <= 0 THEN 'non_positive_amount'
            ELSE 'applied'
        END
        WHEN kind = 'dispute' THEN CASE
            WHEN deposit IS NULL THEN 'unknown_deposit'
            WHEN disputed THEN 'already_disputed'
            ELSE 'applied'
        END
        WHEN deposit IS NOT NULL AND disputed THEN 'applied'
        ELSE 'not_disputed'
    END
"""

# `locked` is null until the account is opened; `verdict` comes from the payout scan.
_OUTCOME_SQL = f"""
    CASE
        WHEN kind != 'withdraw' THEN outcome
        WHEN locked IS NULL THEN 'no_account'
        WHEN locked THEN 'account_locked'
        WHEN verdict = {DUPLICATE} THEN 'duplicate_tx'
        WHEN amount <= 0 THEN 'non_positive_amount'
        WHEN verdict = {PAID} THEN 'applied'
        ELSE 'insufficient_funds'
    END
"""


@cache
def applied(*kinds: str) -> Column:
    """Return a predicate for applied journal rows, optionally restricted to the given kinds."""
    is_applied = F.col("outcome") == "applied"
    return is_applied & is_kind(*kinds) if kinds else is_applied


def has_account() -> Column:
    """Return a predicate for journal rows that belong to an opened account and therefore have balances."""
    return F.col("outcome") != "no_account"


@cache
def available_change() -> Column:
    """Return a journal row's change in available funds, or null for kinds that do not affect them."""
    moved = F.col("moved")
    return F.when(is_kind("deposit", "resolve"), moved).when(
        is_kind("withdraw", "dispute"), -moved
    )


@cache
def held_change() -> Column:
    """Return a journal row's change in held funds, or null for kinds that do not affect them."""
    moved = F.col("moved")
    return F.when(is_kind("dispute"), moved).when(
        is_kind("resolve", "chargeback"), -moved
    )


@dataclass(frozen=True)
class OpeningState:
    """State carried over from previous runs.

    `accounts` has the account key and `BALANCE_COLUMNS`. The optional `journal` contains prior entries
    for the transaction ids in the new rows, so prior deposits can be disputed and duplicate ids detected.
    """

    accounts: DataFrame
    journal: DataFrame | None = None


def replay(
    rows: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    account: Sequence[str] = ("client",),
    opening: OpeningState | None = None,
    census: DataFrame | None = None,
    columns: Sequence[str] = (),
    withdrawals_only: bool = False,
    with_withdrawals: bool = True,
) -> DataFrame:
    """Build the journal: each row with its `pos`, `outcome`, amount `moved` and resulting `BALANCE_COLUMNS`.

    `rows` must have `kind`, `tx`, `amount` and the `order` and `account` columns. Other columns pass
    through, and exact duplicates are dropped. If `opening` is given, balances continue from it, but `pos`
    counts only the new rows. See `timeline.apply_per_key` for `census`.

    Spark cannot push filters or projections through the payout scan, so passing `columns` or
    `withdrawals_only` is cheaper than selecting or filtering afterwards. Set `with_withdrawals=False`
    to process only deposits and claims, which runs entirely in the JVM.
    """
    columns = columns or (*rows.columns, "pos", "outcome", "moved", *BALANCE_COLUMNS)
    if not with_withdrawals:
        rows = rows.filter(~is_kind("withdraw"))
    if opening:
        rows, order = _with_opening_state(rows, order, account, opening)

    def compute_outcomes(df: DataFrame, timeline: Timeline) -> DataFrame:
        claims_df = _with_claim_outcomes(df, timeline)
        return _with_withdrawal_outcomes(
            claims_df, timeline, columns, withdrawals_only, with_withdrawals
        )

    return apply_per_key(
        rows,
        account,
        order,
        compute_outcomes,
        distinct=True,
        census=census,
        first_within=["tx"],
    )


def feed_journal(
    feed: DataFrame,
    hold: Hold = STANDARD_HOLD,
    columns: Sequence[str] = JOURNAL_COLUMNS,
    withdrawals_only: bool = False,
) -> DataFrame:
    """Clean a raw feed, apply the withdrawal hold and build its journal with `replay`."""
    transactions_df = hold_withdrawals(get_valid_deliveries(feed), hold).drop(
        "ts", "received_at"
    )
    return replay(
        transactions_df, census=feed, columns=columns, withdrawals_only=withdrawals_only
    )


def build_lock_journal(feed: DataFrame, hold: Hold = STANDARD_HOLD) -> DataFrame:
    """Build a raw feed's journal with only balance-independent outcomes, skipping the payout scan.

    The result has no balances, and a withdrawal's `outcome` is null unless it is `account_locked`.
    """
    transactions_df = hold_withdrawals(get_valid_deliveries(feed), hold).drop(
        "ts", "received_at"
    )

    def compute_outcomes(df: DataFrame, timeline: Timeline) -> DataFrame:
        outcome_sql = (
            "if(kind = 'withdraw' AND locked, 'account_locked', outcome) AS outcome"
        )
        funds_df = _with_running_funds(_with_claim_outcomes(df, timeline), timeline)
        return funds_df.selectExpr(
            *transactions_df.columns, "pos", outcome_sql, "moved"
        )

    return apply_per_key(
        transactions_df,
        ["client"],
        FEED_ORDER,
        compute_outcomes,
        distinct=True,
        census=feed,
        first_within=["tx"],
    )


def build_claims_journal(feed: DataFrame, withdrawals: bool = False) -> DataFrame:
    """Build the hold-independent part of a raw feed's journal, at about half the cost of the full journal.

    Deposits and claims get `outcome` and `moved`; `pos` and balances are omitted. `deposit` is a struct
    of the `effective_at`, `seq` and `amount` of the deposit already credited under the row's `tx`, if any.
    If `withdrawals` is true, withdrawals are included with no hold applied and a null outcome.
    """
    valid_df = (
        get_valid_deliveries(feed)
        .withColumnRenamed("ts", "effective_at")
        .drop("received_at")
    )

    def compute_outcomes(df: DataFrame, timeline: Timeline) -> DataFrame:
        deposit = F.expr(
            "nvl2(deposit, struct(deposit.place.*, deposit.amount), NULL) AS deposit"
        )
        return _with_claim_outcomes(df, timeline).select(
            *valid_df.columns, "outcome", "moved", deposit
        )

    input_df = valid_df if withdrawals else valid_df.filter(~is_kind("withdraw"))
    return apply_per_key(
        input_df,
        ["client"],
        CLAIM_ORDER,
        compute_outcomes,
        distinct=True,
        census=feed,
        first_within=["tx"],
    )


def build_journals_by_hold(
    feed: DataFrame,
    holds: Mapping[str | int, Hold],
    columns: Sequence[str],
    withdrawals_only: bool = False,
) -> DataFrame:
    """Return the given `columns` of a raw feed's journal for each hold, with the hold's key as `setting`.

    Deposit and claim outcomes do not depend on the hold, so only withdrawals are re-evaluated.
    A non-skewed account is shuffled once, and its rows are replicated per hold within its task.

    Partitioning by hold already spreads a skewed account across tasks, and slicing would shuffle each copy
    several more times. Its journal for one hold is therefore sliced only if it exceeds one core's share of the work.
    """
    map_args = (
        expr for key, hold in holds.items() for expr in (F.lit(key), hold_micros(hold))
    )
    hold_settings = F.explode(F.create_map(*map_args)).alias("setting", "hold")
    valid_df = get_valid_deliveries(feed).drop("received_at", "partner_id")
    compute_outcomes = partial(
        _with_withdrawal_outcomes,
        columns=("setting", *columns),
        withdrawals_only=withdrawals_only,
    )
    keys_df = feed.select("client", hold_settings)
    num_cores = feed.sparkSession.sparkContext.defaultParallelism

    def replay_per_hold(df: DataFrame, timeline: Timeline) -> DataFrame:
        expanded_df = _expand_by_hold(
            _with_claim_outcomes(df, timeline), hold_settings, columns
        )
        keys = ["client", "setting"]
        if isinstance(timeline, SlicedTimeline):
            return apply_per_key(
                expanded_df.drop(SLICE),
                keys,
                FEED_ORDER,
                compute_outcomes,
                census=keys_df,
                shares=num_cores,
            )
        return compute_outcomes(expanded_df, Timeline(keys, FEED_ORDER))

    order = ["ts", "seq"]
    return apply_per_key(
        valid_df,
        ["client"],
        order,
        replay_per_hold,
        distinct=True,
        census=feed,
        first_within=["tx"],
        fan_out=len(holds),
    )


def _expand_by_hold(
    claims_df: DataFrame, hold_settings: Column, columns: Sequence[str]
) -> DataFrame:
    """Replicate rows per setting and apply its hold. For non-withdrawals, null out `tx` and `amount` unless in `columns`."""
    masked_columns = {
        name: F.when(is_kind("withdraw"), F.col(name))
        for name in ("tx", "amount")
        if name not in columns
    }
    expanded_df = (
        claims_df.drop("deposit").withColumns(masked_columns).select("*", hold_settings)
    )
    return hold_withdrawals(expanded_df, F.col("hold")).drop(
        "ts", "effective_at", "hold"
    )


def closing_balance_aggregates() -> list[Column]:
    """Return aggregates that select `BALANCE_COLUMNS` from the last row in a group of one account's journal rows."""
    return [F.max_by(name, "pos").alias(name) for name in BALANCE_COLUMNS]


def get_closing_balances(
    journal_df: DataFrame, *aggregates: Column, account: Sequence[str] = ("client",)
) -> DataFrame:
    """Return one row per account with its final `BALANCE_COLUMNS` and any additional `aggregates`."""
    return (
        journal_df.groupBy(*account)
        .agg(*closing_balance_aggregates(), *aggregates)
        .filter(F.col("total").isNotNull())
    )


def settle(
    rows: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    account: Sequence[str] = ("client",),
    opening: OpeningState | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute closing balances for the accounts in `rows`. See `replay` for the arguments."""
    rows = rows.select(*account, *order, "kind", "tx", "amount")
    if opening:
        rows, order = _with_opening_state(rows, order, account, opening)

    def compute_balances(df: DataFrame, timeline: Timeline) -> DataFrame:
        funds_df = _with_running_funds(_with_claim_outcomes(df, timeline), timeline)
        return payouts.compute_closing_rows(
            funds_df, timeline, "pos", "held", "locked"
        ).withColumns(_output_balance_columns())

    balances_df = apply_per_key(
        rows,
        account,
        order,
        compute_balances,
        distinct=True,
        census=census,
        first_within=["tx"],
    )
    return get_closing_balances(balances_df.filter("pos > 0"), account=account)


def _with_claim_outcomes(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `outcome` and `moved` for deposits and claims, and flag repeated withdrawals as `retry`.

    After any claim on a credited deposit, applied or not, a dispute is open if and only if that claim
    was a dispute. The lock position is computed without excluding the rows it blocks. This is safe
    because the first chargeback always references an earlier deposit.
    """
    columns = rows.columns
    sort_key = timeline.place.alias("place")
    rows = timeline.accumulate(
        rows,
        "tx",
        candidate=first(
            F.when(
                F.expr("kind = 'deposit' AND amount > 0"), F.struct(sort_key, "amount")
            )
        ).before(),
        claim=latest(
            F.when(is_kind(*CLAIM_KINDS), F.struct(sort_key, "kind"))
        ).before(),
        tries=count(F.expr("kind = 'withdraw' AND amount > 0")).before(),
    )
    if _ERA in columns:
        rows = rows.filter(F.col(_ERA) >= _OPENING)

    rows = timeline.earliest(
        rows.withColumn(
            "disputed",
            F.expr("claim.kind = 'dispute' AND claim.place > candidate.place"),
        ),
        opened_by=is_kind("deposit", "opening"),
        locked_by=F.expr(
            f"(kind = 'chargeback' AND disputed) OR {_opening_balance_sql(columns, 'locked')}"
        ),
    )
    rows = rows.withColumns(
        {
            "place": sort_key,
            "deposit": F.expr("if(candidate.place > locked_by, NULL, candidate)"),
            "retry": F.expr("tries > 0"),
        }
    )
    moved_sql = f"CAST(if(outcome = 'applied', coalesce(deposit.amount, amount), 0) AS {MONEY_TYPE}) AS moved"
    return rows.withColumn("outcome", F.expr(_CLAIM_OUTCOME_SQL)).selectExpr(
        *columns, "outcome", moved_sql, "deposit", "retry"
    )


def _with_running_funds(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `pos`, `held`, `locked`, `funds` (available balance ignoring withdrawals) and the scan's `request` flag."""
    columns = [name for name in rows.columns if name not in ("deposit", "opening")]
    available, held, locked = (
        F.expr(_opening_balance_sql(rows.columns, name))
        for name in ("available", "held", "locked")
    )
    return timeline.accumulate(
        rows,
        pos=count(F.expr("kind != 'opening'")),
        openings=count(is_kind("deposit", "opening")),
        locks=count(applied("chargeback") | locked),
        funds=total(F.coalesce(available_change(), available)),
        held=total(F.coalesce(held_change(), held)),
    ).selectExpr(
        *columns,
        "pos",
        "funds",
        "held",
        "if(openings > 0, locks > 0, NULL) AS locked",
        "kind = 'withdraw' AND locks = 0 AS request",
    )


def _with_withdrawal_outcomes(
    rows: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    withdrawals_only: bool,
    has_requests: bool = True,
) -> DataFrame:
    """Add withdrawal outcomes and balances to rows that already have their claim outcomes."""
    input_df = _with_running_funds(rows, timeline).filter(
        is_kind("withdraw") if withdrawals_only else ~is_kind("opening")
    )
    passthrough_columns = (*columns, "kind", "outcome", "moved", "held", "locked")
    verdicts_df = payouts.decide_withdrawals(
        input_df, timeline, *passthrough_columns, has_requests=has_requests
    )
    moved = F.expr(f"if(verdict = {PAID}, amount, moved)")
    return verdicts_df.withColumns(
        {"outcome": F.expr(_OUTCOME_SQL), "moved": moved, **_output_balance_columns()}
    ).select(*columns)


def _output_balance_columns() -> dict[str, Column]:
    """Return `available`, `held` and `total` cast to `MONEY_TYPE`; each is null until the account is opened."""
    balance_exprs = {
        "available": "available",
        "held": "held",
        "total": "available + held",
    }
    return {
        name: F.expr(f"CAST(nvl2(locked, {expr}, NULL) AS {MONEY_TYPE})")
        for name, expr in balance_exprs.items()
    }


def _opening_balance_sql(columns: Sequence[str], balance_name: str) -> str:
    """Return SQL for the named balance on an account's opening row. It is null on all other rows."""
    return f"opening.{balance_name}" if "opening" in columns else "NULL"


def _with_opening_state(
    rows: DataFrame, order: Sequence[str], account: Sequence[str], opening: OpeningState
) -> tuple[DataFrame, Sequence[str]]:
    """Return the union of `rows` and the opening state rows, with a sort order that puts the state first.

    The state has one row per stored account and up to three per prior transaction id. Adding it as
    rows instead of joining it lets it go through the same slicing logic as all other rows.
    """
    state_df = opening.accounts.select(
        *account,
        F.lit("opening").alias("kind"),
        F.lit(_OPENING).alias(_ERA),
        F.struct(*BALANCE_COLUMNS).alias("opening"),
    )
    if opening.journal is not None:
        state_df = state_df.unionByName(
            _get_tx_state_rows(opening.journal, account), allowMissingColumns=True
        )
    combined_df = rows.withColumn(_ERA, F.lit(_NEW)).unionByName(
        state_df, allowMissingColumns=True
    )
    return combined_df.withColumn(_TIEBREAK, F.col("tx")), (_ERA, *order, _TIEBREAK)


def _get_tx_state_rows(journal_df: DataFrame, account: Sequence[str]) -> DataFrame:
    """Return a journal's applied deposits and withdrawals, plus one row per open dispute."""
    state_kind = F.when(is_kind(*TRANSFER_KINDS), F.col("kind")).otherwise("dispute")
    is_active = F.sum(F.when(is_kind("resolve", "chargeback"), -1).otherwise(1)) > 0
    sort_priority = F.when(is_kind("deposit"), _EARLIER_DEPOSIT).when(
        is_kind("withdraw"), _EARLIER_WITHDRAWAL
    )
    return (
        journal_df.filter(applied())
        .groupBy(*account, "tx", state_kind.alias("subject"))
        .agg(F.max("amount").alias("amount"), is_active.alias("standing"))
        .filter("standing")
        .select(*account, "tx", "amount", F.col("subject").alias("kind"))
        .withColumn(_ERA, sort_priority.otherwise(_EARLIER_DISPUTE))
    )
