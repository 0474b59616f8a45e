"""Dispute reports: deposit matching, cases, backlog aging and chargeback losses.

`claims` comes from `ledger.build_claims_journal`. A stored journal also works if the `deposit` column is not used.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import MONEY_TYPE, money_sum
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import CLAIM_KINDS, TRANSFER_KINDS, is_kind
from tallyhouse.operators.ledger import CLAIM_ORDER, applied
from tallyhouse.reports.deposits import build_deposit_lifecycles
from tallyhouse.sources.lookup import semi_join
from tallyhouse.sources.scratch import stage

# Inclusive lower bounds of the backlog aging buckets, in days.
AGE_BANDS = (0, 7, 30, 90)


def match_claims_to_deposits(claims: DataFrame) -> DataFrame:
    """Match each dispute, resolve and chargeback to the client's earlier credited deposit with the same ID."""
    return claims.filter(is_kind(*CLAIM_KINDS)).select(
        "seq",
        "client",
        "tx",
        "kind",
        F.col("deposit.seq").alias("deposit_seq"),
        F.col("deposit.effective_at").alias("deposited_at"),
        F.col("deposit.amount").alias("deposit_amount"),
    )


def find_open_disputes(claims: DataFrame) -> DataFrame:
    """Return deposits still under dispute at the end of the journal. They sum to each account's held balance."""
    latest_claim = F.max(F.struct(*CLAIM_ORDER, "kind", "moved"))
    latest_df = (
        claims.filter(applied(*CLAIM_KINDS))
        .groupBy("client", "tx")
        .agg(latest_claim.alias("last"))
    )
    return latest_df.filter(F.col("last.kind") == "dispute").select(
        "client",
        "tx",
        F.col("last.seq").alias("dispute_seq"),
        F.col("last.effective_at").alias("opened_at"),
        F.col("last.moved").alias("amount"),
    )


def build_cases(claims: DataFrame) -> DataFrame:
    """Pair each applied dispute with the resolve or chargeback that closed it, if any.

    A deposit's applied claims alternate between opening and closing a case, so the running count
    of disputes identifies the case that a row belongs to.
    """
    events_df = claims.filter(applied(*CLAIM_KINDS)).select(
        "client", "tx", *CLAIM_ORDER, "kind", "moved"
    )
    is_dispute = is_kind("dispute")
    return (
        timeline.accumulate(
            events_df,
            ["client", "tx"],
            CLAIM_ORDER,
            round_no=timeline.count(is_dispute),
        )
        .groupBy("client", "tx", "round_no")
        .agg(
            _value_where("seq", is_dispute).alias("dispute_seq"),
            F.max("moved").alias("amount"),
            _value_where("effective_at", is_dispute).alias("opened_at"),
            _case_status(),
            _value_where("seq", ~is_dispute).alias("closed_seq"),
            _value_where("effective_at", ~is_dispute).alias("closed_at"),
        )
        .select(
            "dispute_seq",
            "client",
            "tx",
            "round_no",
            "amount",
            "opened_at",
            "status",
            "closed_seq",
            "closed_at",
        )
    )


def compute_aging(dispute_cases: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarize open cases by age bucket at the end of each month in which `activity` has an `effective_at`."""
    months = activity.select(F.collect_set(utc.month("effective_at"))).scalar()

    def is_open_at_month_end(month: Column) -> Column:
        return (utc.month("opened_at") <= month) & F.coalesce(
            month < utc.month("closed_at"), F.lit(True)
        )

    age = utc.full_days_between(
        "opened_at", utc.start_of_day(F.add_months("month_start", 1))
    )
    age_bucket = F.greatest(
        *(F.when(F.col("age") >= start, start) for start in AGE_BANDS)
    )
    return (
        dispute_cases.withColumn("months", months)
        .withColumn("month_start", F.explode(F.filter("months", is_open_at_month_end)))
        .withColumn("age", age)
        .groupBy("month_start", age_bucket.alias("age_from"))
        .agg(
            F.count("*").alias("cases"),
            F.count_distinct("client").alias("accounts"),
            money_sum("amount").alias("amount"),
        )
    )


def compute_partner_rates(claims: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute dispute and chargeback rates of credited deposits, per partner and deposit month."""
    monthly_df = (
        build_deposit_lifecycles(claims)
        .groupBy("partner_id", utc.month("deposited_at").alias("month_start"))
        .agg(
            F.count("*").alias("deposits"),
            money_sum("amount").alias("deposited"),
            F.count("disputed_at").alias("disputed"),
            F.count("charged_back_at").alias("charged_back"),
        )
        .withColumn("dispute_rate", F.col("disputed") / F.col("deposits"))
        .withColumn("chargeback_rate", F.col("charged_back") / F.col("deposits"))
    )
    enriched_df = monthly_df.join(partners, "partner_id", "left")
    return enriched_df.select(
        "partner_id", "month_start", "partner_name", *monthly_df.columns[2:]
    )


def build_cohorts(claims: DataFrame, weeks: int = 12) -> DataFrame:
    """Count the deposits in each weekly cohort that were disputed or charged back within 1 to `weeks` weeks."""
    week_micros = utc.duration_to_micros(timedelta(weeks=1))

    def weeks_until(event_column: str) -> Column:
        return -utc.floor_div(
            utc.micros_between(event_column, "deposited_at"), week_micros
        )

    delays_df = (
        build_deposit_lifecycles(claims)
        .groupBy(
            utc.start_of_week("deposited_at").alias("week_start"),
            weeks_until("disputed_at").alias("disputed_in"),
            weeks_until("charged_back_at").alias("charged_back_in"),
        )
        .agg(F.count("*").alias("deposits"), F.sum("amount").alias("amount"))
    )
    is_disputed, is_charged_back = (
        F.col(name) <= F.col("age_weeks") for name in ("disputed_in", "charged_back_in")
    )
    return (
        delays_df.withColumn("age_weeks", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .groupBy("week_start", "age_weeks")
        .agg(
            F.sum("deposits").alias("deposits"),
            F.sum(F.when(is_disputed, F.col("deposits")).otherwise(0)).alias(
                "disputed"
            ),
            F.sum(F.when(is_charged_back, F.col("deposits")).otherwise(0)).alias(
                "charged_back"
            ),
            money_sum("amount", is_charged_back).alias("charged_back_amount"),
        )
    )


def compute_chargeback_losses(journal: DataFrame) -> DataFrame:
    """Split each chargeback into the amount covered by the client's funds and the loss."""
    chargebacks_df = journal.filter(applied("chargeback"))
    moved = F.col("moved")
    loss = F.least(moved, F.greatest(-F.col("total"), F.lit(0)))
    return timeline.accumulate(
        chargebacks_df, ["client", "tx"], ["pos"], times_charged=timeline.count()
    ).select(
        "seq",
        "client",
        "tx",
        F.col("effective_at").alias("charged_at"),
        moved.alias("amount"),
        (moved - loss).cast(MONEY_TYPE).alias("covered"),
        loss.cast(MONEY_TYPE).alias("loss"),
        "times_charged",
    )


def find_cash_outs(journal: DataFrame) -> DataFrame:
    """Return disputes that left an account overdrawn, with withdrawals between the deposit and the dispute.

    Withdrawals between two rows are the difference of running totals, so no range join is needed.
    """
    applied_df = journal.filter(applied()).select(
        "client", "pos", "seq", "tx", "kind", "moved", "available"
    )
    is_withdrawal = is_kind("withdraw")
    is_dispute = is_kind("dispute")

    def add_withdrawal_totals(
        df: DataFrame, client_timeline: timeline.Timeline
    ) -> DataFrame:
        total_withdrawn = timeline.total(F.when(is_withdrawal, F.col("moved")))
        totals_df = client_timeline.accumulate(
            df, payouts=timeline.count(is_withdrawal), paid=total_withdrawn
        )
        deposit = timeline.first(
            F.when(is_kind("deposit"), F.struct("seq", "payouts", "paid"))
        )
        matched_df = client_timeline.accumulate(
            totals_df.filter(~is_withdrawal),
            "tx",
            deposit=deposit,
            round_no=timeline.count(is_dispute),
        )
        return matched_df.filter(is_kind(*CLAIM_KINDS))

    return (
        timeline.apply_per_key(applied_df, ["client"], ["pos"], add_withdrawal_totals)
        .groupBy("client", "tx", "round_no")
        .agg(
            _value_where("seq", is_dispute).alias("dispute_seq"),
            F.max("deposit.seq").alias("deposit_seq"),
            F.max("moved").alias("amount"),
            _value_where("payouts - deposit.payouts", is_dispute).alias("withdrawals"),
            _value_where("paid - deposit.paid", is_dispute)
            .cast(MONEY_TYPE)
            .alias("withdrawn"),
            _value_where("least(moved, -available)", is_dispute).alias("uncovered"),
            _case_status(),
        )
        .filter("uncovered > 0 AND withdrawals > 0")
        .select(
            "dispute_seq",
            "client",
            "tx",
            "deposit_seq",
            "amount",
            "withdrawals",
            "withdrawn",
            "uncovered",
            "status",
        )
    )


def classify_unmatched_disputes(claims: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Classify why each unmatched dispute has no deposit, using the `valid_rows` with the same transaction ID."""
    unmatched_df = stage(
        claims.filter(
            is_kind("dispute") & F.col("outcome").isin("no_account", "unknown_deposit")
        ).select(*CLAIM_ORDER, "client", "tx", "partner_id")
    )
    sort_key = F.struct(F.col("ts").alias("effective_at"), "seq")
    id_usage_df = stage(
        semi_join(valid_rows.filter(is_kind(*TRANSFER_KINDS)), unmatched_df, ["tx"])
        .groupBy("client", "tx")
        .agg(F.min(F.when(is_kind("deposit"), sort_key)).alias("first_deposit"))
    )
    cause = (
        F.when(F.col("first_deposit") < F.struct(*CLAIM_ORDER), "deposit_refused")
        .when(F.col("first_deposit").isNotNull(), "deposit_later")
        .when(F.col("used_by_client"), "own_withdrawal")
        .when(F.col("used"), "other_client")
        .otherwise("unknown_tx")
    )
    return (
        unmatched_df.join(
            id_usage_df.withColumn("used_by_client", F.lit(True)),
            ["client", "tx"],
            "left",
        )
        .join(
            stage(id_usage_df.select("tx", F.lit(True).alias("used")).distinct()),
            "tx",
            "left",
        )
        .select("seq", "client", "tx", "partner_id", cause.alias("cause"))
    )


def _value_where(expression: str, condition: Column) -> Column:
    """Return an aggregate that evaluates `expression` on the single row in the group matching `condition`."""
    return F.max(F.when(condition, F.expr(expression)))


def _case_status() -> Column:
    closed_as = F.when(F.bool_or(is_kind("resolve")), "resolved").when(
        F.bool_or(is_kind("chargeback")), "charged_back"
    )
    return closed_as.otherwise("open").alias("status")
