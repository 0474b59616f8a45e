"""Predict which deposits will be disputed and which disputes will end in a chargeback.

Features use running aggregates as of the scoring time to prevent data leakage. Each job writes its
`model`, `scores` and evaluation metrics (`quality`) under an output directory.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.jobs.publishing import publish_table
from tallyhouse.models import risk
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import is_kind
from tallyhouse.operators.ledger import applied
from tallyhouse.reports import deposits, disputes
from tallyhouse.sources.scratch import stage, staging_scope

DISPUTE_HORIZON = timedelta(hours=336)


def predict_deposit_disputes(
    claims: DataFrame,
    cutoff: datetime,
    output_dir: str,
    horizon: timedelta = DISPUTE_HORIZON,
) -> DataFrame:
    """Predict disputes within `horizon` for deposits at or after `cutoff`, training on labels known by then."""
    features = _deposit_features()
    with staging_scope(claims.sparkSession):
        entries = stage(claims.filter(applied("deposit", "dispute")).drop("deposit"))
        examples = stage(build_deposit_examples(entries, horizon))
        model = risk.RiskModel(
            claims.sparkSession, f"{output_dir}/model", features, "partner_id"
        )
        model.fit(
            examples.filter(
                F.col("effective_at") < utc.timestamp_literal(cutoff - horizon)
            )
        )
        scored = model.score(
            examples.filter(F.col("effective_at") >= utc.timestamp_literal(cutoff))
        )
        return _publish_scores(
            scored, ["seq", "client", "amount"], output_dir
        ).withColumnRenamed("label", "disputed")


def predict_chargebacks(
    journal: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Predict chargebacks for disputes opened at or after `cutoff`, training on disputes closed before it."""
    features = _dispute_features()
    with staging_scope(journal.sparkSession):
        examples = stage(build_dispute_examples(stage(journal.filter(applied()))))
        model = risk.RiskModel(journal.sparkSession, f"{output_dir}/model", features)
        model.fit(examples.filter(F.col("closed_at") < utc.timestamp_literal(cutoff)))
        scored = model.score(
            examples.filter(F.col("opened_at") >= utc.timestamp_literal(cutoff))
        )
        return _publish_scores(
            scored, ["dispute_seq", "client", "amount", "status"], output_dir
        ).drop("label")


def build_deposit_examples(
    claims: DataFrame, horizon: timedelta = DISPUTE_HORIZON
) -> DataFrame:
    """Build the `label` and features for each credited deposit, using only strictly earlier account history."""
    within_horizon = utc.micros_between(
        "deposited_at", "disputed_at"
    ) <= utc.duration_to_micros(horizon)
    labelled = deposits.build_deposit_lifecycles(claims).select(
        "client",
        "seq",
        "partner_id",
        "amount",
        F.col("deposited_at").alias("effective_at"),
        F.coalesce(within_horizon, F.lit(False)).alias("label"),
        F.lit(False).alias("is_history"),
    )
    history = claims.filter(applied("deposit", "dispute")).select(
        "client", "seq", "effective_at", "kind", "moved"
    )
    combined = labelled.unionByName(
        history.withColumn("is_history", F.lit(True)), allowMissingColumns=True
    )
    enriched = timeline.accumulate(
        combined,
        ["client"],
        ["effective_at", "is_history", "seq"],
        census=claims,
        **_account_history_aggregates(),
    )
    features = _deposit_features()
    return (
        enriched.filter("NOT is_history")
        .withColumns(features)
        .select(*labelled.columns[:-1], *features)
    )


def build_dispute_examples(journal: DataFrame) -> DataFrame:
    """Return each dispute case with its `label` (null while open) and features as of its opening row."""

    def enrich_disputes(df: DataFrame, client_timeline: timeline.Timeline) -> DataFrame:
        enriched = client_timeline.accumulate(
            df,
            **_account_history_aggregates(),
            resolves=timeline.count(is_kind("resolve")),
            withdrawn=timeline.total(F.when(is_kind("withdraw"), F.col("moved"))),
        )
        deposit = timeline.first(
            F.when(is_kind("deposit"), F.struct("effective_at", "withdrawn"))
        )
        with_deposit = client_timeline.accumulate(
            enriched.filter(is_kind("deposit", "dispute")), "tx", deposit=deposit
        )
        return with_deposit.filter(is_kind("dispute")).withColumnRenamed(
            "seq", "dispute_seq"
        )

    entries = journal.filter(applied()).select(
        "client",
        "pos",
        "seq",
        "tx",
        "kind",
        "effective_at",
        "moved",
        "available",
        "locked",
    )
    opening_rows = timeline.apply_per_key(
        entries, ["client"], ["pos"], enrich_disputes, census=entries
    )
    cases = disputes.build_cases(journal)
    features = _dispute_features()
    label = F.when(F.col("status") != "open", F.col("status") == "charged_back").alias(
        "label"
    )
    examples = cases.join(opening_rows.drop("client", "tx"), "dispute_seq").withColumns(
        features
    )
    return examples.select(*cases.columns, label, *features)


def _account_history_aggregates() -> dict[str, timeline.Running]:
    """Return running aggregates of account history. Log amounts are summed as decimals for determinism."""
    return {
        "deposits": timeline.count(is_kind("deposit")),
        "disputes": timeline.count(is_kind("dispute")),
        "log_deposited": timeline.total(
            F.when(is_kind("deposit"), F.log1p("moved").cast("decimal(8,6)"))
        ),
        "funded_at": timeline.first(F.when(is_kind("deposit"), F.col("effective_at"))),
    }


def _shared_features() -> dict[str, Column]:
    log_amount = F.log1p("amount")
    deposit_count = F.col("deposits")
    age_days = F.coalesce(
        utc.micros_between("funded_at", "effective_at") / utc.DAY_MICROS, F.lit(0)
    )
    return {
        "size": log_amount,
        "size_above_habit": (
            log_amount * deposit_count - F.col("log_deposited").cast("double")
        )
        / (deposit_count + 1),
        "size_without_habit": log_amount / (deposit_count + 1),
        "novelty": 1 / (deposit_count + 1),
        "experience": F.log1p(deposit_count),
        "account_age": F.log1p(age_days),
        "first_month": (age_days < 30).cast("double"),
    }


def _deposit_features() -> dict[str, Column]:
    is_night = utc.hour("effective_at") < 6
    return {
        **_shared_features(),
        "at_night": is_night.cast("double"),
        "dispute_record": F.log1p("disputes"),
    }


def _dispute_features() -> dict[str, Column]:
    withdrawn_ratio = (F.col("withdrawn") - F.col("deposit.withdrawn")).cast(
        "double"
    ) / F.col("amount").cast("double")
    return {
        **_shared_features(),
        "delay": F.log1p(
            utc.micros_between("deposit.effective_at", "effective_at")
            / utc.DAY_MICROS
            * 24
        ),
        "cashed_out": F.least(withdrawn_ratio, F.lit(1.0)),
        "overdrawn": (F.col("available") < 0).cast("double"),
        "charged_back_before": F.col("locked").cast("double"),
        "reopened": (F.col("round_no") > 1).cast("double"),
        "resolve_record": F.log1p("resolves"),
    }


def _publish_scores(
    scored: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    scores = publish_table(
        scored.select(*columns, "label", "probability"), f"{output_dir}/scores"
    )
    publish_table(risk.evaluate_predictions(scores), f"{output_dir}/quality")
    return scores
