"""Parse, validate and diff historical account exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.operators.cleansing import evaluate_once
from tallyhouse.operators.ledger import BALANCE_COLUMNS
from tallyhouse.sources.scratch import stage

FUNDS = ("available", "held", "total")


def validated(exports: DataFrame) -> DataFrame:
    """Return exported rows with typed balances, the ledger invariant check in `verdict` and raw values in `written`."""
    with_raw_df = exports.withColumn("written", F.struct(*exports.columns))
    parsed_df = evaluate_once(
        with_raw_df,
        **{f"exact_{name}": money.parse_decimal(F.col(name)) for name in FUNDS},
    )
    typed_columns = {name: _as_money(F.col(f"exact_{name}")) for name in FUNDS}
    available, held, total = map(F.col, FUNDS)
    validation_status = (
        F.when(F.col("client").isNull() | (F.col("client") < 0), "bad_key")
        .when(available.isNull() | held.isNull() | total.isNull(), "bad_amount")
        .when(F.col("locked").isNull(), "no_lock_flag")
        .when(held < 0, "negative_held")
        .when(total != available + held, "total_mismatch")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumns(typed_columns).withColumn(
        "verdict", validation_status
    )
    return validated_df.select(
        "row_id", "client", "exported_at", *BALANCE_COLUMNS, "verdict", "written"
    )


def get_latest_balances(validated_rows: DataFrame) -> DataFrame:
    """Return each client's latest exported balances that passed validation."""
    latest = F.max_by(
        F.struct(*BALANCE_COLUMNS), F.struct("exported_at", "row_id")
    ).alias("newest")
    return (
        validated_rows.filter("verdict = 'ok'")
        .groupBy("client")
        .agg(latest)
        .select("client", "newest.*")
    )


def diff_exports(exports: DataFrame) -> DataFrame:
    """Return the accounts added, removed, locked, unlocked or changed between consecutive exports.

    Each row is used as the `new` side of its own export and the `old` side of the next, so that a
    single aggregation both deduplicates the rows and pairs them.
    """
    is_new = F.col("compared_at") == F.col("exported_at")
    pairs_df = (
        validated(exports)
        .filter("verdict = 'ok'")
        .join(stage(_build_comparison_pairs(exports)), "exported_at")
        .groupBy("compared_at", "client")
        .agg(
            F.max_by(
                F.struct(*BALANCE_COLUMNS), F.when(~is_new, F.col("row_id"))
            ).alias("old"),
            F.max_by(F.struct(*BALANCE_COLUMNS), F.when(is_new, F.col("row_id"))).alias(
                "new"
            ),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(new.locked & ~old.locked, "locked")
        .when(old.locked & ~new.locked, "unlocked")
        .otherwise("balance")
    )
    differences = {
        name: money.money_or_zero(new[name]) - money.money_or_zero(old[name])
        for name in FUNDS
    }
    return pairs_df.filter(~old.eqNullSafe(new)).select(
        F.col("compared_at").alias("exported_at"),
        "client",
        change_type.alias("change"),
        *(
            difference.cast(money.MONEY_TYPE).alias(f"{name}_change")
            for name, difference in differences.items()
        ),
    )


def _build_comparison_pairs(exports: DataFrame) -> DataFrame:
    """Map each export to the comparisons that use it. The unpartitioned window has only one row per export."""
    export_window = Window.orderBy("exported_at")
    as_new = F.when(F.row_number().over(export_window) > 1, F.col("exported_at"))
    as_old = F.lead("exported_at").over(export_window)
    dates_df = (
        exports.select("exported_at")
        .distinct()
        .withColumn("roles", F.array_compact(F.array(as_new, as_old)))
    )
    return dates_df.select("exported_at", F.explode("roles").alias("compared_at"))


def _as_money(value: Column) -> Column:
    """Cast an exact decimal to the money type, or return null if it needs more than four decimal places."""
    return F.when(money.truncation_remainder(value) == 0, value.cast(money.MONEY_TYPE))
