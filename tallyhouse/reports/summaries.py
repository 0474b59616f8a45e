"""Summary reports over the full feed and journal: rollups, sketches and audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleansing import filter_positive_transfers, transactions
from tallyhouse.sources.scratch import stage

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 HyperLogLog registers: at most 16 KB per day, for a standard error of 0.8%.
_SKETCH_BITS = 14


def build_outcome_rollup(journal: DataFrame) -> DataFrame:
    """Roll up row counts, client counts and amounts by month, kind and outcome, with subtotals at each `depth`."""
    rollup_cols = ("month_start", "kind", "outcome")
    return (
        journal.groupBy(
            utc.month("effective_at").alias("month_start"), "kind", "outcome", "client"
        )
        .agg(F.count("*").alias("rows"), F.sum("moved").alias("moved"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("client").alias("client_count"),
            money_sum("moved").alias("moved"),
        )
        .select("depth", *rollup_cols, "row_count", "client_count", "moved")
    )


def build_daily_client_sketches(feed: DataFrame) -> DataFrame:
    """Return the cleansed row count and a mergeable HyperLogLog `sketch` of clients for each UTC day."""
    return (
        transactions(feed, "ts", "client")
        .groupBy(utc.to_utc_date("ts").alias("activity_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("client", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_clients(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct clients per day and over the trailing `window_days`, using only the daily sketches."""
    is_window_end = F.col("through") == F.col("activity_date")
    return (
        sketches.withColumn(
            "through",
            F.explode(
                utc.date_sequence(
                    "activity_date", F.date_add("activity_date", window_days - 1)
                )
            ),
        )
        .groupBy("through")
        .agg(
            F.max(F.when(is_window_end, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "daily_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("monthly_clients"),
        )
        .filter(F.col("row_count").isNotNull())
        .withColumnRenamed("through", "activity_date")
    )


def estimate_amount_quantiles(feed: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the `QUANTILES` of positive amounts per partner and kind.

    The sketch uses doubles, so a second pass joins each estimate back to its exact decimal amount.
    Staging the estimates tells the planner that they are small enough to broadcast.
    """
    amounts = stage(
        filter_positive_transfers(
            transactions(feed, "partner_id", "kind", "amount")
        ).drop("seq")
    )
    amount_as_double = F.col("amount").cast("double")
    estimates = amounts.groupBy(F.struct("partner_id", "kind").alias("group")).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            amount_as_double, list(QUANTILES.values()), round(1 / rank_error)
        ).alias("estimates"),
    )
    staged_estimates = stage(
        estimates.select(
            "group",
            "row_count",
            F.posexplode("estimates").alias("index", "approximate"),
        )
    )
    return (
        amounts.select(
            F.struct("partner_id", "kind").alias("group"),
            amount_as_double.alias("approximate"),
            "amount",
        )
        .join(staged_estimates, ["group", "approximate"])
        .groupBy("group.partner_id", "group.kind", "row_count")
        .agg(
            *(
                F.min(F.when(F.col("index") == i, F.col("amount"))).alias(name)
                for i, name in enumerate(QUANTILES)
            )
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the clients that account for at least `min_share` of all deliveries.

    `freqItems` returns at most 2 / `min_share` candidates, with no false negatives. A second pass counts
    the candidates exactly and puts all other clients in one group, which avoids a per-client shuffle.
    """
    clients = feed.select("client").filter(F.col("client") >= 0)
    candidates = clients.freqItems(["client"], min_share / 2).first()[0]
    counts = clients.groupBy(
        F.when(F.col("client").isin(candidates), F.col("client")).alias("client")
    ).agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return with_total.filter(
        F.col("client").isNotNull()
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )


def draw_audit_sample(
    journal: DataFrame, rows_per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by kind and outcome, with weights that sum to the journal's row count.

    Selects the rows with the smallest hashes of `seq`. Each task applies the limit locally before
    the shuffle, so the largest stratum costs no more than the others.
    """
    stratum_cols = ["kind", "outcome"]
    entries = stage(journal.select("seq", "client", *stratum_cols, "moved"))
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(F.xxhash64(F.lit(seed), "seq"), "seq")
    )
    stratum_sizes = entries.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(rows_per_stratum))
    sampled = entries.withColumn("draw", sample_rank).filter(
        F.col("draw") <= rows_per_stratum
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *entries.columns, "stratum_rows", weight.alias("weight")
    )
