"""Feed reports: row ordering, data quality per partner, and reconciliation of files against the live feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money, utc
from tallyhouse.operators import cleansing, timeline
from tallyhouse.operators.cleansing import TRANSFER_KINDS, is_kind
from tallyhouse.operators.holds import FEED_ORDER, STANDARD_HOLD, Hold, hold_withdrawals
from tallyhouse.sources.lookup import semi_join
from tallyhouse.sources.scratch import stage

# Columns that sort CSV file rows into arrival order.
ARRIVAL_ORDER = ("landed_at", "file_id", "row_no")


def classify_amounts(feed: DataFrame) -> DataFrame:
    """Parse each row's exact amount and classify it as `ok`, `missing` (parsed as zero) or `bad` (parsed as null)."""
    parsed_df = cleansing.evaluate_once(
        feed.select("seq", "amount").distinct(),
        parsed=money.parse_amount(F.col("amount")),
    )
    status = (
        F.when(money.is_missing(F.col("amount")), "missing")
        .when(F.col("parsed").isNull(), "bad")
        .otherwise("ok")
    )
    return parsed_df.select("seq", status.alias("status"), "parsed")


def get_rounded_amounts(feed: DataFrame, kind: str) -> DataFrame:
    """Return the original and rounded amounts of valid deposits or withdrawals."""
    valid_df = cleansing.get_valid_rows(cleansing.check(feed))
    return valid_df.filter(is_kind(kind)).select("seq", "parsed", "amount").distinct()


def sequence_by_arrival(feed: DataFrame) -> DataFrame:
    """Number each client's rows in arrival order, with each row's lag behind the client's latest event time so far."""
    numbered_df = timeline.accumulate(
        cleansing.get_valid_deliveries(feed).select("seq", "client", "ts"),
        ["client"],
        ["seq"],
        distinct=True,
        census=feed,
        pos=timeline.count(),
        previous_seq=timeline.latest(F.col("seq")).before(),
        clock=timeline.running_max(F.col("ts")),
    )
    return numbered_df.select(
        "seq",
        "client",
        "pos",
        "previous_seq",
        utc.micros_between("ts", "clock").alias("behind_us"),
    )


def sequence_by_effective_time(
    feed: DataFrame, hold: Hold = STANDARD_HOLD
) -> DataFrame:
    """Number each client's rows by effective time and count the rows reordered ahead of each withdrawal.

    Withdrawals keep their relative order, so the count equals the change in the withdrawal's position.
    """
    events_df = hold_withdrawals(
        cleansing.get_valid_deliveries(feed).select("seq", "client", "kind", "ts"), hold
    )

    def assign_positions(df: DataFrame, event_timeline: timeline.Timeline) -> DataFrame:
        requested_df = event_timeline.accumulate(df, requested_pos=timeline.count())
        reordered_df, effective_timeline = event_timeline.reorder(
            requested_df, FEED_ORDER
        )
        return effective_timeline.accumulate(reordered_df, pos=timeline.count())

    numbered_df = timeline.apply_per_key(
        events_df,
        ["client"],
        ["ts", "seq"],
        assign_positions,
        distinct=True,
        census=feed,
    )
    overtaken_by = F.when(
        is_kind("withdraw"), F.col("pos") - F.col("requested_pos")
    ).otherwise(0)
    return numbered_df.select(
        "seq",
        "client",
        "kind",
        "effective_at",
        "pos",
        overtaken_by.alias("overtaken_by"),
    )


def build_combined_log(file_transactions: DataFrame) -> DataFrame:
    """Combine the transactions from all partner files into one log, with `pos` numbering each client's rows."""
    numbered_df = timeline.accumulate(
        file_transactions, ["client"], ARRIVAL_ORDER, pos=timeline.count()
    )
    return numbered_df.select(*file_transactions.columns, "pos")


def compute_partner_quality(
    feed: DataFrame, partners: DataFrame, late_after: timedelta = STANDARD_HOLD
) -> DataFrame:
    """Count redeliveries, rejections by reason, and late and early rows per partner and arrival week."""
    deduplicated_df = cleansing.check(
        feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    )
    is_valid = F.col("reason").isNull()
    delay = utc.micros_between("ts", "received_at")
    weekly_df = deduplicated_df.groupBy(
        "partner_id", utc.start_of_week("received_at").alias("week_start")
    ).agg(
        F.sum("copies").alias("delivered"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in cleansing.REJECTION_REASONS
        ),
        F.count_if(is_valid).alias("clean"),
        F.count_if(is_valid & (delay > utc.duration_to_micros(late_after))).alias(
            "late"
        ),
        F.count_if(is_valid & (delay < 0)).alias("early"),
    )
    enriched_df = weekly_df.join(
        partners.select("partner_id", F.lit(True).alias("known")), "partner_id", "left"
    )
    return enriched_df.select(
        "partner_id",
        "week_start",
        F.col("known").isNotNull().alias("listed"),
        *weekly_df.columns[2:],
    )


def audit_file_sequences(files: DataFrame) -> DataFrame:
    """Report redeliveries, content changes, gaps and out-of-order arrivals per connection and file sequence number.

    Files are compared by SHA-256 hash to avoid shuffling their contents.
    """
    file_stats_df = (
        files.filter(F.col("file_seq") >= 1)
        .groupBy("connection_id", "file_seq")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.sha2(F.coalesce("content", F.lit("")), 256)).alias(
                "versions"
            ),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumns(
            {
                "from_last": -F.col("file_seq"),
                "earliness": -F.unix_micros("first_landed_at"),
            }
        )
    )

    def add_sequence_check_columns(
        df: DataFrame, asc_timeline: timeline.Timeline
    ) -> DataFrame:
        with_previous_df = asc_timeline.accumulate(
            df, previous=timeline.latest(F.col("file_seq")).before()
        )
        reordered_df, desc_timeline = asc_timeline.reorder(
            with_previous_df, ["from_last"]
        )
        return desc_timeline.accumulate(
            reordered_df, earliest_above=timeline.running_max(F.col("earliness"))
        )

    return timeline.apply_per_key(
        file_stats_df,
        ["connection_id"],
        ["file_seq"],
        add_sequence_check_columns,
        census=files,
    ).select(
        "connection_id",
        "file_seq",
        "copies",
        "versions",
        "first_landed_at",
        (F.col("file_seq") - F.coalesce("previous", F.lit(0)) - 1).alias(
            "missing_before"
        ),
        (F.col("earliest_above") > F.col("earliness")).alias("out_of_order"),
    )


def reconcile_transactions(
    file_transactions: DataFrame, feed_transactions: DataFrame
) -> DataFrame:
    """Reconcile deposits and withdrawals between the files and the feed, for clients present in the files."""
    join_keys = ["client", "kind", "tx"]

    def summarize_source(df: DataFrame, name: str, sort_key: Column) -> DataFrame:
        first_amount = F.min_by("amount", sort_key)
        return df.groupBy(*join_keys).agg(
            F.count("*").alias(f"{name}_rows"), first_amount.alias(f"{name}_amount")
        )

    file_summary_df = stage(
        summarize_source(file_transactions, "file", F.struct(*ARRIVAL_ORDER))
    )
    filtered_feed_df = semi_join(feed_transactions, file_summary_df, ["client"])
    status = (
        F.when(F.col("file_rows").isNull(), "feed_only")
        .when(F.col("feed_rows").isNull(), "files_only")
        .when(F.col("feed_amount") == F.col("file_amount"), "matched")
        .otherwise("amount_differs")
    )
    return (
        summarize_source(
            filtered_feed_df.filter(is_kind(*TRANSFER_KINDS)), "feed", F.col("seq")
        )
        .join(file_summary_df.filter(is_kind(*TRANSFER_KINDS)), join_keys, "full")
        .select(
            *join_keys,
            "feed_rows",
            "file_rows",
            "feed_amount",
            "file_amount",
            status.alias("status"),
        )
        .fillna(0, ["feed_rows", "file_rows"])
    )
