"""Balance reports: daily, monthly, point-in-time and ledger-wide.

Window functions in this module run on data pre-aggregated by day or month, so partition size is
bounded by the date range regardless of an account's transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import utc
from tallyhouse.functions.money import MONEY_TYPE, money_sum, money_or_zero
from tallyhouse.operators import timeline
from tallyhouse.operators.cleansing import is_kind
from tallyhouse.operators.ledger import (
    BALANCE_COLUMNS,
    applied,
    closing_balance_aggregates,
    has_account,
)
from tallyhouse.sources.scratch import stage

# Maps each statement flow column to the transaction kind it sums.
FLOWS = {
    "deposited": "deposit",
    "withdrawn": "withdraw",
    "disputed": "dispute",
    "resolved": "resolve",
    "charged_back": "chargeback",
}

# The (debit, credit) ledger accounts for each transaction kind.
POSTING_ACCOUNTS = {
    "deposit": ("cash", "available"),
    "withdraw": ("available", "cash"),
    "dispute": ("available", "held"),
    "resolve": ("held", "available"),
    "chargeback": ("held", "cash"),
}


def compute_daily_balances(journal: DataFrame) -> DataFrame:
    """Return each account's closing and lowest available balance for every UTC day with an applied transaction."""
    return (
        journal.filter(applied())
        .groupBy("client", utc.to_utc_date("effective_at").alias("balance_date"))
        .agg(
            *closing_balance_aggregates(),
            F.min("available").alias("lowest_available"),
            F.count("*").alias("applied_rows"),
        )
    )


def build_monthly_statements(journal: DataFrame) -> DataFrame:
    """Build monthly statements from each account's opening to the end of the journal, including inactive months.

    The average daily balance weights each change by the days left in its month, which avoids a row per day.
    """
    flow_columns = ("deposited", "withdrawn", "charged_back")
    date = utc.to_utc_date("effective_at")
    moved = F.col("moved")
    change = F.when(is_kind("deposit"), moved).when(
        is_kind("withdraw", "chargeback"), -moved
    )
    active_months_df = stage(
        journal.groupBy("client", F.trunc(date, "month").alias("active_month")).agg(
            *_flow_aggregates(*flow_columns),
            *closing_balance_aggregates(),
            F.sum(change * (F.datediff(F.last_day(date), date) + 1)).alias(
                "change_days"
            ),
        )
    )
    next_active_month = F.lead("active_month").over(
        Window.partitionBy("client").orderBy("active_month")
    )
    fill_until = F.coalesce(
        F.add_months(next_active_month, -1),
        active_months_df.select(F.max("active_month")).scalar(),
    )
    months_df = (
        active_months_df.filter(F.col("total").isNotNull())
        .withColumn("until", fill_until)
        .withColumn(
            "month_start",
            F.explode(utc.month_sequence(F.col("active_month"), F.col("until"))),
        )
    )
    is_active = F.col("month_start") == F.col("active_month")
    opening_total = (
        F.col("total") - F.col("deposited") + F.col("withdrawn") + F.col("charged_back")
    ).cast(MONEY_TYPE)
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    balance_days = opening_total * days_in_month + F.coalesce(
        F.when(is_active, F.col("change_days")), F.lit(0)
    )
    return months_df.withColumns(
        {name: money_or_zero(F.when(is_active, F.col(name))) for name in flow_columns}
    ).select(
        "client",
        "month_start",
        opening_total.alias("opening_total"),
        *flow_columns,
        F.col("total").alias("closing_total"),
        F.col("held").alias("closing_held"),
        (balance_days.cast("double") / days_in_month).alias("average_total"),
    )


def as_of(journal: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Return the client's balances for each inquiry, including all transactions effective at or before `as_of`.

    This as-of join is implemented as a union and forward fill. A regular join would pair every
    inquiry for a high-volume client with that client's entire history.
    """
    balances_df = journal.filter(applied() | is_kind("deposit")).select(
        "client",
        F.col("effective_at").alias("as_of"),
        F.lit(False).alias("asked"),
        F.col("pos").alias("number"),
        F.struct(*BALANCE_COLUMNS).alias("state"),
    )
    has_keys = F.col("client").isNotNull() & F.col("as_of").isNotNull()
    lookups_df = inquiries.select(
        "client",
        "as_of",
        F.lit(True).alias("asked"),
        F.col("inquiry_id").alias("number"),
    )
    combined_df = balances_df.unionByName(
        lookups_df.filter(has_keys), allowMissingColumns=True
    )
    latest_balance = timeline.latest(F.col("state"))
    filled_df = timeline.accumulate(
        combined_df, ["client"], ["as_of", "asked", "number"], answer=latest_balance
    )
    return (
        filled_df.filter("asked")
        .unionByName(lookups_df.filter(~has_keys), allowMissingColumns=True)
        .withColumns(
            {"inquiry_id": F.col("number"), "has_account": F.col("answer").isNotNull()}
        )
        .select("inquiry_id", "client", "as_of", "has_account", "answer.*")
    )


def compute_trial_balance(journal: DataFrame) -> DataFrame:
    """Return daily flows and closing balances summed over all clients, including inactive days."""
    account_days_df = journal.groupBy(
        "client", utc.to_utc_date("effective_at").alias("day")
    ).agg(
        *_flow_aggregates(*FLOWS),
        F.bool_or(has_account()).alias("open"),
        F.bool_or("locked").alias("locked"),
    )

    def became_true(flag: str) -> Column:
        previous = F.lag(flag).over(Window.partitionBy("client").orderBy("day"))
        return F.col(flag) & ~previous.eqNullSafe(True)

    daily_df = (
        account_days_df.withColumns(
            {"open": became_true("open"), "locked": became_true("locked")}
        )
        .groupBy("day")
        .agg(
            *(money_sum(name).alias(name) for name in FLOWS),
            *(F.count_if(n).alias(n) for n in ("open", "locked")),
        )
    )
    day_window = Window.orderBy("day")
    deposited, withdrawn, disputed, resolved, charged_back = map(F.col, FLOWS)
    running_totals = {
        "available": F.sum(deposited - withdrawn - disputed + resolved)
        .over(day_window)
        .cast(MONEY_TYPE),
        "held": F.sum(disputed - resolved - charged_back)
        .over(day_window)
        .cast(MONEY_TYPE),
        "total": F.sum(deposited - withdrawn - charged_back)
        .over(day_window)
        .cast(MONEY_TYPE),
        "accounts": F.sum("open").over(day_window),
        "locked_accounts": F.sum("locked").over(day_window),
    }
    is_active = F.col("balance_date") == F.col("day")
    return (
        daily_df.withColumns(
            {
                **running_totals,
                "until": F.coalesce(
                    F.date_sub(F.lead("day").over(day_window), 1), "day"
                ),
            }
        )
        .withColumn("balance_date", F.explode(utc.date_sequence("day", "until")))
        .select(
            "balance_date",
            *(
                money_or_zero(F.when(is_active, F.col(name))).alias(name)
                for name in FLOWS
            ),
            *running_totals,
        )
    )


def build_postings(journal: DataFrame) -> DataFrame:
    """Build a debit and a credit posting per applied row, each with the client's balance in that ledger account."""
    account_pair = F.create_map(
        *(
            F.lit(item)
            for kind, pair in POSTING_ACCOUNTS.items()
            for item in (kind, list(pair))
        )
    )[F.col("kind")]
    sides = F.explode(
        F.map_from_arrays(F.lit(["debit", "credit"]), account_pair)
    ).alias("side", "book")
    book = F.col("book")
    balance = (
        F.when(book == "cash", -F.col("total"))
        .when(book == "held", F.col("held"))
        .otherwise(F.col("available"))
    )
    return (
        journal.filter(applied())
        .select("*", sides)
        .withColumns({"amount": F.col("moved"), "book_balance": balance})
        .select(
            "seq", "side", "client", "effective_at", "book", "amount", "book_balance"
        )
    )


def _flow_aggregates(*names: str) -> list[Column]:
    return [money_sum("moved", is_kind(FLOWS[name])).alias(name) for name in names]
