"""Ledger state, persisted in tables between micro-batches.

Each step runs the batch ledger on its new rows, starting from the stored accounts and earlier entries
with the same IDs. This keeps the rules in one place, slices hot clients as in any batch job, and prevents
a client's deposits, which remain disputable indefinitely, from accumulating in a single state partition.

Posted entries are final. A new row that sorts before its client's last posted row can no longer be
evaluated correctly, so it is written to the `out_of_order` table instead of the journal.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ledger import (
    BALANCE_COLUMNS,
    TX_STATE_COLUMNS,
    OpeningState,
    applied,
    closing_balance_aggregates,
    replay,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lookup import join_evenly
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import AppendTable, IndexedTable, KeyedTable


class Accounts(KeyedTable):
    """The accounts table. Its files also track the last posted row of each client that has no account yet."""

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        clients = self.read_clients(before, only)
        return None if clients is None else clients.filter("total IS NOT NULL")

    def read_clients(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        """Like `read`, but include clients without an account, whose balances are null."""
        return super().read(before, only)


class LiveLedger:
    """Maintains `journal`, `accounts` and `out_of_order` for rows with sort key `order` and unique key `identity`.

    `with_withdrawals` is passed through to `replay`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        order: Sequence[str],
        identity: Sequence[str] = ("seq",),
        with_withdrawals: bool = True,
    ):
        self.spark = spark
        self.order = order
        self.identity = list(identity)
        self.journal = IndexedTable(
            spark, f"{output}/journal", ["client", "tx"], [*TX_STATE_COLUMNS, *identity]
        )
        self.accounts = Accounts(spark, f"{output}/accounts", ["client"])
        self.out_of_order = AppendTable(spark, f"{output}/out_of_order")
        self._last = {name: f"last_{name}" for name in order}
        self._replay = partial(replay, order=order, with_withdrawals=with_withdrawals)

    def post(
        self, df: DataFrame, step: int, census: DataFrame | None = None
    ) -> DataFrame:
        """Apply the rows not yet in the journal, upsert their accounts, and return their journal entries.

        `df` is scanned several times, so it should be stored or staged. Otherwise, pass `census`:
        a DataFrame that is cheap to scan and contains a superset of the `client` and `tx` keys in `df`.
        """
        census = df if census is None else census
        if not self.journal.commits(before=step):
            return self._record(self._replay(df, census=census), None, step)
        with Scratch(self.spark) as scratch:
            related_entries, clients = run_concurrently(
                self.spark,
                lambda: scratch.stage(self.journal.lookup(census, step)),
                lambda: scratch.stage(self.accounts.read_clients(step, only=census)),
            )
            in_order, out_of_order = self._unseen(df, related_entries, clients, scratch)
            opening_state = OpeningState(
                clients.filter("total IS NOT NULL"), related_entries
            )
            journal = self._replay(in_order, opening=opening_state, census=census)
            entries, _ = run_concurrently(
                self.spark,
                lambda: self._record(journal, clients, step),
                lambda: self.out_of_order.commit(out_of_order, step),
            )
        return entries

    def _unseen(
        self,
        df: DataFrame,
        related_entries: DataFrame,
        clients: DataFrame,
        scratch: Scratch,
    ) -> tuple[DataFrame, DataFrame]:
        """Split new rows into in-order and out-of-order rows, relative to each client's last posted row.

        A row whose keys exceed those of every related entry and every client's last row is both new and
        in order, so only the remaining rows are joined with those tables.
        """
        id_column = self.identity[0]
        order_column = self.order[0]
        can_skip_joins = _exceeds_stored_max(
            id_column, related_entries, id_column
        ) & _exceeds_stored_max(order_column, clients, self._last[order_column])
        unposted = df.filter(~can_skip_joins).join(
            related_entries, self.identity, "left_anti"
        )
        joined = scratch.stage(
            join_evenly(
                unposted,
                clients.select("client", *self._last.values()),
                ["client"],
                "left",
            )
        )
        # For a new client every field of `last_sort_key` is null, and null struct fields sort before any value.
        last_sort_key = F.struct(
            *(
                F.col(stored_name).alias(name)
                for name, stored_name in self._last.items()
            )
        )
        in_order = joined.filter(F.struct(*self.order) > last_sort_key).select(
            *df.columns
        )
        return df.filter(can_skip_joins).unionByName(in_order), joined.filter(
            F.struct(*self.order) <= last_sort_key
        )

    def _record(
        self, journal: DataFrame, clients: DataFrame | None, step: int
    ) -> DataFrame:
        self.journal.commit(journal, step)
        entries = self.journal.read_commit(step)
        last_order_columns = self._last.values()
        applied_count = applied().cast("bigint").alias("applied_rows")
        states = entries.withColumnsRenamed(self._last).select(
            "client", "pos", *BALANCE_COLUMNS, *last_order_columns, applied_count
        )
        if clients is not None:
            states = states.unionByName(clients.withColumn("pos", F.lit(0)))
        aggregates = [
            F.sum("applied_rows").alias("applied_rows"),
            *(F.max_by(name, "pos").alias(name) for name in last_order_columns),
        ]
        closing_states = states.groupBy("client").agg(
            *closing_balance_aggregates(), *aggregates, F.max("pos").alias("posted")
        )
        self.accounts.upsert(closing_states.filter("posted > 0").drop("posted"), step)
        return entries


def _exceeds_stored_max(column: str, stored: DataFrame, stored_column: str) -> Column:
    """Check whether `column` exceeds the maximum of `stored_column`. Never null, and allows row group skipping."""
    value = F.col(column)
    max_value = stored.agg(F.max(stored_column)).first()[0]
    return (
        value.isNotNull()
        if max_value is None
        else value.isNotNull() & (value > max_value)
    )
