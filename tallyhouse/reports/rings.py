"""Graph reports on clients that share transaction IDs: connected components and distance to a locked account.

`claims` is the output of `ledger.build_claims_journal` with withdrawals included, or a full journal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.operators import graph
from tallyhouse.operators.ledger import applied
from tallyhouse.sources.scratch import Scratch, stage


def find_linked_groups(claims: DataFrame) -> DataFrame:
    """Return each linked client with its component's minimum client ID, size, locked count and chargeback total."""
    edges_df, locked_df = _build_edges_and_locks(claims)
    components_df = graph.connected_components(edges_df)
    group_stats_df = (
        components_df.join(locked_df, "client", "left")
        .groupBy("group")
        .agg(
            F.min("client").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count("charged_back").alias("locked_members"),
            money_sum("charged_back").alias("group_charged_back"),
        )
    )
    return components_df.join(stage(group_stats_df), "group").drop("group")


def compute_distances_to_locked(claims: DataFrame) -> DataFrame:
    """Return the nearest locked client and its distance for each unlocked client connected to one by shared IDs."""
    edges_df, locked_df = _build_edges_and_locks(claims)
    return graph.find_nearest_sources(edges_df, locked_df).withColumnRenamed(
        "source", "nearest_locked"
    )


def _build_edges_and_locks(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    with Scratch(claims.sparkSession) as scratch:
        staged_df = scratch.stage(
            claims.select(
                "client",
                "tx",
                F.when(applied("chargeback"), F.col("moved")).alias("lost"),
            )
        )
        locked_df = (
            staged_df.filter(F.col("lost").isNotNull())
            .groupBy("client")
            .agg(F.sum("lost").alias("charged_back"))
        )
        return stage(graph.find_shared_tx_links(staged_df)), stage(locked_df)
