"""Connected components and shortest paths among clients that share transaction ids.

The graph is stored as bipartite `client`-`tx` links rather than client pairs, so an id shared by a million
clients needs only a million rows. Each iteration aggregates before shuffling and stages its result.
The algorithms run to convergence, regardless of path length.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.lookup import prefilter_by_keys
from tallyhouse.sources.scratch import Scratch, stage

# How often, in hops, breadth-first search prunes the links of visited clients.
_PRUNE_INTERVAL = 4


def find_shared_tx_links(df: DataFrame) -> DataFrame:
    """Return distinct (`client`, `tx`) pairs for ids used by multiple clients, with each id's `first_client`."""
    links = df.select("client", "tx")
    tx_stats = links.groupBy("tx").agg(
        F.min("client").alias("first_client"), F.max("client").alias("last_client")
    )
    shared = stage(tx_stats.filter("first_client < last_client"))
    return (
        prefilter_by_keys(links, shared, ["tx"])
        .distinct()
        .join(shared, "tx")
        .select("client", "tx", "first_client")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `client` with its connected component, in the `group` column."""
    edges = links.filter("client != first_client").selectExpr(
        "client AS a", "first_client AS b"
    )
    return contract_graph(edges, _choose_merges).withColumnRenamed("node", "client")


def contract_graph(
    edges: DataFrame, choose_merges: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its connected component, in the `group` column.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Given edges and a seed,
    `choose_merges` maps each `node` to the connected node (`group`) that it merges into. Choosing by
    hash shrinks any graph by a constant factor per iteration. The final labels are then propagated
    back through the merges in reverse order.
    """
    with Scratch(edges.sparkSession) as scratch:
        merges = []
        for iteration in count():
            merges.append(scratch.stage(choose_merges(edges, iteration)))
            edges, num_edges = scratch.stage_counted(_contract_edges(edges, merges[-1]))
            if not num_edges:
                return stage(
                    reduce(
                        lambda labels, merge: _relabel(merge, "group", labels),
                        reversed(merges),
                    )
                )


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable non-source `client`.

    Uses multi-source breadth-first search, breaking ties by the lowest source id. The graph is
    undirected, so only the last two levels need to be checked for visited clients.
    """
    min_source = F.min("source").alias("source")
    with Scratch(links.sparkSession) as scratch:
        levels = [sources.selectExpr("client", "0L AS hops", "client AS source")]
        for hops in count(1):
            tx_ids = scratch.stage(
                links.join(levels[-1], "client").groupBy("tx").agg(min_source)
            )
            if hops % _PRUNE_INTERVAL == 0:
                clients_to_prune = reduce(DataFrame.union, levels[-_PRUNE_INTERVAL:])
                links = scratch.stage(
                    links.join(clients_to_prune, "client", "left_anti")
                )
            distance = F.lit(hops).cast("bigint").alias("hops")
            neighbours = (
                prefilter_by_keys(links, tx_ids, ["tx"])
                .join(tx_ids, "tx")
                .groupBy("client")
                .agg(distance, min_source)
            )
            visited = reduce(DataFrame.union, levels[-2:])
            frontier, frontier_size = scratch.stage_counted(
                neighbours.join(visited, "client", "left_anti")
            )
            levels.append(frontier)
            if not frontier_size:
                return stage(reduce(DataFrame.union, levels[1:]))


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `group`: the node itself or a neighbour, whichever has the smallest hash."""
    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "other")
    )
    group = F.when(
        F.min(neighbour_hash) < node_hash, F.min_by("other", neighbour_hash)
    ).otherwise(F.col("node"))
    return adjacency.groupBy("node").agg(group.alias("group"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their groups, dropping self-loops and duplicate edges."""
    cross_group_edges = _relabel(_relabel(edges, "a", merges), "b", merges).filter(
        "a != b"
    )
    return cross_group_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `group` from `labels`, leaving unmatched nodes unchanged."""
    lookup = labels.select(F.col("node").alias(column), F.col("group").alias("label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )
