"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.batches import map_batches
from tallyhouse.operators.graph import contract_graph


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its connected component, `group`."""
    return contract_graph(edges, _choose_merges)


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each index pair in place. `labels[i]` is the smallest index in `i`'s component."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single batch of edges.

    This covers at least its direct neighbours and usually many more nodes, so contraction needs few iterations.
    """
    candidates_df = map_batches(
        edges,
        partial(_propose_merges, seed=seed),
        "node bigint, group bigint, draw bigint",
    )
    return candidates_df.groupBy("node").agg(F.min_by("group", "draw").alias("group"))


def _propose_merges(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[dict]:
    for batch in batches:
        endpoints = np.concatenate([batch["a"], batch["b"]])
        hashes, first_indices, inverse = np.unique(
            mix64(mix64(endpoints) + seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        labels = np.arange(len(hashes))
        nodes = endpoints[first_indices]
        union_components(labels, *np.split(inverse, 2))
        yield {"node": nodes, "group": nodes[labels], "draw": hashes[labels]}
