"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The trie is traversed in node pairs. Each pair tracks the number of mismatched bits between its prefixes
and is pruned once that exceeds the mismatch budget. The budget grows with depth: if the bits are split into
`max_distance + 1` blocks, every matching pair has a cyclic rotation of the blocks in which the first `j`
contain fewer than `j` mismatches (Karkkainen and Na, 2007). One trie is therefore built per starting block,
allowing no mismatches in its first block, one in its first two, and so on. There are no false negatives.

The upper levels are traversed in Spark, with one row per fingerprint per active node pair. Once a pair has
few enough fingerprints for one task, that task traverses the remaining levels in NumPy. Each task unions
its matches and emits only a spanning forest, so dense clusters never produce a quadratic number of edges.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import get_group_offsets, map_batches, rebatch_by_group
from tallyhouse.llm.components import union_components
from tallyhouse.sources.scratch import Scratch, stage

# Key columns of a node pair: its trie, its depth, and the two prefixes, zero-padded to 64 bits.
_PAIR_KEYS = ["trie", "depth", "left", "right"]

# Number of trie levels by which an oversized node pair is expanded per Spark iteration.
_STRIDE = 4

# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 2**16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 50_000
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    `fingerprints` must be unique on `fingerprint`. Node pairs with more than `max_task_rows` rows are split
    before being assigned to a task.
    """
    if not 0 <= max_distance < 64 or max_task_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_rows at least 2")
    depth = 64 // (max_distance + 1)
    members_df = _build_root_pairs(fingerprints, max_distance, depth)
    ready_dfs = []
    with Scratch(fingerprints.sparkSession) as scratch:
        while True:
            oversized_df, oversized_count = scratch.stage_counted(
                _find_oversized_pairs(members_df, max_task_rows)
            )
            if not oversized_count:
                break
            ready_dfs.append(members_df.join(oversized_df, _PAIR_KEYS, "left_anti"))
            active_df = members_df.join(
                oversized_df.filter("live"), _PAIR_KEYS, "left_semi"
            )
            stride = min(_STRIDE, 64 - depth)
            members_df = scratch.stage(
                _expand_pairs(
                    active_df,
                    depth,
                    stride,
                    _mismatch_budgets(max_distance)[depth + stride - 1],
                )
            )
            depth += stride
        ordered_df = (
            reduce(DataFrame.unionByName, ready_dfs, members_df)
            .repartition(*_PAIR_KEYS)
            .sortWithinPartitions(*_PAIR_KEYS, "key")
        )
        return stage(
            map_batches(
                ordered_df,
                partial(_emit_edges, max_distance=max_distance),
                "a bigint, b bigint",
            ).distinct()
        )


def _block_starts(max_distance: int) -> list[int]:
    return [64 * block // (max_distance + 1) for block in range(max_distance + 1)]


def _mismatch_budgets(max_distance: int) -> list[int]:
    """Return the number of mismatches allowed up to and including each bit position."""
    return [
        sum(start <= bit for start in _block_starts(max_distance)) - 1
        for bit in range(64)
    ]


def _key_prefix(depth: int) -> Column:
    """Mask `key` to its first `depth` bits, which identify its trie node at that depth."""
    return F.col("key").bitwiseAND(F.lit(-(2 ** (64 - depth))))


def _pair_member_columns(depth: int, other_prefix: Column) -> list[Column]:
    """Return the columns that assign a row to the node pair formed by its own prefix and `other_prefix`."""
    prefix = _key_prefix(depth)
    node_cols = [
        F.least(prefix, other_prefix).alias("left"),
        F.greatest(prefix, other_prefix).alias("right"),
        (prefix > other_prefix).alias("on_right"),
    ]
    return [
        F.col("trie"),
        F.lit(depth).alias("depth"),
        *node_cols,
        F.col("key"),
        F.col("fingerprint"),
    ]


def _build_root_pairs(
    fingerprints: DataFrame, max_distance: int, depth: int
) -> DataFrame:
    """Build the pairs at the end of each trie's first block. No mismatches are allowed yet, so all are self-pairs."""
    bits = F.col("fingerprint")
    starts = _block_starts(max_distance)
    rotations = [
        F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, -shift % 64))
        for shift in starts
    ]
    return fingerprints.select(
        bits, F.posexplode(F.array(*rotations)).alias("trie", "key")
    ).select(_pair_member_columns(depth, _key_prefix(depth)))


def _find_oversized_pairs(members: DataFrame, max_task_rows: int) -> DataFrame:
    """Return the node pairs that are too large for one task. `live` is true if both nodes are non-empty."""
    is_active = F.expr("left = right OR (bool_or(on_right) AND NOT bool_and(on_right))")
    sizes_df = members.groupBy(*_PAIR_KEYS).agg(
        F.count("*").alias("size"), is_active.alias("live")
    )
    return sizes_df.filter(F.col("size") > max_task_rows)


def _expand_pairs(
    members: DataFrame, depth: int, stride: int, budget: int
) -> DataFrame:
    """Descend `stride` levels, pairing each row's node with the opposite node's descendants within the budget."""
    opposite_prefix = (
        F.col("left").bitwiseXOR(F.col("right")).bitwiseXOR(_key_prefix(depth))
    )
    branches = F.sequence(F.lit(0).cast("bigint"), F.lit(2**stride - 1))
    descendants = F.transform(
        branches,
        lambda branch: opposite_prefix.bitwiseOR(
            F.shiftleft(branch, 64 - depth - stride)
        ),
    )
    candidates = F.filter(
        descendants,
        lambda node: F.bit_count(node.bitwiseXOR(_key_prefix(depth + stride)))
        <= budget,
    )
    return members.withColumn("other", F.explode(candidates)).select(
        _pair_member_columns(depth + stride, F.col("other"))
    )


def _emit_edges(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[dict]:
    for batch in rebatch_by_group(batches, _PAIR_KEYS):
        offsets = get_group_offsets(batch, _PAIR_KEYS)
        starts, ends = offsets[:-1], offsets[1:]
        splits = ends - np.diff(
            lengths_to_offsets(np.asarray(batch["on_right"]))[offsets]
        )
        is_self_pair = (
            np.asarray(batch["left"])[starts] == np.asarray(batch["right"])[starts]
        )
        pairs = np.array(
            [
                starts,
                splits,
                np.where(is_self_pair, starts, splits),
                ends,
                np.zeros_like(starts),
            ]
        )
        labels = _traverse_pairs(
            np.asarray(batch["key"]).view(np.uint64),
            pairs.astype(np.int32),
            max_distance,
        )
        fingerprints = np.asarray(batch["fingerprint"])
        is_non_root = fingerprints != fingerprints[labels]
        yield {"a": fingerprints[labels][is_non_root], "b": fingerprints[is_non_root]}


def _traverse_pairs(
    keys: np.ndarray, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Traverse node pairs down to their leaves and return the smallest index in each key's component.

    A node is a range of sorted keys. Each column of `pairs` holds two nodes' bounds, then their mismatch count.
    """
    budgets = _mismatch_budgets(max_distance)
    labels = np.arange(len(keys))
    stack = [(0, pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])])]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        union_components(labels, left[is_match], right[is_match])

        internal_pairs = pairs[:, ~is_leaf_pair & ~_is_already_connected(labels, pairs)]
        if internal_pairs.size:
            children = _get_child_pairs(internal_pairs, (keys >> (63 - depth)) & 1)
            frontier = children[:, children[4] <= budgets[depth]]
            stack += [
                (depth + 1, frontier[:, start : start + _MAX_FRONTIER_SIZE])
                for start in range(0, frontier.shape[1], _MAX_FRONTIER_SIZE)
            ]
    return labels


def _is_already_connected(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Check whether all keys of both nodes are in the same component, in which case the pair can be pruned."""
    a_start, a_end, b_start, b_end, _ = pairs
    run_ids = lengths_to_offsets(labels[1:] != labels[:-1])
    return (
        (run_ids[a_start] == run_ids[a_end - 1])
        & (run_ids[b_start] == run_ids[b_end - 1])
        & (labels[a_start] == labels[b_start])
    )


def _get_child_pairs(pairs: np.ndarray, next_bits: np.ndarray) -> np.ndarray:
    """Return each unordered pair of non-empty children once. Pairing different branches adds one mismatch."""
    a_start, a_end, b_start, b_end, mismatches = pairs
    ones_cumsum = lengths_to_offsets(next_bits.astype(bool)).astype(np.int32)
    a_split = a_end - (ones_cumsum[a_end] - ones_cumsum[a_start])
    b_split = b_end - (ones_cumsum[b_end] - ones_cumsum[b_start])
    same_branch = [
        [a_start, a_split, b_start, b_split, mismatches],
        [a_split, a_end, b_split, b_end, mismatches],
    ]
    cross_branch = [
        [a_start, a_split, b_split, b_end, mismatches + 1],
        [a_split, a_end, b_start, b_split, mismatches + 1],
    ]
    children = np.concatenate(same_branch + cross_branch, axis=1)
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[0] <= children[2]),
    ]
