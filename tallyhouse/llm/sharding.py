"""Split a corpus into shuffled shards of equal row counts, stratified by source.

The rows of each source are ranked in a seeded random order, and row `r` of `n` gets the fractional rank
`(r + phase) / n`. Sorting by this rank interleaves the sources evenly, so any contiguous range, whether a shard
or a training batch, preserves the source proportions. The phase is a random offset per source, which prevents
many small sources from clustering at the same fractional ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import pack_rows, unpack_rows
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.lookup import prepare_join_side
from tallyhouse.sources.scratch import stage

# Number of range buckets per shuffle partition used for ranking. Does not affect the result.
_RANGES_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source: Column | str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    The result depends only on the seed and the rows' source and `identity`, not on the input partitioning.
    Null sources form their own stratum, and rows with equal identity get consecutive ranks in arbitrary order.
    Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hash_cols = {
        "stratum": F.xxhash64(F.lit(seed), source),
        "draw": F.xxhash64(F.lit(seed), *identity),
    }
    shuffled = pack_rows(docs, **hash_cols).withColumn(
        "fraction", _hash_to_fraction("draw")
    )
    ranked = _with_row_number(shuffled, ["stratum"], ["draw"])
    fractional_rank = (F.col("number") + _hash_to_fraction("stratum")) / F.col("total")
    interleaved = _with_row_number(
        stage(ranked.select("row", "stratum", fractional_rank.alias("fraction"))),
        [],
        ["stratum"],
    )

    sharded = interleaved.withColumn(
        "shard", F.expr(f"number * {num_shards:d} DIV total")
    )
    slot = F.expr(f"number - (shard * total + {num_shards - 1:d}) DIV {num_shards:d}")
    return unpack_rows(sharded, shard=F.col("shard").cast("int"), slot=slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each task writes a range of slots, so a large shard can span many tasks. Reading a shard's files in
    part-number order returns its rows in slot order.
    """
    sort_keys = ["shard", "slot"]
    sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(path)


def _hash_to_fraction(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / 2**53


def _with_row_number(
    df: DataFrame, keys: list[str], tiebreakers: list[str]
) -> DataFrame:
    """Add a zero-based row `number`, ordered by `fraction`, and the `total` row count within each group of `keys`.

    To avoid sorting a whole group in one task, rows are bucketed into ranges of `fraction`, numbered within
    each bucket, and offset by the cumulative count of the preceding buckets.
    """
    num_ranges = _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("range", F.floor(F.col("fraction") * num_ranges))
    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "range")
        .count()
        .select(
            *keys,
            "range",
            (F.sum("count").over(group_window.orderBy("range")) - F.col("count")).alias(
                "start"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "range").orderBy("fraction", *tiebreakers)
    )
    return bucketed.join(prepare_join_side(offsets), [*keys, "range"]).withColumn(
        "number", F.col("start") + local_rank - 1
    )
