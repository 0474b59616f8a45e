"""Join helpers for looking up a batch's keys in a much larger table without shuffling the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import input_bytes
from tallyhouse.sources.scratch import Scratch

# Tables up to this size are cheaper to shuffle directly than to prefilter.
PREFILTER_THRESHOLD_SETTING = "spark.tallyhouse.siftAboveBytes"
DEFAULT_PREFILTER_THRESHOLD = 256 * 1024 * 1024

# Size of the prefilter bitmap in 64-bit words, which also caps the rows broadcast for it. The false
# positive rate is 0.4% for a batch of one million keys and 4% for ten million.
_BITMAP_WORDS = 2**22

# Maximum number of rows that `prepare_join_side` broadcasts.
BROADCAST_ROWS_SETTING = "spark.tallyhouse.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Stage and count a narrow DataFrame for a join with a larger, possibly skewed table.

    Small inputs are broadcast. Otherwise the join shuffles, and staging lets Spark split skewed
    partitions, which it cannot do when there is an aggregate between the shuffle and the join.
    """
    staged, row_count = Scratch(rows.sparkSession).stage_counted(rows)
    should_broadcast = row_count <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(staged) if should_broadcast else staged


def join_evenly(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a staged `side` with no null keys, allowing Spark to split skewed partitions of `rows`.

    Spark skips skew handling if a later step could reuse the join's partitioning. A struct join key prevents that reuse.
    """
    keyed_side = side.withColumn("side_key", F.struct(*keys)).drop(*keys)
    return rows.join(keyed_side, F.struct(*keys) == F.col("side_key"), how).drop(
        "side_key"
    )


def semi_join(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key occurs in `batch`. No single task has to read all rows of a hot key."""
    batch_keys = prepare_join_side(batch.select(*keys).dropna().distinct())
    join_key = F.struct(*keys)
    keyed_side = batch_keys.select(
        join_key.try_cast(df.select(*keys).schema.toNullable()).alias("side_key")
    )
    # Use a struct key as in `join_evenly`, but put a hash first because the join sorts it faster than a struct.
    join_condition = (F.xxhash64(join_key) == F.xxhash64("side_key")) & (
        join_key == F.col("side_key")
    )
    return prefilter_by_keys(df, batch_keys, keys).join(
        keyed_side, join_condition, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key may occur in `batch`. Follow with an exact join to remove false positives.

    The batch can be too large to broadcast, so a fixed-size bitmap of its key hashes (a single-hash
    Bloom filter) is broadcast instead. This drops most non-matching rows during the scan.
    """
    if input_bytes(df) <= int(
        df.sparkSession.conf.get(
            PREFILTER_THRESHOLD_SETTING, str(DEFAULT_PREFILTER_THRESHOLD)
        )
    ):
        return df
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bitmap = F.broadcast(
        batch.groupBy(word_index.alias("word")).agg(bitmask.alias("bits"))
    )
    return df.join(
        bitmap,
        (word_index == F.col("word")) & (F.bit_get("bits", bit_index) == 1),
        "left_semi",
    )
