"""Near-duplicate document detection with SimHash (Charikar, 2002).

`docs` must have `doc_id` and `text` columns. Documents are linked if the Hamming distance between their fingerprints
is at most `max_distance`, and groups are the connected components. Null and blank texts have fingerprint zero and
are linked like any other. Each row is fingerprinted from its own text, even if its ID is null or duplicated.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_column, pack_rows
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.documents import id_sort_key, exclude_by_key
from tallyhouse.llm.hamming_trie import find_spanning_edges
from tallyhouse.sources.lookup import join_evenly
from tallyhouse.sources.scratch import Scratch, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# XXH64 seed, matching the one used by Spark's `xxhash64`.
_SEED = 42

# Number of shingle hashes whose bits are counted at a time, regardless of text length.
_BLOCK_SHINGLES = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint. A bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count once per
    occurrence, and a text shorter than `shingle_words` is treated as a single shingle.
    """
    return map_column(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest non-null ID in its group."""
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return _with_component_min(fingerprints, "doc_id", max_distance).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest ID, with nulls last."""
    key = F.struct(
        id_sort_key("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    fingerprints = stage(
        docs.select(
            key.alias("key"), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    key_counts = (
        _with_component_min(fingerprints, "key", max_distance)
        .groupBy("key", F.expr("key = least AS stays"))
        .count()
    )
    duplicate_keys = stage(key_counts.filter("NOT stays OR count > 1"))
    unique_docs = exclude_by_key(docs, key, duplicate_keys.select("key"))

    # Exact duplicates share a key, so all copies were excluded above. Restore one row for each key to be retained.
    restore_keys, restore_count = Scratch(docs.sparkSession).stage_counted(
        duplicate_keys.filter("stays").select("key")
    )
    if not restore_count:
        return unique_docs
    exact_duplicates = join_evenly(
        pack_rows(docs, key=key), restore_keys, ["key"], "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["key"]).select("row.*"))


def _with_component_min(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add `least`, the minimum value of `column` in each row's connected component.

    Fingerprints are deduplicated first, so any number of exact copies becomes a single node in the search.
    """
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min(column).alias("least")))
    labels = connected_components(
        find_spanning_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_mins = stage(
        nodes.join(labels, "fingerprint")
        .groupBy("group")
        .agg(F.min("least").alias("least"))
    )
    linked_nodes = labels.join(component_mins, "group").select(*nodes.columns)
    return fingerprints.join(
        stage(nodes.join(labels, "fingerprint", "left_anti").union(linked_nodes)),
        "fingerprint",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        blocks = (
            hashes[start : start + _BLOCK_SHINGLES].view(np.uint8)
            for start in range(0, len(hashes), _BLOCK_SHINGLES)
        )
        bit_counts = sum(
            np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int32)
            for block in blocks
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))
