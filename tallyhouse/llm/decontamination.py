"""Detect benchmark contamination in training documents by searching a positional index of the corpus.

`docs` has `doc_id` and `text`, and `benchmark` has `item_id` and `text`. A null text has no words, and an
item without words matches nothing. Duplicate items count once; duplicate documents each get their own row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import exclude_by_key
from tallyhouse.llm.inverted_index import build_index, get_indexed_documents, search
from tallyhouse.sources.scratch import Scratch, stage

WINDOW_WORDS = 10

# Maximum number of extra words allowed between a window's words in a proximity match.
DEFAULT_SLOP = 2


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = DEFAULT_SLOP,
) -> DataFrame:
    """Build a temporary index of the corpus and return its contamination `report`."""
    with Scratch(docs.sparkSession) as scratch:
        return stage(
            report(scratch.stage(build_index(docs)), benchmark, window_words, slop)
        )


def report(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = DEFAULT_SLOP,
) -> DataFrame:
    """Return contamination metrics for each indexed document. A stored index can be reused across benchmarks.

    `n_hit` is how many of the document's `n_words` are covered by exact window matches, and `item_ids` lists
    the benchmark items they came from. `near_item_ids` lists the items matched only by proximity.
    """
    is_exact = F.col("gaps") == 0
    hit_positions = F.sequence("start", F.col("end") - 1)
    matches_df = (
        search(index, benchmark, window_words, slop)
        .groupBy("segment", "doc")
        .agg(
            F.size(_collect_sorted_union(F.when(is_exact, hit_positions))).alias(
                "n_hit"
            ),
            _collect_sorted_union(F.when(is_exact, F.col("item_ids"))).alias(
                "item_ids"
            ),
            _collect_sorted_union(F.when(~is_exact, F.col("item_ids"))).alias(
                "near_item_ids"
            ),
        )
    )
    return (
        get_indexed_documents(index)
        .join(matches_df, ["segment", "doc"], "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce(F.array_except("near_item_ids", "item_ids"), F.array()).alias(
                "near_item_ids"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no exact benchmark window match, unchanged. Ids may be null or duplicated."""
    key = F.xxhash64("doc_id", "text")
    report_df = measure_contamination(
        docs.select(key.alias("doc_id"), "text"), benchmark, window_words, slop=0
    )
    return exclude_by_key(docs, key, report_df.filter("n_hit > 0").select("doc_id"))


def _collect_sorted_union(array_col: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))
