"""Corpus table schemas and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import pack_rows
from tallyhouse.sources.lookup import prepare_join_side

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_sort_key(doc_id: Column | str) -> Column:
    """Convert an integer id to a non-null bigint sort key, with null ids sorting last."""
    return F.coalesce(doc_id, F.lit(2**63 - 1)).cast("bigint")


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on `key` with the single-column `excluded_keys`. Texts are shuffled only for large key sets."""
    return (
        pack_rows(docs, key=key)
        .join(
            prepare_join_side(excluded_keys.toDF("key").distinct()), "key", "left_anti"
        )
        .select("row.*")
    )
