"""Turn raw documents into training tokens: filter toxic documents, drop near duplicates, remove duplicate spans,
decontaminate against the benchmark, and tokenize.

Each stage takes `(spark, docs, data_dir)`, where `data_dir` holds the tables defined in `tallyhouse.llm.documents`.
All stages but the last preserve their input columns, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, queries, simhash, substrings
from tallyhouse.llm.documents import read_table
from tallyhouse.session import application_session
from tallyhouse.sources.scratch import Scratch, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold. Null text is scored as empty."""
    return queries.train_toxicity_model(spark, data_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines and spans, dropping documents that lose all their words. Null texts stay null."""
    return substrings.deduplicate_text(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark. Null and empty texts are always kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and their decoded bytes. Null text has no tokens."""
    return queries.build_token_audit(docs, "doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read by the next stage.
    Once it is written, the stage's intermediate data and the previous checkpoint are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Scratch(spark)
        with staging_scope(spark):
            docs = checkpoint.stage(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(application_session(), options.data_dir).write.parquet(options.output)
