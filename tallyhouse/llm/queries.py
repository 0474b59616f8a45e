"""Predefined queries that apply an operator to a full table. Each takes `(spark, data_dir)`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    decontamination,
    language,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from tallyhouse.llm.documents import read_table

NUM_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, keyed by `page_id` or `doc_id`.

    The text model is trained on the documents' language labels, so predictions for documents serve as an audit
    of those labels. Documents have no declared language, and their source is used as the host.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    docs_as_pages = docs.select(
        "doc_id",
        F.col("source").alias("url"),
        F.replace("text", F.lit("<"), F.lit(" ")).alias("html"),
    )
    combined = docs_as_pages.unionByName(
        pages.select("page_id", "url", "html"), allowMissingColumns=True
    )
    keyed = combined.withColumn("ids", F.struct("doc_id", "page_id"))
    return (
        language.identify_languages(keyed, language.fit_text_model(docs), "ids")
        .select("ids.*", "*")
        .drop("ids")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return build_token_audit(docs, "doc_id", tokenizer_dir=tokenizer_dir)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row counts, including each document's size and checksum for a manifest.

    The checksum also distinguishes documents with null or duplicate IDs, so that they are shuffled like any other.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(content) + 1).cast("bigint")
    docs = read_table(spark, data_dir, "documents")
    manifest = docs.select(
        "doc_id", "source", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    return sharding.assign_shards(
        manifest, NUM_SHARDS, identity=("doc_id", "text_crc32")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document, and report their spans in the original text.

    `removed_passages` counts only spans of at least passage length, excluding short boilerplate lines.
    """
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    passages = F.filter(
        "removed", lambda span: span.words >= substrings.DedupConfig().passage_words
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size(passages).cast("bigint").alias("removed_passages"),
        removed_chars.alias("removed_chars"),
        F.col("removed").alias("removed_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it using both the default and the per-language threshold."""
    scored = train_toxicity_model(spark, data_dir).judge(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def build_token_audit(
    docs: DataFrame, *columns: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode the documents and return `columns` with the token count and digests used to audit the encoding."""
    return bpe.encode(docs, load_default_vocabulary(tokenizer_dir), audit=True).select(
        *columns,
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _list_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)
