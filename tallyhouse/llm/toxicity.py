"""Toxicity filtering with a convolutional classifier over whole texts and per-language thresholds.

`docs` has `doc_id`, `text` and `lang`; `labels` has `doc_id` and `toxic`. Scores depend only on the text.
Labels with a null id or value are ignored, and conflicting labels resolve to toxic. A null text is
scored as an empty string, and a null language is treated as a separate language.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import text_cnn
from tallyhouse.llm.batches import map_column, pack_rows, unpack_rows
from tallyhouse.sources.lookup import prepare_join_side
from tallyhouse.sources.scratch import Scratch

DEFAULT_THRESHOLD = 0.7

# Thresholds are multiples of 0.01.
_SCORE_BINS = 100

# Moving a threshold by 0.1 must avoid this many errors, so languages with few labels keep the default.
_ERRORS_PER_TENTH = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a lookup table with the `threshold` of each `lang` that has labels."""

    network: text_cnn.TextCNN
    thresholds: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add each row's `score` from 0 to 1, its language's `threshold`, and a `rejected` flag.

        Existing columns with the same names are replaced.
        """
        scored_df = pack_rows(docs, lang=F.col("lang"), score=_score(self.network))
        thresholds_df = self.thresholds.select(
            F.col("lang").alias("known_lang"), "threshold"
        )
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        joined_df = scored_df.join(thresholds_df, F.expr("lang <=> known_lang"), "left")
        return unpack_rows(
            joined_df,
            score=F.col("score"),
            threshold=threshold,
            rejected=F.col("score") >= threshold,
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows and return the rest unchanged."""
        classified_df = self.judge(
            pack_rows(docs, text=F.col("text"), lang=F.col("lang"))
        )
        # With a plain negation, Spark would infer a null check on the score and score every text again to evaluate it.
        return classified_df.filter("NOT coalesce(rejected, false)").select("row.*")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 12 * 2**20,
    settings: text_cnn.Hyperparameters = text_cnn.Hyperparameters(),
) -> ToxicityModel:
    """Train the network on a bounded sample of whole texts, then calibrate the thresholds on all labelled rows.

    The sample has at most `rows_per_label` texts and `bytes_per_label` bytes for each of the two labels.
    """
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    deduped_labels_df = prepare_join_side(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled_df = docs.select("doc_id", "text", "lang").join(
        deduped_labels_df, "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = _sample_per_label(
            labelled_df, rows_per_label, bytes_per_label, settings.seed, scratch
        ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    network = text_cnn.train(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"]), settings
    )
    thresholds_df = calibrate_thresholds(
        labelled_df.select("lang", "toxic", _score(network).alias("score"))
    )
    return ToxicityModel(network, prepare_join_side(thresholds_df))


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Choose the `score` threshold per `lang` that minimises errors against `toxic`, regularised toward the default.

    Rows are first aggregated by language and score bin, which reduces each language to a 100-bin histogram.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("level")
    counts_df = scored_df.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    histograms_df = counts_df.groupBy("lang").agg(
        F.collect_list(F.struct("level", "toxic", "clean")).alias("bars")
    )

    def compute_cost(cutoff: Column) -> Column:
        errors_per_bin = F.transform(
            "bars",
            lambda hist_bin: F.when(hist_bin.level < cutoff, hist_bin.toxic).otherwise(
                hist_bin.clean
            ),
        )
        errors = F.aggregate(
            errors_per_bin, F.lit(0.0), lambda total, count: total + count
        )
        penalty = (
            F.abs(cutoff / _SCORE_BINS - DEFAULT_THRESHOLD) * 10 * _ERRORS_PER_TENTH
        )
        return F.struct(
            (errors + penalty).alias("cost"), (cutoff / _SCORE_BINS).alias("threshold")
        )

    best = F.array_min(
        F.transform(F.sequence(F.lit(1), F.lit(_SCORE_BINS - 1)), compute_cost)
    )
    return histograms_df.select("lang", best["threshold"].alias("threshold"))


def _score(network: text_cnn.TextCNN) -> Column:
    return map_column(F.make_valid_utf8("text"), network.probabilities, "double")


def _sample_per_label(
    labelled_df: DataFrame, max_rows: int, max_bytes: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Sample rows for each label in a seeded random order, up to `max_rows` rows and `max_bytes` bytes."""
    keyed_df = labelled_df.select(
        "toxic", "text", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    keys_by_label = (
        keyed_df.filter(F.col("toxic") == label).select("draw").distinct()
        for label in (0, 1)
    )
    candidate_keys_df = reduce(
        DataFrame.union,
        (keys_df.orderBy("draw").limit(max_rows) for keys_df in keys_by_label),
    )
    text = F.min(F.make_valid_utf8(F.coalesce("text", F.lit("")))).alias("text")
    candidates_df = scratch.stage(
        keyed_df.join(F.broadcast(candidate_keys_df), "draw", "left_semi")
        .groupBy("toxic", "draw")
        .agg(text)
    )

    sizes_df = candidates_df.select(
        "toxic", "draw", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= max_bytes)
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    selected_keys_df = sizes_df.select("draw", cumulative_bytes.alias("size")).filter(
        F.col("size") <= max_bytes
    )
    return candidates_df.join(F.broadcast(selected_keys_df), "draw", "left_semi")
