"""Identify the language of web pages from their text, declared language and URL.

    P(language | page) ~ P(text | language) x P(declared language | language) x P(language | URL)

The text likelihood comes from a naive Bayes model over byte trigrams, trained on labelled documents. The other two
factors, the reliability of declarations and each host's language distribution, are estimated by aggregating text
predictions over the input pages. Priors are smoothed hierarchically: host toward site, site toward top-level
domain (TLD), and TLD toward the whole crawl and its country's languages. The text likelihood dominates for long
texts, while short or empty texts fall back on the other factors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, markup
from tallyhouse.llm.batches import bind_once, map_batches, map_column, slices
from tallyhouse.sources.scratch import stage

# Limits the model size: it has one row of weights per language and is sent to every task.
MAX_LANGUAGES = 256

# Language code for "undetermined", the only language of a model fitted without usable training data.
UNDETERMINED = "und"

# Main languages of selected country-code TLDs.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "nl fr",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

_BUCKET_BITS = 16

# Each byte is in three trigrams, so each trigram counts as a third of an observation.
_TRIGRAM_WEIGHT = 1 / 3

# Strength of the prior, in pages, at every smoothing level.
_PRIOR_PSEUDOCOUNT = 5.0

# Prior fraction of declarations that are correct, and of a country's pages that are in its main languages.
_PRIOR_WEIGHT = 0.8

# Translation table that maps non-letter ASCII bytes to spaces and leaves other bytes unchanged.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# A site is the registrable domain. Compound suffixes such as "co.uk" count as one suffix.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_SITE_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)
_TLD_PATTERN = r"\.([a-z][^.]*+)$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model holding the log probability of each trigram hash bucket per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language. Texts without letters get zeros."""
        buckets, offsets = _hash_trigrams(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        totals = np.zeros((len(texts), len(self.languages)))
        for lang_index, weights in enumerate(self.log_probabilities):
            totals[non_empty, lang_index] = np.add.reduceat(
                weights.take(buckets), offsets[non_empty], dtype=np.float64
            )
        return totals * _TRIGRAM_WEIGHT


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on `text`, using `lang` as the label. Rows without a label or without letters are ignored."""
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    partial_counts = map_batches(
        labelled, _count_trigrams, "lang string, bucket int, n bigint"
    )
    counts = stage(partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")

    collected = counts.toArrow()
    count_matrix = np.zeros((len(languages), 2**_BUCKET_BITS))
    count_matrix[
        np.asarray(pc.index_in(collected["lang"], pa.array(languages))),
        np.asarray(collected["bucket"]),
    ] = collected["n"]
    # Give unseen trigrams the same probability in every language to avoid favouring those with little training data.
    probs = (
        0.99 * count_matrix / count_matrix.sum(axis=1, keepdims=True).clip(1)
        + 0.01 / count_matrix.shape[1]
    )
    return TextModel(tuple(languages), np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, key: str = "page_id"
) -> DataFrame:
    """Predict the language of each row of `pages`, which must have `url`, `html` and the column named by `key`.

    Returns the key, the most probable `lang` with its `confidence`, and the prediction from each signal: `text_lang`,
    `declared_lang` and `host_lang`. Null, empty or unparseable signals are ignored, and ties are broken
    alphabetically. Pages are scanned once, and only the small extracted signals are shuffled.
    """
    signals = stage(_extract_language_signals(pages, model, key))
    declared_likelihood = _declaration_likelihood(signals, model.languages)
    scored = signals.withColumn(
        "own", _normalise(_multiply_vectors(F.col("text"), declared_likelihood))
    )
    priors = _compute_host_priors(scored.filter("host != ''"), model.languages)

    # Leave-one-out: subtract the page from its host's counts so that it does not influence its own prior.
    prior = _dirichlet_smooth(
        _subtract_clipped(F.col("counts"), F.col("own")), F.col("parent")
    )
    joined = scored.join(priors, "host", "left").withColumn("prior", prior)
    joined = joined.withColumn(
        "posterior",
        F.coalesce(_normalise(_multiply_vectors(F.col("own"), F.col("prior"))), "own"),
    )

    def argmax_language(probs_col: str) -> Column:
        return F.element_at(
            F.lit(list(model.languages)),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )

    return joined.select(
        F.col("key").alias(key),
        argmax_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(
            F.array_max("text") > F.array_min("text"), argmax_language("text")
        ).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        argmax_language("prior").alias("host_lang"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    raw, offsets = arrays.flatten_texts(pc.utf8_lower(texts))
    middle = np.frombuffer(
        raw.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8
    ).astype(np.uint32)
    before = np.pad(middle, (1, 0))
    after = np.pad(middle, (0, 1))
    before[offsets] = after[offsets] = ord(" ")
    letter_positions = np.flatnonzero(middle != ord(" "))
    # Multiplicative (Fibonacci) hashing, using a prime close to 2^32 divided by the golden ratio.
    buckets = (before[:-1] << 16 | middle << 8 | after[1:]) * 0x9E3779B1 >> (
        32 - _BUCKET_BITS
    )
    return buckets.take(letter_positions), np.searchsorted(letter_positions, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count trigrams by language and hash bucket within one partition."""
    counts = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in slices(texts):
                counts[lang] = counts.get(lang, 0) + np.bincount(
                    _hash_trigrams(texts[chunk])[0], minlength=2**_BUCKET_BITS
                )
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield {
            "lang": pa.repeat(lang, len(buckets)),
            "bucket": buckets,
            "n": bucket_counts[buckets],
        }


def _extract_language_signals(
    pages: DataFrame, model: TextModel, key: str
) -> DataFrame:
    """Extract each page's `host`, `declared` language, and language probabilities from its main text alone (`text`)."""

    def parse_and_score(html_pages: pa.Array) -> pa.StructArray:
        cleaned = [
            markup.strip_non_rendered(page or "") for page in html_pages.to_pylist()
        ]
        texts = [
            markup.extract_visible_text(markup.strip_boilerplate(page))
            or markup.extract_visible_text(page)
            for page in cleaned
        ]
        log_likelihoods = model.log_likelihoods(pa.array(texts))
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        probs = pa.FixedSizeListArray.from_arrays(
            (odds / odds.sum(axis=1, keepdims=True)).ravel(), odds.shape[1]
        )
        declared = pa.array(map(markup.declared_language, cleaned))
        return pa.StructArray.from_arrays([declared, probs], ["declared", "text"])

    signals = map_column(
        F.make_valid_utf8("html"),
        parse_and_score,
        "struct<declared: string, text: array<double>>",
    )
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    extracted = pages.select(
        F.col(key).alias("key"), host.alias("host"), signals.alias("found")
    )
    return extracted.select("key", "host", "found.*")


def _declaration_likelihood(signals: DataFrame, languages: tuple[str, ...]) -> Column:
    """Return P(declared language | language) for each language, or all ones if the declaration is missing or unknown.

    The collected confusion matrix has one row per language, so its size is bounded like the model's.
    """
    size = len(languages)
    counts = _PRIOR_PSEUDOCOUNT * (
        _PRIOR_WEIGHT * np.eye(size) + (1 - _PRIOR_WEIGHT) / size
    )
    informative = signals.filter(
        F.col("declared").isin(*languages) & (F.array_max("text") > F.array_min("text"))
    )
    for declared, sums in (
        informative.groupBy("declared").agg(_sum_vectors("text", size)).collect()
    ):
        counts[languages.index(declared)] += sums
    row_index = F.array_position(F.lit(list(languages)), F.col("declared")).cast("int")
    return F.slice(
        F.lit(np.vstack([np.ones(size), counts / counts.sum(axis=0)]).ravel()),
        row_index * size + 1,
        size,
    )


def _compute_host_priors(pages: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Return each `host` with its page `counts` by language and its site-level prior (`parent`).

    Each level excludes the counts of the child being smoothed, so that no page is counted twice.
    """
    size = len(languages)
    site = F.coalesce(
        F.nullif(F.regexp_extract("host", _SITE_PATTERN, 1), F.lit("")), "host"
    ).alias("site")
    suffix = F.regexp_extract("host", _TLD_PATTERN, 1).alias("suffix")
    hosts = stage(
        pages.groupBy("host")
        .agg(_sum_vectors("own", size).alias("counts"))
        .select("*", site, suffix)
    )
    sites = stage(
        hosts.groupBy("site").agg(_sum_vectors("counts", size).alias("in_site"))
    )
    suffixes = stage(
        hosts.groupBy("suffix").agg(_sum_vectors("counts", size).alias("in_suffix"))
    )
    crawl_counts = F.lit(
        [
            total or 0.0
            for total in suffixes.agg(_sum_vectors("in_suffix", size)).first()[0]
        ]
    )

    crawl_prior = _dirichlet_smooth(
        _subtract_clipped(crawl_counts, F.col("in_suffix")), F.lit([1 / size] * size)
    )
    suffix_prior = _dirichlet_smooth(
        _subtract_clipped(F.col("in_suffix"), F.col("in_site")),
        _apply_country_prior(crawl_prior, languages),
    )
    site_prior = _dirichlet_smooth(
        _subtract_clipped(F.col("in_site"), F.col("counts")), suffix_prior
    )
    hierarchy = hosts.join(sites, "site").join(suffixes, "suffix")
    return stage(hierarchy.select("host", "counts", site_prior.alias("parent")))


def _apply_country_prior(probs: Column, languages: tuple[str, ...]) -> Column:
    """For a country-code `suffix`, shift most of the probability mass to that country's languages in the model."""
    masks = {
        country: np.isin(languages, codes.split())
        for country, codes in COUNTRY_LANGUAGES.items()
    }
    country_prior = F.lit([0.0] * len(languages))
    for country, mask in masks.items():
        if mask.any():
            country_prior = F.when(
                F.col("suffix") == country, F.lit(mask / mask.sum())
            ).otherwise(country_prior)
    return _normalise(
        F.zip_with(
            country_prior,
            probs,
            lambda prior, base: _PRIOR_WEIGHT * prior + (1 - _PRIOR_WEIGHT) * base,
        )
    )


def _dirichlet_smooth(counts: Column, parent: Column) -> Column:
    """Return the Dirichlet posterior mean, with the prior centred on the `parent` distribution."""
    return _normalise(
        F.zip_with(
            counts, parent, lambda count, prob: count + _PRIOR_PSEUDOCOUNT * prob
        )
    )


def _sum_vectors(vector_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(vector_col)[index]) for index in range(size)))


def _multiply_vectors(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _subtract_clipped(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _normalise(weights: Column) -> Column:
    """Scale the weights to sum to 1."""

    def divide_by_sum(values: Column) -> Column:
        return F.reduce(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return bind_once(weights, divide_by_sum)
