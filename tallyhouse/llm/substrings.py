"""Corpus-wide deduplication of lines and passages, keeping only the earliest occurrence.

Texts are split into units, each unit is normalised to its words and hashed, and the digests are grouped across
the whole corpus. There are two kinds of unit:

- A line or paragraph, which is removed together with its line terminator.
- A passage: any `passage_words` consecutive words. Passages catch text that was pasted into the middle of a
  line or wrapped differently, which line hashes cannot detect.

Storing a digest for every passage would take more space than the corpus. Consecutive passages that share an
`anchor` (their minimizer: the shorter word n-gram with the smallest hash) are therefore first merged into one
anchored span. Identical passages have identical anchors, so individual passages are hashed only where an anchor
occurs in spans that differ. The result is the same as hashing every passage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import map_column, map_slices, pack_rows, unpack_rows
from tallyhouse.llm.documents import id_sort_key
from tallyhouse.llm.words import split_words
from tallyhouse.sources.scratch import Scratch, stage

_DOC_KEYS = ["rank", "doc"]
_UNITS_SCHEMA = (
    "rank bigint, doc bigint, start int, end int, anchor bigint, digest bigint"
)
_CUT_RESULT_SCHEMA = "struct<text: string, removed: array<struct<start: int, end: int, words: int>>, words_left: boolean>"

# Base of the polynomial rolling hash over words. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class DedupConfig:
    """Configuration for the units of text to deduplicate.

    With `paragraphs`, units are delimited only by lines that contain no words. Lines or paragraphs with fewer
    than `min_words` words are skipped. `passage_words=None` compares whole lines or paragraphs only.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self):
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage needs at least one word")


def remove_duplicate_spans(
    docs: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | str = "doc_id"
) -> DataFrame:
    """Remove duplicate spans from each row's `text` and record them in a `removed` column.

    `removed` lists the spans as disjoint code point ranges in the original text, each with its count of
    `words`, and replaces any existing column of that name. Occurrences are ordered by ascending integer `rank`
    (nulls last, ties broken by a hash of the text), then by position within the text. Rows with the same
    rank and text are treated as one document and get the same result. Null texts stay null, and lines without
    words are not treated as units.
    """
    return unpack_rows(
        _apply_span_removal(docs, units, rank),
        text=F.col("cut.text"),
        removed=F.col("cut.removed"),
    )


def deduplicate_text(
    docs: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | str = "doc_id"
) -> DataFrame:
    """Like `remove_duplicate_spans`, but return only the columns of `docs` and drop rows that lose all their words.

    `n_chars` is recomputed for every modified text.
    """
    is_unchanged = F.size("cut.removed") == 0
    # A filter on `cut` would be pushed below the projection, running span removal twice for each text.
    retained_result = F.explode(
        F.when(is_unchanged | F.col("cut.words_left"), F.array("cut"))
    ).alias("cut")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("cut.text"))
    return unpack_rows(
        _apply_span_removal(docs, units, rank).select("row", retained_result),
        text=F.col("cut.text"),
        n_chars=n_chars,
    )


def _apply_span_removal(
    docs: DataFrame, units: DedupConfig, rank: Column | str
) -> DataFrame:
    """Return each input `row` as a struct, with its span removal result in `cut`."""
    packed_df = pack_rows(docs, rank=id_sort_key(rank), doc=F.xxhash64("text"))
    spans_df = _find_duplicate_spans(packed_df.select(*_DOC_KEYS, "row.text"), units)
    removal_result = map_column(
        F.struct("row.text", "spans"), _remove_spans, _CUT_RESULT_SCHEMA
    )
    return packed_df.join(spans_df, _DOC_KEYS, "left").select(
        "row", removal_result.alias("cut")
    )


def _find_duplicate_spans(texts_df: DataFrame, units: DedupConfig) -> DataFrame:
    """Return the duplicate `spans` of each document that has any, as possibly overlapping byte ranges."""
    with Scratch(texts_df.sparkSession) as scratch:
        candidates_df = scratch.stage(
            _flag_duplicates(_find_candidate_units(texts_df, units, scratch), scratch)
        )
        duplicates_df = candidates_df.filter("repeat").select(
            *_DOC_KEYS, "start", "end"
        )
        if units.passage_words:
            unresolved_df = texts_df.join(
                _collect_spans(candidates_df.filter("varied AND NOT repeat")), _DOC_KEYS
            )
            passages_df = scratch.stage(
                map_slices(
                    unresolved_df,
                    partial(_extract_passages, size=units.passage_words),
                    _UNITS_SCHEMA,
                )
            )
            duplicates_df = duplicates_df.union(
                _flag_duplicates(passages_df, scratch)
                .filter("repeat")
                .select(*duplicates_df.columns)
            )
        return stage(_collect_spans(duplicates_df))


def _find_candidate_units(
    texts_df: DataFrame, units: DedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the lines and anchored spans with a non-unique anchor. `varied` flags anchors with differing digests."""
    with Scratch(texts_df.sparkSession) as local_scratch:
        all_units_df = local_scratch.stage(
            map_slices(texts_df, partial(_extract_units, units=units), _UNITS_SCHEMA)
        )
        has_multiple_digests = F.min("digest") != F.max("digest")
        anchor_stats_df = all_units_df.groupBy("anchor").agg(
            F.count("*").alias("uses"), has_multiple_digests.alias("varied")
        )
        return scratch.stage(
            all_units_df.join(
                local_scratch.stage(anchor_stats_df.filter("uses > 1").drop("uses")),
                "anchor",
            )
        )


def _flag_duplicates(units: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a `repeat` column that flags each unit that duplicates an earlier one.

    The earliest occurrence is computed by aggregation and staged, so Spark can split a skewed digest in the join.
    """
    position = F.struct(*_DOC_KEYS, "start")
    digest_stats_df = units.groupBy("anchor", "digest").agg(
        F.min(position).alias("earliest"), F.count("*").alias("uses")
    )
    joined_df = units.join(
        scratch.stage(digest_stats_df.filter("uses > 1").drop("uses")),
        ["anchor", "digest"],
        "left",
    )
    return joined_df.withColumn(
        "repeat", F.coalesce(position > F.col("earliest"), F.lit(False))
    ).drop("earliest")


def _collect_spans(units: DataFrame) -> DataFrame:
    """Collect the distinct spans of each document. Set size is bounded by the document's line and word counts."""
    return units.groupBy(*_DOC_KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


class _HashedTexts:
    """A tokenised batch of documents, with prefix sums for hashing any word range in constant time."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.data, self.offsets = arrays.flatten_texts(batch["text"])
        self.words = split_words(batch["text"])
        self.hashes = self.words.hashes()
        self.owners = arrays.owners(self.words.offsets)
        powers = np.cumprod(np.full(len(self.hashes), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(self.hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.pad(np.cumsum(self.hashes * powers), (1, 0))

    def digests(self, start_idx: np.ndarray, end_idx: np.ndarray) -> np.ndarray:
        """Hash each word range from `start_idx` (inclusive) to `end_idx` (exclusive)."""
        return arrays.mix64(
            (self._sums[end_idx] - self._sums[start_idx]) * self._inverses[start_idx]
        )

    def passages(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's starting word index, its anchor's starting word index, and its anchor's hash."""
        start_idx = np.flatnonzero(
            np.arange(len(self.owners)) + size <= self.words.offsets[1:][self.owners]
        )
        anchor_size = max(1, size // 3)
        positions = np.arange(max(0, len(self.hashes) - anchor_size + 1))
        anchors = self.digests(positions, positions + anchor_size)

        # Pack each candidate's position into the low 32 bits of its hash, then take a sliding minimum by doubling.
        minima = (anchors >> 32 << 32) | positions.astype(np.uint64)
        width = 1
        window_size = size - anchor_size + 1
        while width < window_size:
            step = min(width, window_size - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_idx = (minima[start_idx] & 0xFFFFFFFF).astype(np.int64)
        return start_idx, anchor_idx, anchors[anchor_idx]

    def units(
        self,
        start_idx: np.ndarray,
        end_idx: np.ndarray,
        anchors: np.ndarray,
        byte_bounds: tuple | None = None,
    ) -> dict:
        """Build a unit row for each word range. `byte_bounds` defaults to the bounds of the words themselves."""
        starts, ends = byte_bounds or (
            self.words.starts[start_idx],
            self.words.ends[end_idx - 1],
        )
        doc_idx = self.owners[start_idx]
        return {name: np.asarray(self.batch[name])[doc_idx] for name in _DOC_KEYS} | {
            "start": starts - self.offsets[doc_idx],
            "end": ends - self.offsets[doc_idx],
            "anchor": anchors.view(np.int64),
            "digest": self.digests(start_idx, end_idx).view(np.int64),
        }


def _extract_units(batch: pa.RecordBatch, units: DedupConfig) -> dict:
    texts = _HashedTexts(batch)
    unit_groups = [_extract_lines(texts, units)] + (
        [_extract_anchored_spans(texts, units.passage_words)]
        if units.passage_words
        else []
    )
    return {
        name: np.concatenate([group[name] for group in unit_groups])
        for name in unit_groups[0]
    }


def _extract_lines(texts: _HashedTexts, units: DedupConfig) -> dict:
    """Extract lines or paragraphs, using a second, independent hash of all their words as the anchor."""
    boundaries = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
    word_offsets = np.searchsorted(texts.words.starts, boundaries)
    if units.paragraphs:
        is_blank = np.pad(np.diff(word_offsets) == 0, 1)
        is_paragraph_boundary = (is_blank[:-1] & ~is_blank[1:]) | np.isin(
            boundaries, texts.offsets
        )
        boundaries = boundaries[is_paragraph_boundary]
        word_offsets = word_offsets[is_paragraph_boundary]
    unit_idx = np.flatnonzero(np.diff(word_offsets) >= max(1, units.min_words))
    start_idx = word_offsets[unit_idx]
    end_idx = word_offsets[unit_idx + 1]
    anchors = arrays.hash_slices(
        texts.hashes.view(np.uint8), 8 * start_idx, 8 * end_idx
    )
    return texts.units(
        start_idx, end_idx, anchors, (boundaries[unit_idx], boundaries[unit_idx + 1])
    )


def _extract_anchored_spans(texts: _HashedTexts, size: int) -> dict:
    start_idx, anchor_idx, anchors = texts.passages(size)
    is_span_start = np.diff(anchor_idx, prepend=-1) != 0
    is_span_end = np.diff(anchor_idx, append=-1) != 0
    return texts.units(
        start_idx[is_span_start], start_idx[is_span_end] + size, anchors[is_span_start]
    )


def _extract_passages(batch: pa.RecordBatch, size: int) -> dict:
    """Extract the individual passages of the anchored spans listed in `spans`."""
    texts = _HashedTexts(batch)
    start_idx, anchor_idx, anchors = texts.passages(size)
    span_starts, _ = _get_span_bounds(batch["spans"], texts.offsets)
    in_span = np.isin(
        anchor_idx,
        anchor_idx[np.searchsorted(texts.words.starts[start_idx], span_starts)],
    )
    return texts.units(start_idx[in_span], start_idx[in_span] + size, anchors[in_span])


def _get_span_bounds(spans: pa.ListArray, text_offsets: np.ndarray) -> list[np.ndarray]:
    """Return the starts and ends of all spans as byte offsets into the concatenated texts."""
    values, offsets = arrays.flatten_lists(spans)
    return [
        np.asarray(values.field(name)) + text_offsets[arrays.owners(offsets)]
        for name in ("start", "end")
    ]


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    texts = rows.field(0)
    data, offsets = arrays.flatten_texts(texts)
    starts, ends = map(np.sort, _get_span_bounds(rows.field(1), offsets))
    is_span_start = (
        (starts > np.roll(ends, 1))
        | np.isin(starts, offsets)
        | (np.arange(len(starts)) == 0)
    )
    is_span_start[1:] &= starts[1:] != starts[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(starts, offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cleaned_texts = arrays.unflatten_bytes(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )

    text_starts = arrays.to_code_point_offsets(data, offsets)[
        arrays.owners(span_offsets)
    ]
    char_starts, char_ends = (
        arrays.to_code_point_offsets(data, bound) - text_starts
        for bound in (starts, ends)
    )
    words = split_words(texts)
    removed_word_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    fields = {
        "text": pc.if_else(
            texts.is_valid(), cleaned_texts.view(pa.large_string()), None
        ),
        "removed": arrays.unflatten_lists(
            arrays.build_int_structs(
                start=char_starts, end=char_ends, words=removed_word_counts
            ),
            span_offsets,
        ),
        "words_left": pa.array(
            np.diff(
                words.offsets
                - arrays.lengths_to_offsets(removed_word_counts)[span_offsets]
            )
            > 0
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
