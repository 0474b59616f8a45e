"""Build a positional inverted index as a DataFrame and run phrase and proximity searches on it.

The corpus is split into segments of whole documents, a few megabytes each, with word positions numbered
consecutively within a segment. The index has one row per `segment` and `term`, holding the term's `positions`.
This keeps posting lists short even for the most frequent terms, avoids hot keys on terms or documents, and lets
segments be searched independently. The empty term's row stores the segment's document boundaries and `doc_ids`.

Text is tokenized with `words.split_words`.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import map_batches, map_slices, slices
from tallyhouse.llm.words import split_words
from tallyhouse.session import create_local_df
from tallyhouse.sources.scratch import Scratch, stage

_INDEX_SCHEMA = (
    "segment bigint, term binary, positions array<int>, doc_ids array<bigint>"
)
_MATCHES_SCHEMA = "segment bigint, doc int, doc_id bigint, start int, end int, gaps int, item_ids array<{}>"
_BLOCKS_SCHEMA = (
    "block bigint, terms array<binary>, windows array<int>, item_ids array<array<{}>>"
)
_BOUNDARY_TERM = b""

# Maximum number of candidate positions that a task intersects at once.
_MAX_CANDIDATES = 2**19


def build_index(docs: DataFrame, segment_bytes: int = 2**23) -> DataFrame:
    """Index every word in the `text` column without a shuffle. Persist the result before searching it.

    Each row is a separate document, regardless of its `doc_id`. Null text is treated as empty.
    """
    return map_batches(
        docs.select("doc_id", "text"),
        partial(_build_segments, segment_bytes=segment_bytes),
        _INDEX_SCHEMA,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `segment`, ordinal within the segment (`doc`), `doc_id` and `n_words`."""
    bounds = {
        name: F.slice("positions", start, F.size("doc_ids"))
        for name, start in (("start", 1), ("end", 2))
    }
    boundary_rows = index.where(F.col("term") == F.lit(_BOUNDARY_TERM)).withColumns(
        bounds
    )
    exploded = boundary_rows.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_ids", "start", "end")).alias("doc", "found"),
    )
    return exploded.selectExpr(
        "segment",
        "doc",
        "found.doc_ids AS doc_id",
        "bigint(found.end - found.start) AS n_words",
    )


def search(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find all corpus matches for each word window in `items`, which must have `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches where
    a document contains its words in order with at most `slop` intervening words. Each result row identifies the
    document, as in `get_indexed_documents`, and has the `start` and `end` word offsets, the number of `gaps`
    (0 for an exact match), and the `item_ids` containing the window.

    Executors deduplicate the windows and pack them into blocks, each covering about `block_bytes` of source text.
    Blocks are collected to the driver one at a time and sent to the tasks that search the segments.
    """
    spark = index.sparkSession
    schema = StructType.fromDDL(_MATCHES_SCHEMA.format(_get_item_id_type(items)))

    def search_block(block: pa.Table) -> DataFrame:
        windows = _WindowBlock(block, window_words, slop, to_arrow_schema(schema))
        terms = spark.createDataFrame(
            pa.table({"term": windows.terms.cast(pa.binary())})
        )
        postings = index.join(F.broadcast(terms), "term", "left_semi")
        return stage(
            postings.groupBy("segment").applyInArrow(
                lambda segment: windows.find(segment), schema
            )
        )

    with Scratch(spark) as scratch:
        matches = [
            search_block(block)
            for block in _partition_windows(items, window_words, block_bytes, scratch)
        ]
    return (
        reduce(DataFrame.union, matches)
        if matches
        else create_local_df(spark, [], schema)
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[dict]:
    segments = (
        batch[chunk]
        for batch in batches
        for chunk in slices(batch["text"], segment_bytes)
    )
    for segment_id, docs in enumerate(segments, TaskContext.get().partitionId() << 32):
        words = split_words(docs["text"])
        terms, term_ids = words.terms()
        positions_by_term = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        lengths = np.append(len(words.offsets), np.bincount(term_ids))
        positions = np.append(words.offsets.astype(np.int32), positions_by_term)
        yield {
            "segment": np.full(len(lengths), segment_id),
            "term": pa.concat_arrays([pa.array([_BOUNDARY_TERM], terms.type), terms]),
            "positions": arrays.unflatten_lists(
                positions, arrays.lengths_to_offsets(lengths)
            ),
            "doc_ids": arrays.unflatten_lists(
                docs["doc_id"], np.append(0, np.full(len(lengths), len(docs)))
            ),
        }


def _get_item_id_type(items: DataFrame) -> str:
    return items.schema["item_id"].dataType.simpleString()


def _get_distinct_windows(items: DataFrame, size: int) -> DataFrame:
    """Return each distinct `window` with its `item_ids`. IDs are collected as structs because `collect_set` drops nulls."""
    schema = f"window binary, item_id {_get_item_id_type(items)}"
    item_windows = map_slices(
        items.select("item_id", "text"),
        partial(_extract_item_windows, size=size),
        schema,
    )
    return item_windows.groupBy("window").agg(
        F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias("item_ids")
    )


def _extract_item_windows(items: pa.RecordBatch, size: int) -> dict:
    """Extract each item's sliding windows as space-separated words."""
    words = split_words(items["text"])
    terms, term_ids = words.terms()
    lengths = np.diff(words.offsets)
    window_counts = np.maximum(lengths - size + 1, lengths > 0)
    item_indices = arrays.owners(arrays.lengths_to_offsets(window_counts))
    widths = np.minimum(lengths, size)[item_indices]
    positions = arrays.concat_ranges(
        arrays.concat_ranges(words.offsets[:-1], window_counts), widths
    )
    windows = arrays.unflatten_lists(
        terms.cast(pa.binary()).take(term_ids[positions]),
        arrays.lengths_to_offsets(widths),
    )
    return {
        "window": pc.binary_join(windows, b" "),
        "item_id": items["item_id"].take(item_indices),
    }


def _partition_windows(
    items: DataFrame, size: int, block_bytes: int, scratch: Scratch
) -> Iterator[pa.Table]:
    """Hash-partition the distinct windows into blocks, sized assuming each source word appears in `size` windows."""
    windows = scratch.stage(_get_distinct_windows(items, size))
    total_bytes = windows.agg(
        F.sum(F.length("window") + 8 * F.size("item_ids").cast("bigint"))
    ).first()[0]
    if not total_bytes:
        return
    num_blocks = math.ceil(total_bytes / (size * block_bytes))
    schema = StructType.fromDDL(_BLOCKS_SCHEMA.format(_get_item_id_type(items)))
    arrow_schema = to_arrow_schema(schema)
    grouped = windows.withColumn(
        "block", F.pmod(F.xxhash64("window"), F.lit(num_blocks))
    ).groupBy("block")
    blocks = scratch.stage(
        grouped.applyInArrow(
            lambda block: _pack_block(block, size, arrow_schema), schema
        )
    )
    yield from filter(
        len,
        (
            blocks.where(F.col("block") == block_id).toArrow()
            for block_id in range(num_blocks)
        ),
    )


def _pack_block(block: pa.Table, size: int, schema: pa.Schema) -> pa.Table:
    """Pack a block into one row: its terms plus the boundary term, `size` term IDs per window, and each window's item IDs."""
    words = split_words(block["window"].combine_chunks())
    terms, term_ids = words.terms()
    windows = np.full((len(block), size), -1, np.int32)
    windows[np.arange(size) < np.diff(words.offsets)[:, None]] = term_ids
    terms = pa.concat_arrays([terms, pa.array([_BOUNDARY_TERM], terms.type)])
    columns = terms, windows.ravel(), block["item_ids"].combine_chunks()
    list_columns = [
        arrays.unflatten_lists(values, np.array([0, len(values)])) for values in columns
    ]
    return pa.Table.from_arrays([block["block"][:1], *list_columns], schema=schema)


class _WindowBlock:
    """The windows of a packed block, stored as rows of term IDs. Short windows are padded with -1."""

    def __init__(self, block: pa.Table, size: int, slop: int, result_schema: pa.Schema):
        self.terms = block["terms"][0].values
        self.item_ids = block["item_ids"][0].values
        self.windows = block["windows"][0].values.to_numpy().reshape(-1, size)
        self.slop, self.result = slop, result_schema

    def find(self, postings: pa.Table) -> pa.Table:
        """Find matches in one segment, checking each window only at the positions of its rarest term."""
        segment = _Segment(postings, self.terms)
        frequencies = np.where(
            self.windows < 0, np.iinfo(np.int32).max, segment.frequencies[self.windows]
        )
        eligible = np.flatnonzero(frequencies.all(axis=1))
        chunks = arrays.chunk_by_size(
            frequencies[eligible].min(axis=1), _MAX_CANDIDATES
        )
        batches = (
            self._candidates(
                segment, eligible[chunk], frequencies[eligible[chunk]].argsort(axis=1)
            )
            for chunk in chunks
        )
        return pa.Table.from_batches(
            [self._matches(segment, *candidates) for candidates in batches], self.result
        )

    def _candidates(
        self, segment: "_Segment", window_ids: np.ndarray, rarity_order: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Intersect posting lists, rarest term first, subtracting each term's offset within its window.

        Returns parallel arrays of window IDs and candidate start positions.
        """
        term_ids = np.take_along_axis(self.windows[window_ids], rarity_order, axis=1)
        rows, positions = segment.occurrences(term_ids[:, 0])
        starts = positions - rarity_order[rows, 0]
        for rank in range(1, term_ids.shape[1]):
            term_id = term_ids[rows, rank]
            expected = starts + rarity_order[rows, rank]
            is_candidate = (term_id < 0) | (
                segment.first_from(term_id, expected - self.slop)
                <= expected + self.slop
            )
            rows = rows[is_candidate]
            starts = starts[is_candidate]
        candidate_starts = (starts[:, None] - np.arange(self.slop + 1)).clip(0)
        return np.divmod(
            np.unique(window_ids[rows, None] << 32 | candidate_starts), 2**32
        )

    def _matches(
        self, segment: "_Segment", window_ids: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        """Return the candidates whose terms occur in order, within the slop limit and in a single document."""
        term_ids, ends = self.windows[window_ids], starts
        for term_id in term_ids.T:
            ends = np.where(term_id < 0, ends, segment.first_from(term_id, ends) + 1)
        gaps = ends - starts - (term_ids >= 0).sum(axis=1)
        docs = np.searchsorted(segment.bounds, starts, "right") - 1
        is_valid_start = segment.first_from(term_ids[:, 0], starts) == starts
        is_match = (
            is_valid_start & (gaps <= self.slop) & (ends <= segment.bounds[docs + 1])
        )
        docs = docs[is_match]
        columns = [np.full(len(docs), segment.number), docs, segment.doc_ids.take(docs)]
        columns += [
            starts[is_match] - segment.bounds[docs],
            ends[is_match] - segment.bounds[docs],
            gaps[is_match],
        ]
        return pa.RecordBatch.from_arrays(
            [*columns, self.item_ids.take(window_ids[is_match])], schema=self.result
        )


class _Segment:
    """One segment's posting lists for the given terms. The last term must be the boundary term."""

    _NOWHERE = 2**31

    def __init__(self, postings: pa.Table, terms: pa.Array):
        rows = (
            postings.take(pc.index_in(terms, postings["term"].cast(terms.type)))
            .combine_chunks()
            .to_batches()[0]
        )
        positions, self._offsets = arrays.flatten_lists(rows["positions"])
        self._positions = np.asarray(positions)
        self._keys = arrays.owners(self._offsets) << 32 | self._positions
        self.frequencies = np.diff(self._offsets).astype(np.int32)
        self.bounds = self._positions[self._offsets[-2] :]
        self.number = rows["segment"][-1].as_py()
        self.doc_ids = rows["doc_ids"][-1].values

    def occurrences(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all occurrences of the terms as parallel arrays of indices into `term_ids` and positions."""
        counts = self.frequencies[term_ids]
        return (
            np.repeat(np.arange(len(term_ids)), counts),
            self._positions[arrays.concat_ranges(self._offsets[term_ids], counts)],
        )

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or `_NOWHERE` if there is none."""
        base_keys = term_ids.astype(np.int64) << 32
        next_keys = self._keys.take(
            np.searchsorted(self._keys, base_keys + positions.clip(0)), mode="clip"
        )
        return np.minimum(next_keys - base_keys, self._NOWHERE)
