"""Byte-level BPE encoding and decoding, using the token ranks from a `.tiktoken` file.

`pretokenize` splits a batch of texts into pieces. The pieces are deduplicated, only those missing from
the task's cache are merged, and the resulting token ids are mapped back to the batch by index.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import map_column, with_struct_fields
from tallyhouse.llm.pretokenize import find_piece_offsets

# The vocabulary is sent to every task, so its size is capped.
MAX_TOKENS = 2**20

# A task resets its cache of merged pieces once it exceeds this size.
_MAX_CACHED_PIECES = 300_000

# Pieces up to this many bytes use the vectorized merge and are cached. Longer ones use the heap-based merge.
_SHORT_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens ordered by rank, which is also the token id. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if (
            len(ranks) != len(tokens)
            or len(tokens) > MAX_TOKENS
            or any(bytes([b]) not in ranks for b in range(256))
        ):
            raise ValueError(
                f"A vocabulary needs at most {MAX_TOKENS} distinct tokens, all 256 bytes among them"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens])
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or `_NO_MERGE` if there is none."""
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) * MAX_TOKENS + right).ravel()
        )
        return self._merged[pair_indices].reshape(left.shape)

    def spell(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = arrays.flatten_lists(token_ids)
        data, token_offsets = arrays.flatten_texts(self.tokens.take(ids))
        return arrays.unflatten_bytes(data, token_offsets[offsets])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: Column | str = "text",
    audit: bool = False,
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `token_offsets` (the starting byte offset of each token).

    Existing columns with these names are replaced. There are no special tokens. Null and empty texts
    produce no tokens, and invalid UTF-8 bytes are encoded as U+FFFD. No shuffle is required.

    `audit` adds a `decoded` column, equivalent to calling `decode` on the ids but without a second Python worker.
    """
    fields = {"token_ids": "array<int>", "token_offsets": "array<int>"} | (
        {"decoded": "binary"} if audit else {}
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs,
        map_column(F.make_valid_utf8(text), _Encoder(vocabulary, audit).encode, schema),
        *fields,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Nulls produce no bytes, and an out-of-vocabulary id fails the job.

    The result is binary because a slice of a text's tokens may end in the middle of a character.
    """
    return map_column(token_ids, vocabulary.spell, "binary")


class _Encoder:
    """Per-task BPE encoder. Ids are cached as packed 32-bit integers, which Arrow can copy in bulk."""

    def __init__(self, vocabulary: Vocabulary, audit: bool):
        self.vocabulary = vocabulary
        self.audit = audit
        self.cache: dict[bytes, bytes] = {}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {
            token: rank for rank, token in enumerate(np.asarray(self.vocabulary.tokens))
        }

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = arrays.flatten_texts(texts)
        pieces = arrays.unflatten_bytes(
            data, find_piece_offsets(data, text_offsets)
        ).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(np.asarray(pieces.dictionary).tolist()), pa.large_binary()
        )
        ids = arrays.flatten_texts(packed_ids.take(pieces.indices))[0].view(np.int32)

        byte_offsets = arrays.lengths_to_offsets(self.vocabulary.lengths.take(ids))
        offsets = np.searchsorted(byte_offsets, text_offsets)
        relative_offsets = (
            byte_offsets[:-1] - np.repeat(text_offsets[:-1], np.diff(offsets))
        ).astype(np.int32)
        fields = {
            "token_ids": arrays.unflatten_lists(ids, offsets),
            "token_offsets": arrays.unflatten_lists(relative_offsets, offsets),
        }
        if self.audit:
            fields["decoded"] = self.vocabulary.spell(fields["token_ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return packed ids per piece. An exact vocabulary match is used even if merging would not produce it."""
        if not 0 < len(self.cache) <= len(self.ranks) + _MAX_CACHED_PIECES:
            self.cache = dict(
                zip(
                    self.ranks,
                    _rows_to_bytes(np.arange(len(self.ranks), dtype=np.int32)[:, None]),
                )
            )
        cache = self.cache
        cache.update(
            self._merge_short(
                [p for p in pieces if p not in cache and len(p) <= _SHORT_BYTES]
            )
        )
        return [cache.get(piece) or self._merge_long(piece) for piece in pieces]

    def _merge_short(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Apply vectorized BPE merges, yielding each piece with its packed ids.

        Pieces with the same token count form a matrix. Each row merges its lowest-ranked pair
        and moves to the next narrower matrix, until it has no merges left.
        """
        by_length = defaultdict(list)
        for piece in pieces:
            by_length[len(piece)].append(piece)
        pending, pending_ids = [], np.empty(0, np.int32)
        for width in range(max(by_length, default=0), 0, -1):
            pending += by_length[width]
            new_ids = self.vocabulary.byte_ids[
                np.frombuffer(b"".join(by_length[width]), np.uint8)
            ]
            matrix = np.concatenate([pending_ids, new_ids]).reshape(-1, width)
            merge_ranks = np.full(matrix.shape, _NO_MERGE, np.int32)
            merge_ranks[:, :-1] = self.vocabulary.merged(matrix[:, :-1], matrix[:, 1:])
            best_pos = merge_ranks.argmin(axis=1, keepdims=True)
            best_rank = merge_ranks.min(axis=1, keepdims=True)

            done = best_rank[:, 0] == _NO_MERGE
            yield from zip(
                compress(pending, done.tolist()), _rows_to_bytes(matrix[done])
            )
            np.put_along_axis(matrix, best_pos, best_rank, axis=1)
            pending_ids = matrix[~done[:, None] & (np.arange(width) != best_pos + 1)]
            pending = list(compress(pending, (~done).tolist()))

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply BPE merges in O(n log n) with a heap and a linked list: lowest rank first, leftmost on ties."""
        size, ranks = len(piece), self.ranks
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (ranks.get(piece[pos : pos + 2]), pos, pos + 1, pos + 2)
            for pos in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                for pair in (prev_starts[start], start, end), (
                    start,
                    end,
                    token_ends[end],
                ):
                    if (
                        pair[0] >= 0
                        and pair[2] <= size
                        and (rank := ranks.get(piece[pair[0] : pair[2]])) is not None
                    ):
                        heapq.heappush(heap, (rank, *pair))
        return np.array(
            [
                ranks[piece[start:end]]
                for start, end in enumerate(token_ends[:size])
                if end
            ],
            np.int32,
        ).tobytes()


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel().tolist()
