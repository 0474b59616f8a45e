"""NumPy views of Arrow columns, plus indexing and hashing helpers shared by the operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated values of all lists and their boundary offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_int_structs(**fields: np.ndarray) -> pa.StructArray:
    """Build a struct array with one int32 field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int32()) for values in fields.values()], list(fields)
    )


def to_code_point_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to code point offsets."""
    return offsets - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each segment's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every position before the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    multi_block_ids = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[multi_block_ids] - 1) // 8
    slice_ids = np.repeat(multi_block_ids, extra_block_counts)
    byte_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[slice_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - byte_offsets, 8)]
    )
    hashes[multi_block_ids] += np.add.reduceat(
        mix64(blocks + mix64(byte_offsets)), lengths_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))
