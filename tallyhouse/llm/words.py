"""Vectorised word tokenization for batches of texts.

A word is a run of digits, ASCII letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    unflatten_bytes,
    hash_slices,
    lengths_to_offsets,
    flatten_texts,
)

# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words in the range `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def terms(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = unflatten_bytes(
            self.data[self.data != 0], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words, with byte positions matching `flatten_texts`. Null texts produce no words."""
    raw_bytes, text_offsets = flatten_texts(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_word = np.pad(data != 0, 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))
