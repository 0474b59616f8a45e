"""A small convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the sum of those of a few hash buckets, one for the word and one for each of its
stems, so no vocabulary is kept and an unseen form of a known word still means something. Filters of
several widths slide over the embeddings, each keeps its strongest response anywhere in the text, and a
logistic unit turns those responses into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
    flatten_texts,
)
from tallyhouse.llm.batches import slices
from tallyhouse.llm.words import split_words

# Responses are computed for this many words at a time, however long the text.
_BLOCK_WORDS = 2**13

# Latin-1, general and CJK punctuation, and emoji, which would otherwise stick to the word beside them.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{1F300}-\x{1FAFF}]"
)


@dataclass(frozen=True)
class Hyperparameters:
    """The shape of the network and the course of its training.

    `label_noise` is the share of labels that the loss expects to be wrong, so that it does not chase them.
    """

    bucket_bits: int = 22
    stem_bytes: tuple[int, ...] = (4, 5, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 250
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 1.0
    dropout: float = 0.15
    label_noise: float = 0.05
    seed: int = 0


@dataclass
class TextCNN:
    """Row `i + 1` of `embeddings` belongs to `buckets[i]`. Row 0, all zeros, serves every other bucket."""

    settings: Hyperparameters
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """For each whole text, the probability of label 1."""
        buckets, offsets = _hash_words(texts, self.settings)
        rows, starts = self._spaced(self._row_of_bucket.take(buckets), np.diff(offsets))
        strongest = np.full((len(self.weights), len(texts)), -np.inf, np.float32)
        for begin in range(0, starts[-1], _BLOCK_WORDS):
            end = min(begin + _BLOCK_WORDS, starts[-1])
            touched = slice(
                np.searchsorted(starts, begin, "right") - 1,
                np.searchsorted(starts, end),
            )
            peaks = np.maximum.reduceat(
                self._responses(rows, begin, end),
                np.maximum(starts[touched] - begin, 0),
                1,
            )
            np.maximum(strongest[:, touched], peaks, out=strongest[:, touched])
        return pa.array(self._output(strongest.T)[1])

    def embedding_rows(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text, the rows of `embeddings` that its words add up, in a column per word."""
        return [
            self._row_of_bucket.take(buckets)
            for buckets in _iter_buckets_by_text(texts, self.settings)
        ]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """The gradients of the mean log loss: by parameter name, and as rows of `embeddings` with their shares.

        Each text is given as its `embedding_rows`. Only the window where a filter peaks has a gradient.
        """
        rows, starts = self._spaced(
            np.concatenate(texts, axis=1), np.array([text.shape[1] for text in texts])
        )
        peaks = np.array(
            [self._peaks(rows, begin, end) for begin, end in zip(starts, starts[1:])]
        )
        window_rows = rows[:, peaks[:, :, None] + np.arange(len(self.filters))]
        windows = self.embeddings[window_rows].sum(axis=0)
        pooled, predicted = self._output(
            np.einsum("tfod,ofd->tf", windows, self.filters)
        )

        noise = self.settings.label_noise
        if_marked = np.where(labels == 1, 1 - noise, noise)
        truly_marked = (
            predicted
            * if_marked
            / (predicted * if_marked + (1 - predicted) * (1 - if_marked))
        )
        errors = (predicted - truly_marked) / len(labels)
        by_filter = errors[:, None] * self.weights * (pooled > 0)
        dense = {
            "filters": np.einsum("tf,tfod->ofd", by_filter, windows)
            * _build_filter_mask(self.settings),
            "filter_biases": by_filter.sum(axis=0),
            "weights": errors @ pooled,
            "bias": errors.sum(keepdims=True),
        }
        return dense, window_rows, np.einsum("tf,ofd->tfod", by_filter, self.filters)

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        """Built where it is used, since it is far larger than the rest of the network."""
        rows = np.zeros(2**self.settings.bucket_bits, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def _spaced(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Put blank words around the texts, so that no filter sees two of them. Also returns where each begins."""
        gap = len(self.filters)
        starts = lengths_to_offsets(lengths + gap)
        spaced = np.zeros((len(rows), starts[-1] + gap), np.int32)
        spaced[:, concat_ranges(starts[:-1] + gap, lengths)] = rows
        return spaced, starts

    def _responses(self, rows: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Each filter's response to each window that starts from word `begin` up to word `end`."""
        words = sum(
            self.embeddings.take(feature[begin : end + len(self.filters)], axis=0)
            for feature in rows
        )
        return sum(
            taps @ words[offset : offset + end - begin].T
            for offset, taps in enumerate(self.filters)
        )

    def _peaks(self, rows: np.ndarray, begin: int, end: int) -> np.ndarray:
        """The word of one text at which each filter responds most."""
        best = np.full(len(self.weights), -np.inf)
        places = np.zeros(len(self.weights), np.int64)
        for first in range(begin, end, _BLOCK_WORDS):
            responses = self._responses(rows, first, min(first + _BLOCK_WORDS, end))
            strongest = responses.max(axis=1)
            places = np.where(
                strongest > best, first + responses.argmax(axis=1), places
            )
            best = np.maximum(best, strongest)
        return places

    def _output(self, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(strongest + self.filter_biases, 0).astype(np.float64)
        return pooled, 0.5 + 0.5 * np.tanh(0.5 * (pooled @ self.weights + self.bias))


def train(
    texts: pa.Array, labels: np.ndarray, settings: Hyperparameters = Hyperparameters()
) -> TextCNN:
    """Fit a network to texts labelled 0 or 1. Equal input gives an equal network.

    Unless both labels occur, it gives every text the smoothed share of label 1, which is 0.5 without any texts.
    """
    random = np.random.default_rng(settings.seed)
    network = _init_network(texts, labels, settings, random)
    by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, by_label)):
        network.weights[:] = 0
        network.bias[:] = np.log((len(by_label[1]) + 1) / (len(by_label[0]) + 1))
        return network

    examples = network.embedding_rows(texts)
    optimizer = _AdamOptimizer()
    for step in range(settings.steps):
        chosen = np.concatenate(
            [random.choice(group, settings.batch_texts // 2) for group in by_label]
        )
        batch = [examples[index] for index in chosen]
        thinned = [
            rows * (random.random(rows.shape, np.float32) >= settings.dropout)
            for rows in batch
        ]
        dense, rows, shares = network.gradients(thinned, labels[chosen])

        pace = 1 - step / settings.steps
        for name, direction in optimizer.directions(dense).items():
            getattr(network, name)[...] -= pace * settings.learning_rate * direction
        np.subtract.at(
            network.embeddings,
            rows,
            (pace * settings.embedding_rate * shares).astype(np.float32),
        )
        network.embeddings[0] = 0
    return replace(network)


class _AdamOptimizer:
    """Gradients scaled by their running moments (Kingma and Ba, 2015), with that paper's constants."""

    def __init__(self):
        self.steps, self.means, self.squares = 0, {}, {}

    def directions(self, gradients: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.999 * self.squares.get(name, 0) + 0.001 * gradient**2
        correction = np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        return {
            name: correction * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            for name in gradients
        }


def _hash_words(
    texts: pa.Array, settings: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, with a row for whole words and one per length of stem, and each text's offset."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    terms, numbers = words.terms()
    data, offsets = flatten_texts(terms)
    starts, ends = offsets[:-1], offsets[1:]
    cuts = [ends, *(np.minimum(ends, starts + size) for size in settings.stem_bytes)]
    hashes = np.stack(
        [hash_slices(data, starts, cut) + kind for kind, cut in enumerate(cuts)]
    )
    return (hashes & (2**settings.bucket_bits - 1)).astype(np.int32).take(
        numbers, axis=1
    ), words.offsets


def _iter_buckets_by_text(
    texts: pa.Array, settings: Hyperparameters
) -> Iterator[np.ndarray]:
    for run in slices(texts):
        buckets, offsets = _hash_words(texts[run], settings)
        yield from np.split(buckets, offsets[1:-1], axis=1)


def _build_filter_mask(settings: Hyperparameters) -> np.ndarray:
    """Whether each filter is wide enough to see the word at each offset."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(widths.max())[:, None] < widths)[:, :, None]


def _init_network(
    texts: pa.Array,
    labels: np.ndarray,
    settings: Hyperparameters,
    random: np.random.Generator,
) -> TextCNN:
    """A random network, except that the first dimension says how strongly a bucket points to label 1.

    Max pooling learns only from the windows that it already favours, so from an all-random start it
    would memorise accidental words before it found the telling ones (compare Li and others, 2017).
    """
    texts_with = np.zeros((2, 2**settings.bucket_bits), np.int32)
    for buckets, label in zip(_iter_buckets_by_text(texts, settings), labels):
        texts_with[label, np.unique(buckets)] += 1
    buckets = np.flatnonzero(texts_with.sum(axis=0) >= 2)

    embeddings = random.normal(0, 0.02, (len(buckets) + 1, settings.dimensions)).astype(
        np.float32
    )
    embeddings[1:, 0] = _score_label_association(*texts_with[:, buckets])
    embeddings[0] = 0
    reach = _build_filter_mask(settings)
    filters = random.normal(0, 0.2, (*reach.shape[:2], settings.dimensions))
    filters[:, :, 0] = np.abs(filters[:, :, 0]) + 0.5 / reach.sum(axis=0).T
    filters = (filters * reach).astype(np.float32)
    count = reach.shape[1]
    return TextCNN(
        settings,
        buckets,
        embeddings,
        filters,
        np.zeros(count),
        np.full(count, 0.2),
        np.array([-3.0]),
    )


def _score_label_association(
    others: np.ndarray, marked: np.ndarray, deviations: float = 3.0
) -> np.ndarray:
    """How far the share of marked texts among those with a bucket is surely above the usual share, from 0 to 1.

    "Surely" is the lower end of Wilson's score interval, which is small for a bucket seen in few texts.
    """
    seen, spread = others + marked, deviations**2
    lower = (
        marked
        + spread / 2
        - deviations * np.sqrt(marked * (others / seen) + spread / 4)
    ) / (seen + spread)
    usual = marked.sum() / (seen.sum() + 1)
    return np.maximum(lower - usual, 0) / (1 - usual)
