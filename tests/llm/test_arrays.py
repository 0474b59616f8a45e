import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import rebatch_by_group
from tallyhouse.llm.words import split_words
from tests.llm.corpora import words

TEXTS = st.lists(st.none() | st.text("aB0é你🙂 _\n\x00", max_size=30), max_size=6)


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    terms, term_ids = tokenized.terms()
    decoded = [term.decode() for term in terms.take(term_ids).to_pylist()]
    assert [
        tuple(decoded[a:b]) for a, b in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == [words(text) for text in texts]


@given(st.lists(st.text("a\x00", max_size=26).map(str.encode), max_size=20))
def test_slice_hashes_match_iff_slices_are_equal(slices):
    data, offsets = arrays.flatten_texts(pa.array(slices, pa.binary()))
    hashes = arrays.hash_slices(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(slices)) == len(set(zip(hashes, slices)))


def test_chunk_by_size_respects_limit_and_covers_all_rows():
    chunks = arrays.chunk_by_size(np.array([0, 3, 2, 9, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_rebatch_by_group_does_not_split_groups():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([None], [None, 1], [1], [1, 2, 3])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_group(batches, ["k"])] == [
        [None, None],
        [1, 1, 1, 2],
        [3],
    ]
