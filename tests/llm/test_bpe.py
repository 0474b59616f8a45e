import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays, bpe, queries
from tallyhouse.llm.pretokenize import find_piece_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "same ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text("''  stmdrevlS\n\t\x1c\x85\xa0.1½é你🙂", max_size=12), max_size=5)
)
def test_pretokenization_matches_regex_reference(texts):
    data, offsets = arrays.flatten_texts(pa.array(texts, pa.string()))
    pieces = arrays.unflatten_bytes(data, find_piece_offsets(data, offsets)).to_pylist()
    assert [piece.decode() for piece in pieces] == [
        piece for text in texts for piece in regex.findall(PATTERN, text)
    ]


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(4)
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(
            rng.choice([chr(cp), chr(cp) + "a", " " + chr(cp), "'s"])
            for cp in code_points
        )
    ]
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("ab", "ethan", " \n", "=-", "09")
        for n in range(130)
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate([*texts, "<|endoftext|>"], 100)]

    encoded_df = bpe.encode(
        with_conflicting_columns(make_documents(spark, rows)), vocabulary
    )
    actual = (
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    assert sorted_rows((row["doc_id"], row["text"]) for row in actual) == sorted_rows(
        rows
    )
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode() and row["row"] == "mine"
        bounds = [*row["token_offsets"], len(row["decoded"])]
        tokens = [row["decoded"][a:b] for a, b in zip(bounds, bounds[1:])]
        assert tokens == library.decode_tokens_bytes(row["token_ids"])
    assert bpe.encode(make_documents(spark, []), vocabulary).collect() == []


def test_piece_in_vocabulary_encodes_as_single_token(spark):
    vocab_without_merges = bpe.Vocabulary(
        [*(bytes([byte]) for byte in range(256)), b"abc"]
    )
    assert bpe.encode(
        make_documents(spark, [(1, "abc abc")]), vocab_without_merges
    ).first().token_ids == [256, 32, 97, 98, 99]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary([b"a"])


def test_token_round_trip_query_matches_tiktoken(spark, data_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert sorted_rows(
        queries.token_round_trip(spark, data_dir).collect()
    ) == sorted_rows(build_expected_row(*doc) for doc in docs)
