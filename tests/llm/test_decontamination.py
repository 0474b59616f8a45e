import hashlib
import random
from collections import defaultdict

import pytest

from tallyhouse.llm import decontamination, inverted_index, queries
from tallyhouse.llm.inverted_index import build_index, search
from tallyhouse.sources.scratch import Scratch, stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    random_text,
    read_stored_rows,
    make_table,
    with_conflicting_columns,
    words,
)


def build_ngram_index(items, size) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        terms = words(text)
        for start in range(max(len(terms) - size + 1, bool(terms))):
            ngram_index[terms[start : start + size]].add(item_id)
    return ngram_index


def reference_decontaminate(docs, items, size=10):
    ngram_index = build_ngram_index(items, size)
    for doc_id, text in docs:
        terms = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {*map(len, ngram_index)}:
            for start in range(len(terms) - length + 1):
                if item_ids := ngram_index.get(terms[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(terms), len(matched_positions), sorted(matched_item_ids)


def find_match_end(terms, ngram, start) -> int | None:
    remaining = iter(enumerate(terms[start:], start + 1))
    ends = [
        next((end for end, term in remaining if term == query_term), None)
        for query_term in ngram
    ]
    return ends[-1] if ends[0] == start + 1 else None


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, slop):
    rng = random.Random(slop)
    docs, items = (
        [
            (n, " ".join(rng.choices("aaaabbcde", k=rng.randrange(word_limit))))
            for n in range(count)
        ]
        for count, word_limit in ((120, 25), (30, 8))
    )
    expected = {
        (doc_id, start, end, end - start - len(ngram), item_id)
        for doc_id, text in docs
        for ngram, item_ids in build_ngram_index(items, 4).items()
        for start in range(len(words(text)))
        if (end := find_match_end(words(text), ngram, start))
        and end - start - len(ngram) <= slop
        for item_id in item_ids
    }
    index_df = stage(build_index(make_documents(spark, docs), segment_bytes=200))
    assert index_df.select("segment").distinct().count() > 10
    matches = search(
        index_df, make_table(spark, "benchmark", items), 4, slop, block_bytes=80
    ).collect()
    assert {
        (row.doc_id, row.start, row.end, row.gaps, item_id)
        for row in matches
        for item_id in row.item_ids
    } == expected


def test_ngram_shared_by_many_items_matches_once_across_blocks(spark):
    shared_ngram = random_text("shared", 4)
    item_ids = [None, *range(8)]
    benchmark_df = make_table(
        spark,
        "benchmark",
        [(n, f"{shared_ngram} {random_text(n, 2)} {shared_ngram}") for n in item_ids],
    )
    index_df = stage(
        build_index(make_documents(spark, [(1, f"before {shared_ngram} after")]))
    )
    matches = search(index_df, benchmark_df, 4, block_bytes=200).collect()
    assert [(row.start, row.end, row.item_ids) for row in matches] == [(1, 5, item_ids)]


def test_blocks_respect_size_limit_and_deduplicate_ngrams(spark):
    items = [(n, random_text(n % 100, 23)) for n in range(200)]
    with Scratch(spark) as scratch:
        blocks = list(
            inverted_index._partition_windows(
                make_table(spark, "benchmark", items), 4, 6000, scratch
            )
        )
    sizes = [len(block["item_ids"][0]) for block in blocks]
    assert sum(sizes) == len(build_ngram_index(items, 4)) == 2000
    assert len(sizes) > 2 and max(sizes) < 6000 / 8


def test_inserted_word_gives_near_match_instead_of_exact_match(spark):
    benchmark_df = make_table(
        spark, "benchmark", [(7, "What is the capital of Nowhere?")]
    )
    docs = [
        (1, "So: WHAT is the capital of nowhere"),
        (2, "what is the old capital of nowhere"),
        (3, "what is the"),
    ]
    assert sorted_rows(
        decontamination.measure_contamination(
            make_documents(spark, docs), benchmark_df
        ).collect()
    ) == [
        (1, 7, 6, [7], []),
        (2, 7, 0, [], [7]),
        (3, 3, 0, [], []),
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, random_text("twice", 12)),
        (3, random_text("twice", 12)),
        (4, "ONE"),
        (5, random_text("long", 40)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    benchmark_df = with_conflicting_columns(make_table(spark, "benchmark", items))
    report_df = decontamination.measure_contamination(docs_df, benchmark_df).drop(
        "near_item_ids"
    )
    assert sorted_rows(report_df.collect()) == sorted_rows(
        reference_decontaminate(EDGE_CASE_TEXTS, items)
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and {
        row.doc_id for row in clean_df.collect()
    } == {1, 2, 3, 5, None}


def test_keeps_clean_row_sharing_id_with_contaminated_row(spark):
    docs_df = make_documents(
        spark, [(None, "leak"), (None, "clean"), (1, "leak"), (1, "clean")]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_table(spark, "benchmark", [(1, "leak")])
    )
    assert [row.text for row in clean_df.collect()] == ["clean"] * 2


def test_handles_empty_tables(spark):
    report_df = decontamination.measure_contamination(
        make_documents(spark, [(1, "a b"), (2, None)]),
        make_table(spark, "benchmark", []),
    )
    assert sorted_rows(report_df.collect()) == [(1, 2, 0, [], []), (2, 0, 0, [], [])]
    assert (
        decontamination.measure_contamination(
            make_documents(spark, []), make_table(spark, "benchmark", [(None, "a")])
        ).collect()
        == []
    )


def test_items_without_words_match_nothing(spark):
    benchmark_df = make_table(spark, "benchmark", [(1, None), (2, ""), (3, "?!")])
    report_df = decontamination.measure_contamination(
        make_documents(spark, [(1, "a b")]), benchmark_df
    )
    assert sorted_rows(report_df.collect()) == [(1, 2, 0, [], [])]


def test_benchmark_overlap_query_matches_brute_force(spark, data_dir):
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *doc_stats,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(ids),
        )
        for *doc_stats, ids in reference_decontaminate(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items").collect()
    ) == sorted_rows(expected)
