import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.substrings import (
    DedupConfig,
    deduplicate_text,
    remove_duplicate_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    word_matches,
    words,
)


def reference_deduplicate(docs, passage_words=50):
    """Deduplicate by brute force, checking each line and passage against all earlier ones."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        matches = word_matches(text)
        terms = words(text)
        candidates = [
            (words(line[0]), *line.span())
            for line in re.finditer(".*\n?", text or "")
            if words(line[0])
        ]
        for i in range(len(matches) - passage_words + 1):
            candidates.append(
                (
                    hash(terms[i : i + passage_words]),
                    matches[i].start(),
                    matches[i + passage_words - 1].end(),
                )
            )
        duplicate_mask = bytearray(len(text or ""))
        for key, start, end in candidates:
            if key in seen:
                duplicate_mask[start:end] = b"x" * (end - start)
            seen.add(key)
        deduplicated = text and "".join(
            char for char, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        removed_spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = (
            doc_id,
            deduplicated,
            [(a, b, len(words(text[a:b]))) for a, b in removed_spans],
        )
    return [results[doc_id] for doc_id, _ in docs]


def collect_results(df, spans_col="removed"):
    return sorted_rows(
        (row.doc_id, row.text, [tuple(span) for span in row[spans_col]])
        for row in df.collect()
    )


def test_removes_duplicate_lines(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "All rights reserved.\nfirst"),
            (2, "é own\nALL rights,  reserved\n\né own\nend"),
        ],
    )
    assert collect_results(remove_duplicate_spans(docs_df)) == [
        (1, "All rights reserved.\nfirst", []),
        (2, "é own\n\nend", [(6, 28, 3), (29, 35, 2)]),
    ]
    keep_latest_df = remove_duplicate_spans(
        docs_df, DedupConfig(min_words=3, passage_words=None), rank=-F.col("doc_id")
    )
    assert [text for _, text, _ in collect_results(keep_latest_df)] == [
        "first",
        "é own\nALL rights,  reserved\n\né own\nend",
    ]


def test_removes_duplicate_paragraphs(spark):
    docs_df = make_documents(spark, [(1, "a b\nc\n\nd"), (2, "x\n\na\nb c\n\n\nc\ne")])
    assert collect_results(
        remove_duplicate_spans(docs_df, DedupConfig(paragraphs=True))
    )[1] == (2, "x\n\nc\ne", [(3, 11, 3)])


def test_removes_inline_duplicate_passages_unless_below_min_length(spark):
    passages = {"long": random_text("long", 50), "short": random_text("short", 49)}
    docs = [
        (n, f"before{n} {passages[kind]} after{n}")
        for n, kind in enumerate(["long", "short"] * 20)
    ]
    texts = {
        doc_id: text
        for doc_id, text, _ in collect_results(
            remove_duplicate_spans(make_documents(spark, docs))
        )
    }
    assert texts == {
        n: f"before{n}  after{n}" if n and n % 2 == 0 else text for n, text in docs
    }


@pytest.mark.parametrize("passage_words", [1, 7, 12])
def test_overlapping_duplicates_match_brute_force(spark, passage_words):
    rng = random.Random(passage_words)
    fragments = ["a ", "A, ", "é ", "b ", "b\n", "\n"]
    docs = [
        (n, "".join(rng.choices(fragments, [8, 1, 3, 8, 1, 1], k=rng.randrange(70))))
        for n in range(200)
    ]
    actual_df = remove_duplicate_spans(
        make_documents(spark, docs), DedupConfig(passage_words=passage_words)
    )
    assert collect_results(actual_df) == sorted_rows(
        reference_deduplicate(docs, passage_words)
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    assert collect_results(remove_duplicate_spans(docs_df)) == sorted_rows(
        reference_deduplicate(EDGE_CASE_TEXTS)
    )
    assert sorted_rows(deduplicate_text(docs_df).collect()) == sorted_rows(
        row for row in docs_df.collect() if row.doc_id != 7
    )
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []


def test_deduplicated_texts_query_matches_brute_force(spark, data_dir):
    expected = reference_deduplicate(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_results(
        queries.deduplicated_texts(spark, data_dir), "removed_spans"
    ) == sorted_rows(expected)
