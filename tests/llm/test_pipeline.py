"""Tests for the corpus pipeline. The corpus, toxic terms and benchmark are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS, TEXTS

PASSAGE = random_text("passage", 60)
QUESTION = random_text("question", 15)
INJECTED_DOCS = [
    (500, random_text("original", 900)),
    (501, random_text("original", 900) + " more"),
    (502, f"{random_text(502, 200)} {PASSAGE}"),
    (503, f"{random_text(503, 200)} {PASSAGE}"),
    (504, f"{random_text(504, 200)} {QUESTION}"),
    (505, f"{random_text(505, 200)} grumblefrog"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents(spark, TEXTS + INJECTED_DOCS + EDGE_CASE_TEXTS).write.parquet(
        f"{path}/documents.parquet"
    )
    make_table(spark, "labels", LABELS).write.parquet(f"{path}/labels.parquet")
    make_table(spark, "benchmark", [(1, QUESTION)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_filters_and_preserves_clean_documents(spark, folder):
    dropped_ids = {2, 7, 501, 504, 505} | {
        doc_id for doc_id, _, toxic in LABELS if toxic
    }
    texts = dict(TEXTS + INJECTED_DOCS + EDGE_CASE_TEXTS) | {
        503: random_text(503, 200) + " "
    }
    expected = {
        n: hashlib.sha256((text or "").encode()).hexdigest()
        for n, text in texts.items()
        if n not in dropped_ids
    }
    assert (
        dict(
            corpus_pipeline.run(spark, folder)
            .select("doc_id", "decoded_sha256")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table_and_all_null_row(spark, folder, name, stage):
    for rows in [], [(None,) * 5]:
        docs_df = with_conflicting_columns(make_table(spark, "documents", rows))
        result_df = stage(spark, docs_df, folder)
        assert len(result_df.collect()) == len(rows)
        assert name == "bpe_encoding" or (result_df.dtypes, result_df.collect()) == (
            docs_df.dtypes,
            docs_df.collect(),
        )
