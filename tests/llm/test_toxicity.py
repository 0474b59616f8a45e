"""Tests for toxicity classification. The toxic terms are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, text_cnn, toxicity
from tallyhouse.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    random_text,
    read_stored_rows,
    make_table,
    with_conflicting_columns,
)

TEXTS = [
    (n, f"{random_text(n, 20)} {'Grumblefrog' * (n % 4 == 0)} {random_text(-n, 20)}")
    for n in range(100, 400)
]
LABELS = [(n, 1, int(n % 4 == 0)) for n, _ in TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (1, None, 0),
        (2, None, None),
        (None, None, 1),
        (100, None, 0),
        (999, None, 1),
        *LABELS[:9],
    ]
    docs_df = make_documents(spark, TEXTS + EDGE_CASE_TEXTS)
    labels_df = make_table(spark, "labels", LABELS + edge_case_labels)
    return toxicity.fit(with_conflicting_columns(docs_df), labels_df)


def test_gradients_match_finite_differences():
    texts = pa.array([text for _, text in TEXTS[:8]])
    labels = np.array([label for *_, label in LABELS[:8]])
    hyperparams = text_cnn.Hyperparameters(steps=3, label_noise=0.0)
    network = text_cnn.train(
        pa.concat_arrays([texts, texts]), np.tile(labels, 2), hyperparams
    )
    dense_grads, embedding_ids, embedding_grads = network.gradients(
        network.embedding_rows(texts), labels
    )
    dense_grads["embeddings"] = np.zeros(network.embeddings.shape)
    np.add.at(
        dense_grads["embeddings"],
        embedding_ids,
        np.broadcast_to(
            embedding_grads, (*embedding_ids.shape, hyperparams.dimensions)
        ),
    )
    dense_grads["embeddings"][0] = 0

    def compute_loss(weights: np.ndarray, index: int, delta: float) -> float:
        weights.flat[index] += delta
        scores = np.asarray(network.probabilities(texts))
        weights.flat[index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in dense_grads.items():
        weights, index = getattr(network, name), np.abs(gradient).argmax()
        assert (
            compute_loss(weights, index, 1e-3) - compute_loss(weights, index, -1e-3)
        ) / 2e-3 == pytest.approx(gradient.flat[index], rel=0.05)


def test_wide_filters_learn_word_order():
    phrases = ["toad you", "you toad"]
    texts = pa.array(
        [
            f"{random_text(n, 4)} {phrases[n % 2]} {random_text(-n, 4)}"
            for n in range(1200)
        ]
    )
    network = text_cnn.train(
        texts[:1000], np.arange(1000) % 2, text_cnn.Hyperparameters(steps=600)
    )
    assert (
        (np.asarray(network.probabilities(texts[1000:])) > 0.5) == np.arange(200) % 2
    ).mean() > 0.95


def test_handles_edge_case_rows_and_toxic_term_at_end_of_long_text(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, (50, random_text("long", 120_000) + " «GRUMBLEFROGS»")],
        )
    )
    predictions = model.judge(docs_df).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.doc_id for row in predictions if row.rejected] == [50]
    assert sorted_rows(model.drop_toxic(docs_df).collect()) == sorted_rows(
        row for row in docs_df.collect() if row.doc_id != 50
    )
    assert model.judge(make_documents(spark, [])).collect() == []


def test_filtering_scores_each_text_once(spark, model, capsys):
    model.drop_toxic(make_documents(spark, TEXTS)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = pa.array(
        ["grumblefrog", None, random_text(1, 9000), "ka", "grumblefrog lo"]
    )
    single_row_scores = [
        model.network.probabilities(texts[i : i + 1])[0].as_py()
        for i in range(len(texts))
    ]
    assert model.network.probabilities(texts).to_pylist() == pytest.approx(
        single_row_scores, abs=1e-5
    )


def test_model_fitted_without_labels_rejects_nothing(spark):
    docs_df = make_documents(spark, TEXTS[:2])
    predictions_df = toxicity.fit(docs_df, make_table(spark, "labels", [])).judge(
        docs_df
    )
    assert predictions_df.select(
        "score", "threshold", "rejected"
    ).distinct().collect() == [(0.5, 0.7, False)]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_labels = []
    original_train = text_cnn.train

    def train_spy(texts, labels, hyperparams):
        sampled_labels.append(labels)
        return original_train(texts[:0], labels[:0], hyperparams)

    monkeypatch.setattr(text_cnn, "train", train_spy)
    docs_df = make_documents(spark, [(n, "x" * 100) for n, _ in TEXTS] * 2)
    labels_df = make_table(spark, "labels", LABELS)
    toxicity.fit(docs_df, labels_df, rows_per_label=10)
    toxicity.fit(docs_df, labels_df, bytes_per_label=450)
    assert [np.bincount(sample).tolist() for sample in sampled_labels] == [
        [10, 10],
        [4, 4],
    ]


def test_calibrates_threshold_per_language(spark):
    scored_rows = [
        ("shy", 1, 0.455),
        ("shy", 0, 0.1),
        ("rash", 1, 0.99),
        ("rash", 0, 0.855),
        (None, 1, 1.0),
    ] * 30
    scores_df = create_local_df(
        spark, [*scored_rows, ("rare", 1, 0.2)], "lang string, toxic int, score double"
    )
    assert dict(toxicity.calibrate_thresholds(scores_df).collect()) == {
        "shy": 0.45,
        "rash": 0.86,
        "rare": 0.7,
        None: 0.7,
    }


def test_toxicity_scores_query_held_out_accuracy(spark, data_dir):
    rows = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for predicted, label in held_out_pairs if label]) > 0.8
    assert (
        np.mean([predicted for predicted, label in held_out_pairs if not label]) < 0.05
    )
