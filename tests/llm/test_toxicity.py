"""Test the toxicity network's gradients, windowing, held-out accuracy and edge cases. Toxic words are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.blocks import TextBlock
from citeloom.llm.queries import toxicity_scores
from citeloom.llm.toxicity import (
    ToxicityModel,
    ToxicityParams,
    score_toxicity,
    train_toxicity,
    training,
)
from citeloom.llm.toxicity.inputs import Spelled
from citeloom.llm.toxicity.network import gradients, init_weights, window_logits
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, records
from tests.support import get_data_folder, make_df, read_rows

LABELS_SCHEMA = "doc_id LONG, toxic INT"
SMALL_MODEL_PARAMS = ToxicityParams(steps=120, evidence_bits=18, embedding_bits=12)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, 60).split()
        if doc_id % 4 == 0:
            words[rng.randrange(60)] = "zbadj" + rng.choice(["a", "ec", "yf", "eed"])
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return corpus(spark, [*texts, None]), make_df(
        spark, LABELS_SCHEMA, [*labels, (0, 0), (1, None), (None, 1), (400, 0)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, SMALL_MODEL_PARAMS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(6, 3))
    windows = rng.integers(6, size=(5, 4))
    labels = np.array([0.0, 1, 1, 0])

    def compute_loss() -> float:
        logits = window_logits(weights, vectors, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, vector_grads = gradients(weights, vectors, windows, labels)
    for values, gradient in [
        (vectors, vector_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-6


def reference_logit(weights: dict, inputs: np.ndarray) -> float:
    """Compute one window's logit word by word: bidirectional GRU, attention pooling, then the output layer."""

    def run_gru(direction: int, word_vectors: np.ndarray):
        state = np.zeros(weights["recurrent"].shape[-1])
        for x in word_vectors:
            x_proj = [
                x @ weights["input"][direction, gate]
                + weights["gate_bias"][direction, gate, 0]
                for gate in range(3)
            ]
            h_proj = [
                state @ weights["recurrent"][direction, gate] for gate in range(3)
            ]
            reset, update = (
                1 / (1 + np.exp(-x_proj[gate] - h_proj[gate])) for gate in range(2)
            )
            yield (
                state := (1 - update) * state
                + update * np.tanh(x_proj[2] + reset * h_proj[2])
            )

    hidden_states = np.hstack(
        [list(run_gru(0, inputs)), list(run_gru(1, inputs[::-1]))[::-1]]
    )
    query, output_weights = np.vstack(weights["heads"]).T
    attention = np.exp(hidden_states @ query)
    return (attention / attention.sum()) @ hidden_states @ output_weights + weights[
        "bias"
    ][0]


def test_scores_match_reference_forward_pass_over_all_windows(spark, model):
    texts = [
        "",
        "one",
        generate_text(902, 48),
        generate_text(903, 49),
        f"{generate_text(904, 130)} zbadja {generate_text(905, 7)}",
    ]
    expected = []
    for text in texts:
        encoded = Spelled.of(TextBlock.of(pa.array([text])))
        *vectors, padding = model.vectors(
            encoded.words, encoded.grams, encoded.gram_offsets
        )
        vector_by_word = dict(zip(dict.fromkeys(text.split()), vectors, strict=True))
        inputs = np.array([*map(vector_by_word.get, text.split()), *[padding] * 48])
        starts = range(0, max(len(text.split()) - 8, 1), 40)
        expected.append(
            1
            / (
                1
                + np.exp(
                    -max(
                        reference_logit(model.weights, inputs[i : i + 48])
                        for i in starts
                    )
                )
            )
        )
    scored = records(score_toxicity(corpus(spark, texts), model))
    assert [row["score"] for row in scored] == pytest.approx(expected, abs=1e-5)


def test_windows_overlap_and_cover_every_word():
    encoded = Spelled.of(TextBlock.of(pa.array(["a b c d e f g", "", "a b c d"])))
    windows, offsets = encoded.windows(size=4, stride=2)
    assert windows.T.tolist() == [
        [0, 1, 2, 3],
        [2, 3, 4, 5],
        [4, 5, 6, 7],
        [7, 7, 7, 7],
        [0, 1, 2, 3],
    ]
    assert offsets.tolist() == [0, 3, 4, 5]


def test_detects_unseen_toxic_variant_at_end_of_long_text(spark, model):
    clean, toxic = records(
        score_toxicity(
            corpus(
                spark,
                [generate_text(900, 500), f"{generate_text(901, 100_000)} ZBADJOX!"],
            ),
            model,
        )
    )
    assert clean["score"] < 0.3 and toxic["score"] > 0.7
    assert 100_000 - SMALL_MODEL_PARAMS.window < toxic["worst_window"] <= 100_000


def test_scores_depend_only_on_text(spark, model):
    rows = [
        (doc_id, text, str(doc_id)) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs = make_df(spark, "id INT, text STRING, score STRING", rows)
    scores = [row["score"] for row in records(score_toxicity(docs, model))]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=2e-6
    )
    assert all(0 <= score < 0.7 for score in scores)


def test_save_and_load_preserves_scores(spark, labelled, model, tmp_path):
    docs, _ = labelled
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert loaded.params == SMALL_MODEL_PARAMS
    assert records(score_toxicity(docs, loaded)) == records(score_toxicity(docs, model))


def test_training_on_bounded_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    params = ToxicityParams(
        steps=5, sample_bytes=30_000, evidence_bits=16, embedding_bits=8
    )
    model_a, model_b = (
        train_toxicity(docs.repartition(n_partitions), labels, params)
        for n_partitions in (1, 7)
    )
    assert np.array_equal(model_a.evidence.values, model_b.evidence.values)
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )


def test_training_sample_respects_per_class_row_limit(spark):
    docs = corpus(spark, [generate_text(doc_id, 5) for doc_id in range(20)])
    clean_labels = make_df(spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(20)])
    model = train_toxicity(
        docs, clean_labels, replace(SMALL_MODEL_PARAMS, sample_rows=8)
    )
    # With n clean texts and no toxic ones, the smoothed toxicity prior is 1 / (n + 2).
    assert {row["score"] for row in records(score_toxicity(docs, model))} == {0.1}


def test_held_out_labels_do_not_affect_scores(spark, labelled, tmp_path):
    docs, labels = labelled
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    flipped_labels = labels.withColumn(
        "toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )

    def train_and_score(name: str, labels_df: DataFrame) -> list[dict]:
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return records(toxicity_scores(spark, f"{tmp_path}/{name}"))

    assert train_and_score("true", labels) == train_and_score("flipped", flipped_labels)


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = corpus(spark, ["one", "two"])
    empty_docs = corpus(spark, [])
    single_class_model = train_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0)]), SMALL_MODEL_PARAMS
    )
    assert [
        row["score"] for row in records(score_toxicity(docs, single_class_model))
    ] == [0.25, 0.25]
    assert (
        score_toxicity(
            empty_docs,
            train_toxicity(
                empty_docs, make_df(spark, LABELS_SCHEMA, []), SMALL_MODEL_PARAMS
            ),
        ).count()
        == 0
    )


def test_held_out_f1_on_sample_documents(spark):
    data_dir = get_data_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = records(toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    held_out = [
        (row["predicted"], labels.get(row["doc_id"])) for row in rows if row["held_out"]
    ]
    true_positives = held_out.count((1, 1))
    # Allow for label noise: about 1 in 15 texts labelled toxic is junk with no abusive words left.
    assert (
        2
        * true_positives
        / (2 * true_positives + held_out.count((0, 1)) + held_out.count((1, 0)))
        >= 0.9
    )


def test_network_learns_with_log_ratio_features_zeroed(monkeypatch):
    original_log_ratios = training.log_ratios
    monkeypatch.setattr(
        training, "log_ratios", lambda *args: 0 * original_log_ratios(*args)
    )
    data_dir = get_data_folder("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = [row for row in read_rows(data_dir, "documents") if row["doc_id"] in labels]
    texts = pa.array([row["text"] for row in rows])
    toxic = np.array([labels[row["doc_id"]] == 1 for row in rows])
    held_out = np.arange(len(rows)) % 3 == 1
    fitted_model = training.fit(
        texts.filter(~held_out), toxic[~held_out], ToxicityParams()
    )
    scores = fitted_model.score(TextBlock.of(texts.filter(held_out)))["score"]
    is_toxic = toxic[held_out]
    assert not fitted_model.evidence.values.any()
    assert (scores[is_toxic, None] > scores[~is_toxic]).mean() > 0.9
