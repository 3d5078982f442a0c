"""Train the classifier on a bounded sample of labelled documents.

Labels are document-level, and a document's score is the maximum over its windows. Each training step
therefore backpropagates only through the highest-scoring window of each document in the batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.blocks import TextBlock, split_into_blocks, concat_ranges
from citeloom.llm.columns import text_or_empty
from citeloom.llm.toxicity.evidence import (
    Evidence,
    count_document_frequencies,
    log_ratios,
)
from citeloom.llm.toxicity.inputs import Spelled
from citeloom.llm.toxicity.model import ToxicityModel, ToxicityParams, segment_argmax
from citeloom.llm.toxicity.network import (
    Weights,
    gradients,
    init_weights,
    window_logits,
)
from citeloom.llm.words import ALPHANUMERIC_TABLE, GOLDEN_GAMMA, Words, mix64
from citeloom.workspace import materialize, materialize_lookup, release

_ROW_BYTES = 64


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    params: ToxicityParams = ToxicityParams(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    Null labels and keys are ignored, and conflicting labels resolve to 1. Exact duplicates and most near
    duplicates are counted once. Unless both classes are present, the model predicts the sample's smoothed toxic
    rate for every text. Results are deterministic regardless of partitioning.
    """
    valid_labels_df = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_keys_df = materialize_lookup(
        _sample_keys_per_class(valid_labels_df, params)
    )
    texts_df = docs.select(
        F.col(key).alias("key"), F.make_valid_utf8(text_or_empty(text)).alias("text")
    )
    labelled_df = materialize(texts_df.join(sampled_keys_df, "key").drop("key"))
    sample = _sample_texts_per_class(labelled_df, params)
    release(sampled_keys_df, labelled_df)
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), params)


def fit(texts: pa.Array, is_toxic: np.ndarray, params: ToxicityParams) -> ToxicityModel:
    """Train with Adam on in-memory texts.

    Each training text uses out-of-fold log-count ratios. This prevents target leakage, so the network learns
    how reliable the ratios are on unseen text.
    """
    rng = np.random.default_rng(params.seed)
    weights = init_weights(2 * params.embedding_size + 2, params.units, rng)
    weights["embeddings"] = np.zeros(
        (2**params.embedding_bits, params.embedding_size), np.float32
    )
    if is_toxic.all() or not is_toxic.any():
        weights["heads"][:], weights["bias"][:] = 0, np.log(
            (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
        )
        return ToxicityModel(
            params, weights, Evidence(np.full(1, -1), np.zeros(1, np.float32))
        )

    _init_evidence_unit(weights)
    rows = _deduplicate_by_minhash(texts, is_toxic)
    folds = [
        fold
        for start in range(params.folds)
        if len(fold := rows[start :: params.folds])
    ]
    features, counts = count_document_frequencies(texts, is_toxic, folds)

    def build_model(held_out_counts: np.ndarray | int) -> ToxicityModel:
        ratios = log_ratios(
            counts.sum(axis=0) - held_out_counts,
            is_toxic[rows].mean(),
            params.prior_texts,
        )
        return ToxicityModel(
            params, weights, Evidence.table(features, ratios, 2**params.evidence_bits)
        )

    fold_models = list(map(build_model, counts))
    optimiser = _Adam(
        weights,
        dict.fromkeys(weights, params.learning_rate)
        | {"embeddings": params.embedding_rate},
    )
    for step, (fold, batch) in enumerate(
        islice(cycle(_iter_batches(texts, is_toxic, folds, params, rng)), params.steps)
    ):
        optimiser.step(
            batch.gradients(fold_models[fold]), min(1, 2 - 2 * step / params.steps)
        )
    return build_model(0)


def _init_evidence_unit(weights: Weights) -> None:
    """Initialize one hidden unit to track the evidence inputs, so that early steps train on informative windows."""
    update, candidate = 1, 2
    weights["input"][:, candidate, -2:, 0] = 0.5
    weights["gate_bias"][:, update, :, 0] = 2
    weights["heads"][:, 0], weights["bias"][:] = 2, -2


def _sample_keys_per_class(labels_df: DataFrame, params: ToxicityParams) -> DataFrame:
    """Sample keys per class in hash order. The result is small enough to broadcast, avoiding a corpus shuffle."""
    resolved_df = labels_df.groupBy("key").agg(F.max("toxic").alias("toxic"))
    hash_order = [F.xxhash64(F.lit(params.seed), "key"), "key"]
    clean_df, toxic_df = (
        resolved_df.filter(F.col("toxic") == label).orderBy(*hash_order)
        for label in (False, True)
    )
    return clean_df.limit(params.sample_rows).union(toxic_df.limit(params.sample_rows))


def _sample_texts_per_class(labelled_df: DataFrame, params: ToxicityParams) -> pa.Table:
    """Sample distinct, untruncated texts in hash order, up to each class's byte budget.

    A hash filter first downsamples each class to about twice its budget, so the running sum covers few rows.
    """
    row_bytes = F.octet_length("text") + _ROW_BYTES
    bytes_by_class = dict(labelled_df.groupBy("toxic").agg(F.sum(row_bytes)).collect())
    budget = F.when(F.col("toxic"), params.sample_bytes / 3).otherwise(
        2 * params.sample_bytes / 3
    )
    class_bytes = F.when(F.col("toxic"), bytes_by_class.get(True, 1)).otherwise(
        bytes_by_class.get(False, 1)
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(params.seed), "text"), 11) / 2**53
    )
    downsampled_df = labelled_df.filter(
        (row_bytes <= budget) & (uniform_hash * class_bytes < 2 * budget)
    ).distinct()
    running_bytes = F.sum(row_bytes).over(Window.partitionBy("toxic").orderBy("draw"))
    sample = (
        downsampled_df.withColumn("draw", uniform_hash)
        .withColumn("used", running_bytes)
        .filter(F.col("used") <= budget)
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])


def _deduplicate_by_minhash(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return one row index per (label, MinHash) pair, clean rows first. Near duplicates usually share a MinHash."""
    minhashes = []
    for (block,) in split_into_blocks(texts):
        words = Words.of(block, ALPHANUMERIC_TABLE)
        hashes, offsets = words.spaced(words.fingerprints(), gap=4)
        for shift in (1, 2):
            hashes = mix64(
                hashes * GOLDEN_GAMMA
                + np.append(hashes[shift:], np.zeros(shift, np.uint64))
            )
        hashes[concat_ranges(offsets[1:] - 4, np.full(len(block), 4))] = 0
        minhashes.append(np.minimum.reduceat(~hashes, offsets[:-1]))
    return np.unique(
        np.column_stack([is_toxic.astype(np.uint64), np.concatenate(minhashes)]),
        axis=0,
        return_index=True,
    )[1]


@dataclass(frozen=True)
class _Batch:
    spelled: Spelled
    toxic: np.ndarray

    def gradients(self, model: ToxicityModel) -> Weights:
        encoded = self.spelled
        embeddings = model.weights["embeddings"]
        windows, offsets = encoded.windows(model.params.window, model.params.stride)
        vectors = model.vectors(encoded.words, encoded.grams, encoded.gram_offsets)
        top_windows = windows[
            :, segment_argmax(window_logits(model.weights, vectors, windows), offsets)
        ]
        word_ids, inverse_idx = np.unique(top_windows, return_inverse=True)
        grads, d_vectors = gradients(
            model.weights,
            vectors[word_ids],
            inverse_idx.reshape(top_windows.shape),
            self.toxic,
        )

        d_words, d_ngram_means = np.hsplit(d_vectors[:, : 2 * embeddings.shape[1]], 2)
        ngram_counts = np.diff(encoded.gram_offsets)[word_ids]
        ngram_hashes = encoded.grams[
            concat_ranges(encoded.gram_offsets[word_ids], ngram_counts)
        ]
        grads["embeddings"] = np.zeros_like(embeddings)
        np.add.at(
            grads["embeddings"], encoded.words[word_ids] % len(embeddings), d_words
        )
        np.add.at(
            grads["embeddings"],
            ngram_hashes % len(embeddings),
            np.repeat(d_ngram_means / ngram_counts[:, None], ngram_counts, axis=0),
        )
        return grads


def _iter_batches(
    texts: pa.Array,
    is_toxic: np.ndarray,
    folds: list[np.ndarray],
    params: ToxicityParams,
    rng: np.random.Generator,
) -> Iterator[tuple[int, _Batch]]:
    """Yield (fold index, batch) pairs for one epoch in random order. Each batch comes from a single fold."""
    batches = [
        (fold_idx, rows)
        for fold_idx, fold in enumerate(folds)
        for rows in np.array_split(
            rng.permutation(fold), -(-len(fold) // params.batch_size)
        )
    ]
    for fold_idx, rows in (
        batches[batch_idx] for batch_idx in rng.permutation(len(batches))
    ):
        yield fold_idx, _Batch(
            Spelled.of(TextBlock.of(texts.take(rows))),
            is_toxic[rows].astype(np.float32),
        )


class _Adam:
    def __init__(self, weights: Weights, learning_rates: dict[str, float]):
        self.weights = weights
        self.rates = learning_rates
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grads: Weights, lr_scale: float) -> None:
        self.steps += 1
        lr_scale *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in grads.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                lr_scale
                * self.rates[name]
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
