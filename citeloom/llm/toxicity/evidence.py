"""Evidence scores that measure how strongly words and n-grams indicate toxicity.

Evidence is the log-count ratio between toxic and clean texts (Wang and Manning, 2012). Used as an input
alongside the learned embeddings, it lets the network identify rare but predictive words from few labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.blocks import split_into_blocks, concat_ranges
from citeloom.llm.toxicity.inputs import HASH_BITS, Spelled


@dataclass(frozen=True)
class Evidence:
    """A fixed-size hash table of feature hashes and log-count ratios. Collisions keep the highest ratio."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def table(
        cls, features: np.ndarray, ratios: np.ndarray, num_slots: int
    ) -> "Evidence":
        """Build a table from the features with a positive log-count ratio."""
        ranked_idx = np.argsort(-ratios, kind="stable")[: np.count_nonzero(ratios > 0)]
        slots, first_idx = np.unique(
            features[ranked_idx] % num_slots, return_index=True
        )
        table = cls(np.full(num_slots, -1, np.int64), np.zeros(num_slots, np.float32))
        table.hashes[slots], table.values[slots] = (
            features[ranked_idx[first_idx]],
            ratios[ranked_idx[first_idx]],
        )
        return table

    def of(self, features: np.ndarray) -> np.ndarray:
        """Look up each feature's log-count ratio, returning 0 for missing features."""
        slots = features & (len(self.values) - 1)
        return self.values[slots] * (self.hashes[slots] == features)


def count_document_frequencies(
    texts: pa.Array, is_toxic: np.ndarray, folds: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in toxic texts and their clean and toxic document frequencies per fold."""
    features = _features_by_text(texts.filter(is_toxic)).unique()

    def count_features(rows: np.ndarray) -> np.ndarray:
        feature_ids = (
            pc.index_in(_features_by_text(texts.take(rows)), features)
            .drop_null()
            .to_numpy()
        )
        return np.bincount(feature_ids, minlength=len(features)).astype(np.float32)

    return features.to_numpy(), np.array(
        [
            [count_features(fold[is_toxic[fold] == label]) for label in (0, 1)]
            for fold in folds
        ]
    )


def log_ratios(
    counts: np.ndarray, toxic_share: float, prior_texts: float
) -> np.ndarray:
    """Compute toxic-to-clean log-count ratios, smoothed towards 0 by pseudo-counts proportional to class priors."""
    log_clean, log_toxic = np.log1p(
        counts / [[1 - toxic_share], [toxic_share]] / prior_texts
    )
    return log_toxic - log_clean


def _features_by_text(texts: pa.Array) -> pa.ChunkedArray:
    """Return all word and n-gram hashes, deduplicated within each text."""
    chunks = []
    for (block,) in split_into_blocks(texts):
        encoded = Spelled.of(block)
        text_ids = np.repeat(np.arange(len(block)), np.diff(encoded.offsets))
        text_ids, word_ids = np.divmod(
            _distinct(text_ids * len(encoded.words) + encoded.numbers),
            len(encoded.words),
        )
        ngram_counts = np.diff(encoded.gram_offsets)[word_ids]
        hashes = np.concatenate(
            [
                encoded.words[word_ids],
                encoded.grams[
                    concat_ranges(encoded.gram_offsets[word_ids], ngram_counts)
                ],
            ]
        )
        chunks.append(
            _distinct(
                np.concatenate([text_ids, np.repeat(text_ids, ngram_counts)])
                << HASH_BITS
                | hashes
            )
            % 2**HASH_BITS
        )
    return pa.chunked_array(chunks, pa.int64())


def _distinct(values: np.ndarray) -> np.ndarray:
    return pa.array(values).unique().to_numpy()
