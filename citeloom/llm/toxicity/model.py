"""The toxicity classifier and batch inference over a corpus."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from citeloom.llm.blocks import TextBlock, make_block_udf
from citeloom.llm.columns import with_struct_fields
from citeloom.llm.model_files import load_model, save_model
from citeloom.llm.toxicity.evidence import Evidence
from citeloom.llm.toxicity.inputs import Spelled
from citeloom.llm.toxicity.network import Weights, sigmoid, window_logits


@dataclass(frozen=True)
class ToxicityParams:
    """Model and training hyperparameters.

    Training uses a sample of untruncated labelled texts: at most ``sample_rows`` per class and ``sample_bytes``
    in total, with a third of the bytes reserved for toxic texts. The hash tables have ``2**embedding_bits`` and
    ``2**evidence_bits`` rows, which bounds the model size. Log-count ratios are smoothed with ``prior_texts``
    pseudo-counts, and embeddings use a low learning rate to avoid overfitting.
    """

    window: int = 48
    stride: int = 40
    embedding_size: int = 4
    units: int = 8
    embedding_bits: int = 16
    evidence_bits: int = 18
    sample_rows: int = 10_000
    sample_bytes: int = 24 << 20
    folds: int = 5
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.0002
    prior_texts: float = 14.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: network ``weights`` and the ``evidence`` table for words and n-grams."""

    params: ToxicityParams
    weights: Weights
    evidence: Evidence

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory on any Spark-accessible file system, as plain arrays without code."""
        evidence = {"hashes": self.evidence.hashes, "ratios": self.evidence.values}
        save_model(spark, path, asdict(self.params), **self.weights, **evidence)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`. The loaded model produces identical scores."""
        params, arrays = load_model(spark, path)
        evidence = Evidence(arrays.pop("hashes"), arrays.pop("ratios"))
        return cls(ToxicityParams(**params), arrays, evidence)

    def vectors(
        self,
        word_hashes: np.ndarray,
        ngram_hashes: np.ndarray,
        ngram_offsets: np.ndarray,
    ) -> np.ndarray:
        """Concatenate each word's embedding, mean n-gram embedding, evidence and maximum n-gram evidence."""
        embeddings = self.weights["embeddings"]
        starts = ngram_offsets[:-1]
        hash_mask = len(embeddings) - 1
        ngram_means = (
            np.add.reduceat(embeddings.take(ngram_hashes & hash_mask, axis=0), starts)
            / np.diff(ngram_offsets)[:, None]
        )
        max_evidence = np.maximum.reduceat(self.evidence.of(ngram_hashes), starts)
        features = [
            embeddings.take(word_hashes & hash_mask, axis=0),
            ngram_means,
            self.evidence.of(word_hashes),
            max_evidence,
        ]
        return np.column_stack(features).astype(embeddings.dtype)

    def score(self, block: TextBlock) -> dict:
        """Return each text's score and the word offset of its highest-scoring window."""
        encoded = Spelled.of(block)
        windows, offsets = encoded.windows(self.params.window, self.params.stride)
        logits = window_logits(
            self.weights,
            self.vectors(encoded.words, encoded.grams, encoded.gram_offsets),
            windows,
        )
        max_idx = segment_argmax(logits, offsets)
        scores = sigmoid(logits[max_idx].astype(np.float64))
        return {
            "score": np.round(scores, 6),
            "worst_window": (max_idx - offsets[:-1]) * self.params.stride,
        }


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each segment delimited by ``offsets``."""
    max_idx = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return max_idx[np.searchsorted(max_idx, offsets[:-1])]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``worst_window`` (the word offset of the most toxic window).

    The score is the maximum over all sliding windows of the full text and depends only on that text. Ties
    resolve to the first window, and null or empty text is scored as one empty window. Returns one row per input
    row, including duplicates, so empty input produces empty output. Other columns are preserved unless an
    output column has the same name. Runs as a single scan with no shuffle.
    """
    return with_struct_fields(
        docs, make_block_udf(model.score, "score DOUBLE, worst_window LONG")(text)
    )
