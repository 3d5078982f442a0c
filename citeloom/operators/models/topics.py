"""Topic clustering of papers using soft k-means on the cosine similarity of TF-IDF vectors.

Abstracts are short and share few words, so k-means initialized from individual papers tends to leave half
its clusters as singletons. Instead, every paper contributes to every centroid in proportion to its affinity,
and the corpus mean is subtracted from the centroids, which separates topics within a few iterations.

Words are hashed into ``NUM_HASH_BUCKETS`` buckets, so the model has a fixed size. Tasks sum their papers'
contributions as integers, so the result does not depend on partitioning or row order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.lists import join_list
from citeloom.operators.models.features import collect_bucket_matrix, hash_word_buckets
from citeloom.operators.skew import top_per_group
from citeloom.workspace import materialize

NUM_HASH_BUCKETS = 2**15
ITERATIONS = 8

# Inverse temperature of the softmax assignment, and the fixed-point scale for centroid sums.
_SHARPNESS = 20
_STEPS = 1024


@dataclass(frozen=True)
class _TopicModel:
    """IDF weights per hash bucket, and a (buckets x topics) matrix of centroids."""

    idf: np.ndarray
    centres: np.ndarray

    def nearest(self, bucket_lists: pa.Array) -> pa.Array:
        """Return the nearest topic for each paper, given as a non-empty list of hash buckets."""
        return pa.array(
            self._similarities(*self._vectors(bucket_lists)).argmax(axis=1), pa.int32()
        )

    def pulls(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's centroid sums per bucket. Row ``NUM_HASH_BUCKETS`` holds each topic's total membership."""
        sums = np.zeros((self.centres.shape[1], NUM_HASH_BUCKETS + 1), np.int64)
        for batch in filter(len, batches):
            buckets, weights, lengths = self._vectors(batch["slots"])
            affinity = np.exp(
                _SHARPNESS * self._similarities(buckets, weights, lengths)
            )
            memberships = np.rint(
                _STEPS * affinity / affinity.sum(axis=1, keepdims=True)
            )
            for topic, membership in enumerate(memberships.T):
                bucket_sums = np.bincount(
                    buckets,
                    np.rint(_STEPS * weights) * np.repeat(membership, lengths),
                    NUM_HASH_BUCKETS,
                )
                sums[topic] += np.append(bucket_sums, membership.sum()).astype(np.int64)
        nonzero_buckets = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *sums[:, nonzero_buckets]], self.pull_columns
        )

    @property
    def pull_columns(self) -> list[str]:
        return ["slot", *(f"topic_{topic}" for topic in range(self.centres.shape[1]))]

    def _vectors(
        self, bucket_lists: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened bucket indices, their L2-normalized weights and the bucket count per paper."""
        buckets = bucket_lists.flatten().to_numpy()
        lengths = bucket_lists.value_lengths().to_numpy()
        norms = np.sqrt(
            np.add.reduceat(self.idf[buckets] ** 2, lengths.cumsum() - lengths)
        )
        return (
            buckets,
            self.idf[buckets] / np.repeat(np.where(norms > 0, norms, 1), lengths),
            lengths,
        )

    def _similarities(
        self, buckets: np.ndarray, weights: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(
            self.centres[buckets] * weights[:, None], lengths.cumsum() - lengths
        )


def assign_topics(
    papers: DataFrame, num_topics: int = 12, words_per_topic: int = 5
) -> DataFrame:
    """Add each paper's ``topic`` and its keywords as ``topic_words``. Both are null if ``words`` is empty."""
    has_words = F.size("words") > 0
    hashed = materialize(
        papers.withColumn("slots", hash_word_buckets(F.col("words"), NUM_HASH_BUCKETS))
    )
    model = _fit(hashed.select("slots").filter(F.size("slots") > 0), num_topics)
    predict_topic = F.arrow_udf(lambda bucket_lists: model.nearest(bucket_lists), "int")
    clustered = materialize(
        hashed.filter(has_words).select(
            *papers.columns, predict_topic("slots").alias("topic")
        )
    )
    # The keyword table has only one row per topic, so it is safe to broadcast.
    with_topic_words = clustered.join(
        F.broadcast(_extract_topic_words(clustered, words_per_topic)), "topic"
    )
    return with_topic_words.unionByName(
        hashed.filter(~has_words).drop("slots"), allowMissingColumns=True
    )


def _fit(papers: DataFrame, num_topics: int) -> _TopicModel:
    buckets_with_total = F.explode(F.array_append("slots", NUM_HASH_BUCKETS)).alias(
        "slot"
    )
    doc_freqs = collect_bucket_matrix(
        papers.select(buckets_with_total).groupBy("slot").count(), NUM_HASH_BUCKETS
    )[:, 0]
    # Ignore words that occur in only one paper, since they add no similarity between papers.
    idf = np.where(
        doc_freqs[:NUM_HASH_BUCKETS] > 1,
        np.log((doc_freqs[NUM_HASH_BUCKETS] + 1) / (doc_freqs[:NUM_HASH_BUCKETS] + 1)),
        0,
    )
    initial_centroids = (
        np.random.default_rng(0).normal(size=(NUM_HASH_BUCKETS, num_topics))
        * (idf * np.sqrt(doc_freqs[:NUM_HASH_BUCKETS]))[:, None]
    )
    model = _TopicModel(idf, _normalize_columns(initial_centroids))
    schema = ", ".join(f"{name} BIGINT" for name in model.pull_columns)
    for _ in range(ITERATIONS):
        sums = collect_bucket_matrix(
            papers.mapInArrow(model.pulls, schema)
            .groupBy("slot")
            .sum(*model.pull_columns[1:]),
            NUM_HASH_BUCKETS,
        )
        centroid_sums = sums[:NUM_HASH_BUCKETS]
        topic_proportions = sums[NUM_HASH_BUCKETS] / max(
            sums[NUM_HASH_BUCKETS].sum(), 1
        )
        model = replace(
            model,
            centres=_normalize_columns(
                centroid_sums - np.outer(centroid_sums.sum(axis=1), topic_proportions)
            ),
        )
    return model


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=0)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _extract_topic_words(clustered: DataFrame, words_per_topic: int) -> DataFrame:
    """Return each topic's top words, scored by frequency and, more heavily, by exclusivity to the topic."""
    occurrences = clustered.select(
        "topic", F.explode(F.array_distinct("words")).alias("word")
    )
    counts = occurrences.groupBy("topic", "word").count()
    exclusivity = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = counts.withColumn("share", exclusivity).withColumn(
        "merit", F.col("count") * F.col("share") ** 2
    )
    top_words = top_per_group(
        scored, ["topic"], [F.desc("merit"), "word"], words_per_topic, "place"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(join_list(sorted_words).alias("topic_words"))
