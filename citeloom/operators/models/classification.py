"""Naive Bayes text classification, fitted from word counts in one pass over the train split.

A word's weight for a class is based on its observed count over the count expected from the class size.
That ratio is shrunk towards 1 and ignored unless it is significant, so that noise from the many rare words
in a small training set does not outweigh the few informative ones. Papers need ``words``, ``label`` and ``split``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.models.features import collect_bucket_matrix, hash_word_buckets
from citeloom.operators.skew import attach
from citeloom.workspace import materialize, materialize_lookup

NUM_HASH_BUCKETS = 2**17

_SHRINKAGE = 2
_MIN_STANDARD_ERRORS = 2
# Weights are summed as fixed-point integers so that summation order cannot change a prediction.
_WEIGHT_SCALE = 1_000_000


def score_texts(papers: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1, where values above 0.5 predict a true ``label``.

    Naive Bayes is overconfident on long texts, so the log odds go through a softsign function. It
    saturates slowly, which lets those papers still be ranked against each other.
    """
    evidence = F.col("evidence")
    log_odds = evidence[1] - evidence[0]
    score = 0.5 + 0.5 * log_odds / (2 + F.abs(log_odds))
    return papers.withColumn(
        "evidence", _fit_log_evidence(papers, [False, True])
    ).select(*papers.columns, score.alias("score"))


def classify_texts(papers: DataFrame) -> DataFrame:
    """Replace ``words`` with ``predicted``, the most likely training label, or null if there are no labels.

    Supports any number of labels. Weights are a sparse table of significant (hash bucket, label) pairs. A paper
    is scored for each label that has a weight for one of its words, and for the most frequent label.
    """
    hashed = materialize(papers.withColumn("slots", _slots()).drop("words"))
    train = hashed.filter(F.col("split") == "train")
    counts = materialize(
        train.select("label", F.explode("slots").alias("slot"))
        .groupBy("label", "slot")
        .count()
    )
    class_sizes = counts.filter(F.col("slot") == NUM_HASH_BUCKETS).select(
        "label", (F.col("count") + 1).alias("size")
    )
    total, majority_label = class_sizes.agg(
        F.sum("size"), F.min_by("label", F.struct(-F.col("size"), "label"))
    ).first()
    priors = materialize_lookup(
        class_sizes.select("label", (F.col("size") / F.lit(total)).alias("share"))
    )

    count = F.col("count")
    prior = F.col("share")
    expected = F.col("slot_total") * F.col("share")
    is_significant = (count - expected) ** 2 >= _MIN_STANDARD_ERRORS**2 * expected * (
        1 - prior
    )
    pair_stats = attach(
        counts, counts.groupBy("slot").agg(F.sum(count).alias("slot_total")), ["slot"]
    ).join(priors, "label")
    weights = materialize_lookup(
        pair_stats.filter(
            F.when(
                F.col("slot") == NUM_HASH_BUCKETS, F.col("label") == majority_label
            ).otherwise(is_significant)
        ).select(
            "slot",
            F.col("label").alias("predicted"),
            (F.log((count + _SHRINKAGE) / (expected + _SHRINKAGE)) * _WEIGHT_SCALE)
            .cast("bigint")
            .alias("weight"),
            (F.log(prior) * _WEIGHT_SCALE).cast("bigint").alias("prior"),
        )
    )
    predictions = (
        hashed.select("paper_id", F.explode("slots").alias("slot"))
        .join(weights, "slot")
        .groupBy("paper_id", "predicted")
        .agg((F.sum("weight") + F.max("prior")).alias("evidence"))
        .groupBy("paper_id")
        .agg(
            F.min_by("predicted", F.struct(-F.col("evidence"), "predicted")).alias(
                "predicted"
            )
        )
    )
    return hashed.drop("slots").join(predictions, "paper_id", "left")


def flag_suggestions(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Add ``suggested``, which is true for the ``top_n`` highest-scoring papers with a false label."""
    top_negatives = (
        scored.filter(~F.col("label")).orderBy(F.desc("score"), "paper_id").limit(top_n)
    )
    suggestions = top_negatives.select("paper_id", F.lit(True).alias("suggested"))
    return scored.join(suggestions, "paper_id", "left").fillna(False, ["suggested"])


def _slots() -> Column:
    """Return a paper's hash buckets plus an extra bias bucket, which counts papers and holds the prior."""
    return F.array_append(
        hash_word_buckets(F.col("words"), NUM_HASH_BUCKETS), NUM_HASH_BUCKETS
    )


def _fit_log_evidence(papers: DataFrame, classes: list) -> Column:
    """Fit on the train split and return an array column of each paper's log evidence per class."""
    buckets = _slots()
    occurrences = papers.filter(F.col("split") == "train").select(
        "label", F.explode(buckets).alias("slot")
    )
    class_counts = (F.count_if(F.col("label") == label) for label in classes)
    weights = _compute_weights(
        collect_bucket_matrix(
            occurrences.groupBy("slot").agg(*class_counts), NUM_HASH_BUCKETS
        )
    )

    @F.arrow_udf("array<double>")
    def sum_weights(bucket_lists: pa.Array) -> pa.Array:
        flat_buckets = bucket_lists.flatten().to_numpy()
        lengths = bucket_lists.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(bucket_lists)), lengths)
        sums = np.column_stack(
            [
                np.bincount(row_indices, class_weights[flat_buckets])
                for class_weights in weights.T
            ]
        )
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), len(classes)).cast(
            pa.list_(pa.float64())
        )

    return sum_weights(buckets)


def _compute_weights(counts: np.ndarray) -> np.ndarray:
    priors = (counts[NUM_HASH_BUCKETS] + 1) / (counts[NUM_HASH_BUCKETS] + 1).sum()
    expected = np.outer(counts.sum(axis=1), priors)
    is_significant = (
        counts - expected
    ) ** 2 >= _MIN_STANDARD_ERRORS**2 * expected * (1 - priors)
    weights = np.where(
        is_significant, np.log((counts + _SHRINKAGE) / (expected + _SHRINKAGE)), 0
    )
    weights[NUM_HASH_BUCKETS] = np.log(priors)
    return weights.astype(np.float32)
