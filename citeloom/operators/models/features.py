"""Shared model helpers: train/test splitting, feature hashing and per-bucket totals."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Split by time so that models are evaluated on papers newer than their training data, as in production.
TEST_FROM_YEAR = 2025


def assign_split(label: Column) -> Column:
    """Assign each paper to the ``unlabelled``, ``test`` or ``train`` split."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("pub_year") >= TEST_FROM_YEAR, "test")
        .otherwise("train")
    )


def hash_word_buckets(words: Column, num_buckets: int) -> Column:
    """Hash the words and return their distinct bucket indices, from 0 to ``num_buckets`` - 1."""
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(num_buckets)))
    )


def collect_bucket_matrix(totals: DataFrame, num_buckets: int) -> np.ndarray:
    """Collect per-bucket rows into a dense matrix, with an extra row at index ``num_buckets`` for overall totals."""
    bucket_indices, *value_columns = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    matrix = np.zeros((num_buckets + 1, len(value_columns)))
    matrix[bucket_indices] = np.column_stack(value_columns)
    return matrix
