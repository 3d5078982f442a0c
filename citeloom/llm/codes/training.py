"""Train the codebooks for all subspaces at once, using k-means (Lloyd's algorithm) over all vectors.

A single scan sorts the subvectors in each block of vectors, deduplicates them, and stores them as trie leaves
weighted by count. Each iteration traverses those tries, and each task emits only weighted sums per centroid.
Integer addition is associative, so no vector or subvector is ever shuffled, and neither
partitioning nor task retries can change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.codes.codebooks import Codebooks, CodeParams
from citeloom.llm.codes.trie import PartTrie, deduplicate_subvectors
from citeloom.llm.vectors import as_matrix
from citeloom.workspace import materialize, release

_BLOCK_COMPONENTS = 1 << 20
_ROW_COMPONENTS = 1 << 15
_BATCH_BYTES = 16 << 20


def train_codebooks(
    df: DataFrame,
    params: CodeParams = CodeParams(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Fit codebooks to all rows of ``df``, which must come from :func:`citeloom.llm.vectors.filter_valid_vectors`.

    Centroids are initialized from the vectors with the smallest keys, with null keys last and ties broken by
    vector. With fewer rows than ``params.entries``, each codebook has one centroid per row, so empty input gives
    empty codebooks. Duplicate rows all count. Each iteration sets a centroid to the floor of the mean of its
    assigned subvectors. Centroids of empty clusters are left unchanged.
    """
    vectors = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    seeds = (
        vectors.orderBy(F.asc_nulls_last("key"), "vector")
        .limit(params.entries)
        .collect()
    )
    if not seeds:
        return Codebooks(np.zeros((params.parts, 0, 0), np.int64), params)
    entries = params.cut(np.array([seed.vector for seed in seeds]))
    leaves = vectors.select("vector").mapInArrow(
        partial(_build_weighted_leaves, params), "position INT, leaves BINARY"
    )
    leaves = materialize(leaves, batch_bytes=_BATCH_BYTES)
    for _ in range(params.rounds):
        entries, previous_entries = _update_centroids(leaves, entries), entries
        if np.array_equal(entries, previous_entries):
            break
    release(leaves)
    return Codebooks(entries, params)


def _build_weighted_leaves(
    params: CodeParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct subvectors of each block and subspace, in lexicographic order, with their counts.

    Each row packs a few thousand adjacent leaves as bytes to avoid per-value conversion on every iteration.
    """
    for vectors in _iter_matrix_blocks(batches):
        for subspace, subvectors in enumerate(params.cut(vectors)):
            distinct, leaf_indices = deduplicate_subvectors(subvectors)
            weighted = np.vstack([np.bincount(leaf_indices), distinct.T]).astype("<i4")
            chunk_size = max(1, _ROW_COMPONENTS // distinct.shape[1])
            chunks = [
                weighted[:, i : i + chunk_size].tobytes()
                for i in range(0, len(distinct), chunk_size)
            ]
            yield pa.record_batch(
                {"position": np.full(len(chunks), subspace, np.int32), "leaves": chunks}
            )


def _iter_matrix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate batches into matrices of bounded size. Subvectors share more prefixes in larger blocks."""
    buffered: list[np.ndarray] = []
    for batch in batches:
        buffered.append(as_matrix(batch["vector"]))
        if sum(matrix.size for matrix in buffered) >= _BLOCK_COMPONENTS:
            yield np.concatenate(buffered)
            buffered = []
    if buffered:
        yield np.concatenate(buffered)


def _update_centroids(leaves: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The data collected to the driver is bounded by the size of the codebooks."""
    partial_sums = leaves.mapInArrow(
        partial(_accumulate_cluster_sums, entries), "cell LONG, total LONG, weight LONG"
    )
    sums = partial_sums.groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(38, 0)")), F.sum("weight")
    )
    updated_entries = entries.copy()
    for flat_index, total, weight in sums.collect():
        updated_entries.flat[flat_index] = int(total) // weight
    return updated_entries


def _accumulate_cluster_sums(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign leaves to their nearest centroid, and yield per-component weighted sums and weights of used clusters."""
    totals = np.zeros(entries.shape, np.int64)
    weights = np.zeros(entries.shape, np.int64)
    for subspace, subvectors, counts in _decode_leaf_batches(batches, entries.shape[2]):
        nearest, _ = PartTrie.of(subvectors).nearest(entries[subspace])
        order = np.argsort(nearest, kind="stable")
        clusters, offsets = np.unique(nearest[order], return_index=True)
        totals[subspace, clusters] += np.add.reduceat(
            (subvectors.T * counts).take(order, axis=1), offsets, axis=1
        ).T
        weights[subspace, clusters] += np.add.reduceat(counts[order], offsets)[:, None]
    indices = np.flatnonzero(weights)
    yield pa.record_batch(
        {
            "cell": indices,
            "total": totals.flat[indices],
            "weight": weights.flat[indices],
        }
    )


def _decode_leaf_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the subspace index, subvectors and weights of each row produced by :func:`_build_weighted_leaves`."""
    for batch in batches:
        for subspace, chunk in zip(batch["position"].to_pylist(), batch["leaves"]):
            weighted = np.frombuffer(chunk.as_py(), "<i4").reshape(width + 1, -1)
            yield subspace, weighted[1:].T, weighted[0].astype(np.int64)
