"""Tests for product quantization against a pure Python integer implementation of Lloyd's algorithm."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from citeloom.errors import InputError
from citeloom.llm.codes import (
    Codebooks,
    CodeParams,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from citeloom.llm.codes.trie import PartTrie, deduplicate_subvectors
from citeloom.llm.queries import vector_codes
from citeloom.llm.vectors import filter_valid_vectors
from tests.llm.support import (
    INVALID_VECTORS,
    EMBEDDINGS_SCHEMA,
    is_valid_vector,
    records,
    write_embeddings,
)
from tests.support import assert_rows, get_final_plan, make_df, read_rows, settings


def nearest(subvector: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def brute_force_codes(rows: list[tuple]) -> list[tuple]:
    valid_rows = (row for row in rows if is_valid_vector(row[1]))
    scaled_rows = sorted(
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    )
    subvector_dim, centroids, matches = len(scaled_rows[0][1]) // 8, [], []
    for subspace in range(8):
        subvectors = [
            vector[subspace * subvector_dim : (subspace + 1) * subvector_dim]
            for _, vector, _ in scaled_rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [nearest(subvector, codebook)[1] for subvector in subvectors]
            clusters = [
                [
                    subvector
                    for subvector, cluster_id in zip(subvectors, assignments)
                    if cluster_id == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
                for centroid, cluster in zip(codebook, clusters)
            ]
        centroids += codebook
        matches.append([nearest(subvector, codebook) for subvector in subvectors])
    digest = hashlib.sha256(
        ",".join(str(value) for centroid in centroids for value in centroid).encode()
    ).hexdigest()
    encoded = [
        (
            "".join(f"{index:02x}" for _, index in row_matches),
            sum(error for error, _ in row_matches),
        )
        for row_matches in zip(*matches)
    ]
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(scaled_rows, encoded):
        error_by_label[label] += error
    return [
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), (code, error) in zip(scaled_rows, encoded)
    ]


def generate_low_cardinality_vectors(count: int, dimension: int = 16) -> list[tuple]:
    """Generate vectors from a few values to produce duplicate subvectors, distance ties and negative means."""
    rng = random.Random(count)
    values = [-2 / 4096, -0.5 / 4096, 0.0, 1 / 4096, 3 / 4096]
    return [
        (100 - i, rng.choices(values, k=dimension), rng.choice([None, 1, 2]))
        for i in range(count)
    ]


@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 40), st.just(3)), elements=st.integers(-2, 2)
    ),
    arrays(np.int64, (5, 3), elements=st.integers(-3, 3)),
    st.integers(1, 8),
    st.sampled_from([1, 100, 5350, 5351, 20_000, 10**8]),
    st.sampled_from([0, -(2**31), 2**40]),
)
def test_trie_traversal_computes_distances_for_every_leaf(
    subvectors, centroids, batch_size, scale, offset
):
    subvectors, centroids = scale * subvectors + offset, scale * centroids + offset
    distinct, leaves = deduplicate_subvectors(subvectors)
    assert distinct.tolist() == [
        list(subvector) for subvector in sorted(set(map(tuple, subvectors)))
    ]
    trie = PartTrie.of(distinct)
    distances = np.hstack(list(trie.walk(centroids, batch_size))).T
    assert (
        distances[leaves] == ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    ).all()
    indexes, errors = trie.nearest(centroids)
    assert list(zip(errors, indexes)) == [
        nearest(subvector, centroids.tolist()) for subvector in distinct.tolist()
    ]
    prefixes = [
        {tuple(subvector[: depth + 1]) for subvector in subvectors}
        for depth in range(3)
    ]
    assert [len(level.values) for level in trie.levels] == list(map(len, prefixes))


@pytest.mark.parametrize(("count", "dimension"), [(1, 16), (9, 8), (200, 16)])
def test_handles_ties_small_inputs_and_invalid_vectors(
    spark, tmp_path, count, dimension
):
    invalid_rows = [
        (-500 - i, vector and vector * dimension, 1)
        for i, vector in enumerate(INVALID_VECTORS)
    ]
    rows = generate_low_cardinality_vectors(count, dimension) + invalid_rows
    assert_rows(
        vector_codes(spark, write_embeddings(tmp_path, rows)), brute_force_codes(rows)
    )


def test_codes_match_brute_force_on_sample_embeddings(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_rows(corpus_dir, "embeddings")]
    assert_rows(vector_codes(spark, corpus_dir), brute_force_codes(rows))


def test_codebooks_match_brute_force_on_skewed_repartitioned_input(spark):
    rows = generate_low_cardinality_vectors(60)
    rows += [(1000 + i, rows[0][1], 1) for i in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        codebooks = train_codebooks(
            make_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(5)
        )
    assert codebooks.digest() == brute_force_codes(rows)[0][-1]


def test_quantization_error_is_squared_distance_to_decoded_vector(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 10)).astype(np.float32)
    embeddings_df = make_df(
        spark,
        "vec_id LONG, embedding ARRAY<FLOAT>",
        [(None, vector) for vector in vectors.tolist()],
    )
    codebooks = train_codebooks(
        embeddings_df, CodeParams(parts=4, entries=200, rounds=2)
    )
    encoded_df = encode_vectors(embeddings_df, codebooks)
    assert "Exchange" not in get_final_plan(encoded_df)
    for row in records(decode_vectors(encoded_df, codebooks)):
        residuals = np.floor(
            4096 * np.array([*row["embedding"], 0, 0])
        ) - 4096 * np.array(row["decoded"])
        assert (len(row["code"]), row["error"]) == (4, residuals @ residuals)


def test_reloaded_codebooks_encode_and_decode_new_vectors_identically(spark, tmp_path):
    codebooks = train_codebooks(
        make_df(spark, EMBEDDINGS_SCHEMA, generate_low_cardinality_vectors(40)),
        CodeParams(parts=4, entries=5, rounds=1),
    )
    codebooks.save(spark, str(tmp_path / "codebooks"))
    loaded = Codebooks.load(spark, str(tmp_path / "codebooks"))
    new_df = make_df(spark, EMBEDDINGS_SCHEMA, generate_low_cardinality_vectors(30))
    assert (loaded.digest(), loaded.params) == (codebooks.digest(), codebooks.params)
    assert_rows(
        *(
            decode_vectors(encode_vectors(new_df, model), model)
            for model in (loaded, codebooks)
        )
    )


def test_nearest_can_select_last_of_256_centroids():
    centroids = np.arange(256)[:, None] * [2, 0]
    indexes, errors = PartTrie.of(np.array([[0, 0], [509, 0], [600, 1]])).nearest(
        centroids
    )
    assert (indexes.tolist(), errors.tolist()) == ([0, 254, 255], [0, 1, 90**2 + 1])


def test_filters_out_vectors_with_mismatched_dimensions(spark):
    embeddings_df = make_df(
        spark,
        "embedding ARRAY<DOUBLE>",
        zip([[], [], [], [1.0], [1.0, 2.0], [3.0, 4.0], [1.0, 2.0, 3.0]]),
    )
    assert_rows(filter_valid_vectors(embeddings_df), [([1.0, 2.0],), ([3.0, 4.0],)])


def test_rejects_components_too_large_for_exact_arithmetic():
    with pytest.raises(InputError, match="too large"):
        CodeParams().cut(np.full((1, 8), 1e30))
