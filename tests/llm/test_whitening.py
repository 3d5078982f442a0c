"""Test whitening against exact integer moments and NumPy's eigensolver."""

import math

import numpy as np
import pytest

from citeloom.llm.queries import whitened_embeddings
from citeloom.llm.vectors import filter_valid_vectors
from citeloom.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    unwhiten,
    whiten,
)
from citeloom.llm.whitening.spectrum import pivoted_cholesky_factor, eigendecompose
from tests.llm.support import (
    INVALID_VECTORS,
    is_valid_vector,
    records,
    write_embeddings,
)
from tests.support import assert_rows, get_final_plan, make_df, read_rows


def make_embeddings_df(spark, matrix: np.ndarray):
    element_type = "LONG" if matrix.dtype.kind == "i" else "DOUBLE"
    return make_df(
        spark,
        f"vec_id LONG, embedding ARRAY<{element_type}>",
        enumerate(matrix.tolist()),
    )


def assert_equals_brute_force(spark, data_dir: str, components: int) -> None:
    valid_rows = sorted(
        (r["vec_id"], r["embedding"])
        for r in read_rows(data_dir, "embeddings")
        if is_valid_vector(r["embedding"])
    )
    quantized = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in vector]
            for _, vector in valid_rows
        ],
        object,
    )
    count = len(quantized)
    scaled_deltas = count * quantized - quantized.sum(axis=0)
    covariance = (scaled_deltas.T @ scaled_deltas / count**3).astype(float)
    variances, eigenvectors = (
        part[..., ::-1][..., :components] for part in np.linalg.eigh(covariance)
    )
    expected = (scaled_deltas / count).astype(float) @ eigenvectors / np.sqrt(variances)

    rows = records(whitened_embeddings(spark, data_dir), "vec_id", "component")
    assert [
        (row["vec_id"], row["component"], row["n"], row["deviation"]) for row in rows
    ] == [
        (key, i + 1, count, delta @ delta)
        for (key, _), delta in zip(valid_rows, scaled_deltas)
        for i in range(components)
    ]
    actual = np.array([row["whitened"] for row in rows]).reshape(count, components)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9
    )
    explained = np.tile(variances / covariance.trace(), count)
    np.testing.assert_allclose(
        [row["explained"] for row in rows], explained, rtol=1e-12
    )
    [error] = {row["identity_error"] for row in rows}
    assert error < 1e-12


@pytest.mark.parametrize(
    ("size", "rank"), [(1, 1), (2, 2), (7, 7), (40, 40), (40, 11), (5, 0), (0, 0)]
)
def test_scatter_matrix_eigendecomposition(size, rank):
    points = np.random.default_rng(size).normal(size=(rank, size))
    scatter = points.T @ points
    eigenvalues, eigenvectors = eigendecompose(scatter, 1e-12 * scatter.diagonal())
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank], atol=1e-10
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(
        scatter @ eigenvectors, eigenvectors * eigenvalues, atol=1e-10
    )


def test_cholesky_factor_is_triangular_with_non_increasing_diagonal():
    points = np.random.default_rng(0).normal(size=(30, 9))
    factor = pivoted_cholesky_factor(points.T @ points, np.zeros(9))
    in_pivot_order = factor[np.argsort(np.count_nonzero(factor, axis=1))]
    assert not np.triu(in_pivot_order, 1).any()
    assert (np.diff(in_pivot_order.diagonal()) <= 0).all()
    np.testing.assert_allclose(factor @ factor.T, points.T @ points, atol=1e-12)


def test_whitening_matches_brute_force_on_sample_embeddings(spark, corpus_dir):
    assert_equals_brute_force(spark, corpus_dir, 32)


@pytest.mark.parametrize(("count", "dimension", "components"), [(50, 8, 8), (6, 40, 5)])
def test_handles_low_rank_input_with_duplicate_and_invalid_rows(
    spark, tmp_path, count, dimension, components
):
    vectors = np.random.default_rng(0).normal(size=(count, dimension)).tolist()
    vectors += [vectors[0]] * 20 + [
        vector and vector * dimension for vector in INVALID_VECTORS
    ]
    data_dir = write_embeddings(
        tmp_path, [(key, vector, None) for key, vector in enumerate(vectors)]
    )
    assert_equals_brute_force(spark, data_dir, components)


def test_identical_vectors_yield_no_components(spark, tmp_path):
    assert whitened_embeddings(
        spark, write_embeddings(tmp_path, [(key, [0.1, 0.7], 1) for key in range(3)])
    ).isEmpty()
    assert (
        len(fit_whitening(make_embeddings_df(spark, np.full((7, 2), 0.1))).variances)
        == 0
    )


def test_handles_tied_variances_and_collinear_dimensions(spark):
    corners = np.array(
        [[a, b, c, 5, 0] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    )
    corners[:, 4] = corners[:, 0]
    df = make_embeddings_df(spark, corners)
    model = fit_whitening(df)
    np.testing.assert_allclose(model.variances, [2, 1, 1])
    assert identity_error(df, model) < 1e-14


@pytest.mark.parametrize("kind", ["far integers", "far doubles", "unequal scales"])
def test_whitening_is_numerically_stable_with_large_mean_or_unequal_scales(spark, kind):
    rng = np.random.default_rng(1)
    correlated = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5))
    matrix = {
        "far integers": (9 * correlated).astype(np.int64) + 2**62,
        "far doubles": correlated + 1e12,
        "unequal scales": correlated * [1e-9, 1e9, 1, 1e-4, 1e4],
    }[kind]
    df = make_embeddings_df(spark, matrix).repartition(3)
    whitened = np.array(
        [row["whitened"] for row in records(whiten(df, fit_whitening(df)))]
    )
    np.testing.assert_allclose(
        whitened.T @ whitened / len(matrix), np.eye(5), atol=1e-10
    )


@pytest.mark.parametrize(
    "gap", [0, 7, math.isqrt(2**63), math.isqrt(2**63) + 1, 2**32, 2**32 + 1, 2**61]
)
def test_sums_are_exact_and_deviations_are_null_on_long_overflow(spark, gap):
    df = make_embeddings_df(
        spark, np.array([[2**62, -(2**62) - 1], [2**62 + gap, -(2**62) - 1]])
    ).coalesce(1)
    model = fit_whitening(df)
    assert model.sums == [2**63 + gap, -(2**63) - 2]
    expected = gap**2 if gap**2 < 2**63 else None
    assert [
        row["deviation"] for row in records(whiten(df, model, with_deviation=True))
    ] == [expected] * 2


@pytest.mark.parametrize(
    ("kind", "extreme"), [("FLOAT", 3e38), ("DOUBLE", 1e308), ("LONG", 2**63 - 1)]
)
def test_filters_out_vectors_with_any_invalid_element(spark, kind, extreme):
    invalid_values = [None] if kind == "LONG" else [None, math.nan, math.inf, -math.inf]
    invalid_vectors = [
        [*[1] * index, value, *[1] * (2 - index)]
        for value in invalid_values
        for index in range(3)
    ]
    df = make_df(
        spark,
        f"vec_id LONG, embedding ARRAY<{kind}>",
        enumerate([[extreme, 0, -extreme], None, [], *invalid_vectors]),
    )
    assert_rows(filter_valid_vectors(df).select("vec_id"), [(0,)])


def test_whitening_avoids_shuffle_and_identity_error_detects_drift(spark):
    matrix = np.random.default_rng(2).normal(size=(100, 3))
    model = fit_whitening(make_embeddings_df(spark, matrix), 2)
    drifted_df = make_embeddings_df(spark, 2 * matrix + 7)
    assert "Exchange" not in get_final_plan(whiten(drifted_df, model))
    assert identity_error(drifted_df, model) == pytest.approx(3)


@pytest.mark.parametrize("components", [0, 2, 5])
def test_reconstruction_error_equals_discarded_variance(spark, components):
    matrix = np.random.default_rng(3).normal(size=(200, 5)) * [1, 2, 3, 4, 5] + 9
    df = make_embeddings_df(spark, matrix)
    model = fit_whitening(df, components)
    restored = np.array(
        [row["restored"] for row in records(unwhiten(whiten(df, model), model))]
    )
    discarded_variance = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1][
        components:
    ].sum()
    assert ((restored - matrix) ** 2).sum(axis=1).mean() == pytest.approx(
        discarded_variance, abs=1e-20, rel=1e-12
    )


def test_save_and_load_preserves_whitening_of_unseen_vectors(spark, tmp_path):
    train, unseen = np.random.default_rng(4).integers(99, size=(2, 50, 3)) + 2**62
    model = fit_whitening(make_embeddings_df(spark, train))
    model.save(spark, str(tmp_path / "model"))
    loaded = Whitening.load(spark, str(tmp_path / "model"))
    assert (loaded.count, loaded.sums, list(loaded.explained)) == (
        model.count,
        model.sums,
        list(model.explained),
    )
    assert_rows(
        whiten(make_embeddings_df(spark, unseen), loaded),
        whiten(make_embeddings_df(spark, unseen), model),
    )
