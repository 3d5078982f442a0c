"""Eigendecomposition of a scatter matrix via its pivoted Cholesky factor.

Follows Veselic and Hari, "A note on a one-sided Jacobi algorithm" (1989). Rotating the columns of a factor ``G``
leaves ``G @ G.T`` unchanged. Once the columns are orthogonal, their directions are its eigenvectors and
their squared norms its eigenvalues. Small eigenvalues keep their relative accuracy even when the dimensions
differ widely in scale.
"""

from collections.abc import Iterator

import numpy as np

_MAX_SWEEPS = 60


def eigendecompose(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero eigenvalues in descending order, and their unit eigenvectors as columns.

    ``noise_floor`` is the per-dimension scatter attributable to rounding error. Signs are chosen so that each
    eigenvector's largest-magnitude entry is positive.
    """
    columns = orthogonalize_columns(pivoted_cholesky_factor(scatter, noise_floor))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in columns.T])
    return norms[order] ** 2, (columns * signs / norms)[:, order]


def pivoted_cholesky_factor(scatter: np.ndarray, noise_floor: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor of ``scatter`` with as many columns as its rank, triangular with rows in pivot order.

    Each step pivots on the dimension with the largest residual scatter, until none exceeds its ``noise_floor``.
    """
    factor = np.zeros(scatter.shape)
    residual = scatter.diagonal().astype(np.float64)
    is_active = np.ones(len(scatter), bool)
    for step in range(len(scatter)):
        candidates = np.where(is_active & (residual > noise_floor), residual, 0)
        if not candidates.any():
            return factor[:, :step]
        pivot = candidates.argmax()
        column = scatter[:, pivot] - factor[:, :step] @ factor[pivot, :step]
        factor[is_active, step] = column[is_active] / np.sqrt(column[pivot])
        residual -= factor[:, step] ** 2
        is_active[pivot] = False
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision."""
    columns = factor.T.copy()
    tolerance = np.finfo(np.float64).eps * max(4, np.sqrt(len(factor)))
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError("The rotations did not settle.")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of ``count`` indices, in rounds of disjoint pairs that can be rotated together."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left_indices = indices[: len(indices) // 2]
        right_indices = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left_indices, right_indices) < count
        yield left_indices[in_bounds], right_indices[in_bounds]
        indices = np.concatenate([indices[:1], np.roll(indices[1:], 1)])


def _apply_jacobi_rotations(
    columns: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    tolerance: float,
) -> int:
    """Orthogonalize each pair in place using the smaller angle, and return how many pairs exceeded ``tolerance``.

    Even tiny rotations are applied, because they determine a small column's entries in large-scale dimensions.
    """
    left = columns[left_indices]
    right = columns[right_indices]
    left_norm_sq = np.vecdot(left, left)
    right_norm_sq = np.vecdot(right, right)
    dot_product = np.vecdot(left, right)
    norm_sq_diff = right_norm_sq - left_norm_sq
    angle = (
        np.arctan2(
            2 * dot_product * np.copysign(1, norm_sq_diff), np.abs(norm_sq_diff)
        )[:, None]
        / 2
    )
    columns[left_indices] = np.cos(angle) * left - np.sin(angle) * right
    columns[right_indices] = np.sin(angle) * left + np.cos(angle) * right
    return int(
        (
            np.abs(dot_product)
            > tolerance * np.sqrt(left_norm_sq) * np.sqrt(right_norm_sq)
        ).sum()
    )
