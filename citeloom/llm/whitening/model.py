"""Fit, apply and evaluate a PCA whitening model on a vector column."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from citeloom.llm.columns import with_struct_fields
from citeloom.llm.model_files import load_model, save_model
from citeloom.llm.vectors import make_matrix_udf
from citeloom.llm.whitening.moments import centred_scatter, column_sums
from citeloom.llm.whitening.spectrum import eigendecompose

# A dimension is treated as linearly dependent if its residual is less than this fraction of its scatter.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    Attributes:
        origin: A point near the mean, in the vectors' own type, so that subtracting it adds no rounding error.
        offset: The mean relative to ``origin``.
        components: Unit eigenvectors of the covariance matrix, as columns.
        variances: The corresponding eigenvalues, in descending order. The covariance is normalised by ``count``.
        total_variance: The trace of the covariance matrix.
    """

    count: int
    sums: list[int] | list[float]
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.origin - self.offset) @ (
            self.components / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each integer row's squared distance from the mean times ``count`` squared, masking int64 overflows.

        Integer arithmetic gives the low 64 bits of each result, and a floating-point estimate detects overflow.
        """
        centred = vectors - self.origin
        remainders = np.array(
            [
                total - self.count * int(origin_value)
                for total, origin_value in zip(self.sums, self.origin)
            ]
        )
        diffs = self.count * centred - remainders
        approx_diffs = float(self.count) * centred - remainders
        low_bits = np.einsum("ij,ij->i", diffs, diffs)
        return np.ma.array(
            low_bits,
            mask=(low_bits < 0) | (np.vecdot(approx_diffs, approx_diffs) > 1.5 * 2**63),
        )

    def restore(self, whitened: np.ndarray) -> np.ndarray:
        """Invert :meth:`project`, reconstructing each row from the mean and the retained components."""
        return (
            whitened @ (self.components * np.sqrt(self.variances)).T
            + self.offset
            + self.origin
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later vectors and search queries map to the same space."""
        arrays = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        save_model(
            spark,
            path,
            {name: value for name, value in vars(self).items() if name not in arrays},
            **arrays
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        metadata, arrays = load_model(spark, path)
        return cls(**metadata, **arrays)


def fit_whitening(
    df: DataFrame, num_components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit the top ``num_components`` components on the output of :func:`citeloom.llm.vectors.filter_valid_vectors`.

    Zero-variance directions cannot be scaled to unit variance and are dropped. There are therefore fewer components
    than distinct vectors, and none if the input is empty or all vectors are equal. Duplicate rows are all counted.
    Repeated eigenvalues get orthogonal components in their shared eigenspace. The input is scanned twice, and the
    driver collects only aggregates, the largest being the scatter matrix.
    """
    count, sums = column_sums(df, vector_col)
    origin = np.array(
        [
            (total + count // 2) // count if isinstance(total, int) else total / count
            for total in sums
        ]
    )
    scatter = centred_scatter(df, vector_col, origin)
    noise_floor = _LINEAR_DEPENDENCE_TOLERANCE * (
        scatter.matrix.diagonal() + count * scatter.offset**2
    )
    eigenvalues, eigenvectors = eigendecompose(scatter.matrix, noise_floor)
    variances = eigenvalues[:num_components] / max(count, 1)
    total_variance = scatter.matrix.trace() / max(count, 1)
    return Whitening(
        count,
        sums,
        origin,
        scatter.offset,
        eigenvectors[:, :num_components],
        variances,
        total_variance,
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    with_deviation: bool = False,
) -> DataFrame:
    """Add a ``whitened`` column: each vector centred, projected onto the components and scaled to unit variance.

    For integer vectors, ``with_deviation`` adds the exact ``deviation`` in the same pass; see :meth:`Whitening.deviations`.
    """

    def whiten_batch(vectors: np.ndarray) -> dict:
        fields = {"whitened": model.project(vectors)}
        return (
            fields | {"deviation": model.deviations(vectors)}
            if with_deviation
            else fields
        )

    schema = "whitened ARRAY<DOUBLE>" + (", deviation LONG" if with_deviation else "")
    return with_struct_fields(df, make_matrix_udf(whiten_batch, schema)(vector_col))


def unwhiten(
    df: DataFrame, model: Whitening, whitened_col: str = "whitened"
) -> DataFrame:
    """Add a ``restored`` column: each whitened vector mapped back to the original space, without the dropped components."""
    restore_udf = make_matrix_udf(
        lambda vectors: {"restored": model.restore(vectors)}, "restored ARRAY<DOUBLE>"
    )
    return with_struct_fields(df, restore_udf(whitened_col))


def identity_error(
    df: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 with no components.

    It is measured on the whitened vectors themselves, so it shows rounding error on training data and drift on new data.
    """
    num_components = len(model.variances)
    scatter = centred_scatter(df, vector_col, np.zeros(num_components), model.project)
    return float(
        np.abs(scatter.matrix / max(scatter.count, 1) - np.eye(num_components)).max(
            initial=0
        )
    )
