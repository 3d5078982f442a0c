"""Helpers for validating vector columns and converting them to and from NumPy matrices."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def filter_valid_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Keep rows whose vector is non-null, contains only finite values, and has the expected dimension.

    The expected dimension is the most common non-zero length among finite vectors. Ties go to the greater length.
    """
    length = F.array_size(vector_col)
    infinity = F.lit(math.inf).cast("float")
    # NaN sorts above infinity, and array_contains returns null if there is no match and an element is null.
    finite_df = df.where(
        (length > 0)
        & (F.array_max(vector_col) < infinity)
        & ~F.array_contains(vector_col, -infinity)
    )
    length_counts_df = finite_df.groupBy(length.alias("length")).count()
    return finite_df.where(
        length
        == length_counts_df.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    )


def quantize_to_grid(
    vector_col: Column | str, scale: int, zero_point: int = 0
) -> Column:
    """Quantize each component ``x`` to the long ``floor(scale * x) + zero_point``."""
    return F.transform(
        vector_col, lambda value: F.floor(value.cast("double") * scale) + zero_point
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def make_matrix_udf(
    batch_fn: Callable[[np.ndarray], Mapping[str, np.ndarray]], schema: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that maps a vector column to a struct column with ``schema``.

    ``batch_fn`` takes a batch of vectors as a matrix and returns, for each field, one scalar or array per vector.
    Masked scalars become null.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(output_schema)

    def transform_batch(vectors: pa.Array) -> pa.Array:
        fields = batch_fn(as_matrix(vectors))
        arrays = [
            as_vectors(values) if values.ndim > 1 else pa.array(values)
            for values in fields.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(fields)).cast(row_type)

    return F.arrow_udf(transform_batch, output_schema)
