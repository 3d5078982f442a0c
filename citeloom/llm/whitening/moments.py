"""Compute the sums and scatter matrix of a vector column. Each takes one scan and shuffles only partial aggregates."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from citeloom.llm.vectors import as_matrix

_VectorTransform = Callable[[np.ndarray], np.ndarray]


class Scatter(NamedTuple):
    """The scatter matrix of ``count`` vectors about their mean. ``offset`` is the mean relative to the centring origin."""

    count: int
    offset: np.ndarray
    matrix: np.ndarray


def column_sums(df: DataFrame, vector_col: str) -> tuple[int, list[int] | list[float]]:
    """Return the vector count and per-dimension sums. Integer sums are exact at any size."""
    is_exact = isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    )
    schema = f"dimension LONG, vectors LONG, total {'DECIMAL(38, 0)' if is_exact else 'DOUBLE'}"
    partial_sums_df = df.select(vector_col).mapInArrow(
        partial(_partition_sums, is_exact), schema
    )
    sum_rows = sorted(
        partial_sums_df.groupBy("dimension").sum("vectors", "total").collect()
    )
    return (sum_rows[0][1] if sum_rows else 0), [
        int(total) if is_exact else total for _, _, total in sum_rows
    ]


def _partition_sums(
    is_exact: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's count and sums. Integers are summed in 32-bit halves to avoid overflow within a batch."""
    count, totals = 0, 0
    for batch in batches:
        vectors = as_matrix(batch.column(0))
        count = count + len(batch)
        if is_exact:
            int64_vectors = vectors.astype(np.int64, copy=False)
            high, low = (
                half.sum(axis=0).astype(object)
                for half in (int64_vectors >> 32, int64_vectors & 0xFFFFFFFF)
            )
            totals += (high << 32) + low
        else:
            totals += vectors.sum(axis=0, dtype=np.float64)
    if count:
        totals_array = pa.array(totals, pa.decimal128(38) if is_exact else pa.float64())
        yield pa.record_batch(
            {
                "dimension": np.arange(len(totals_array)),
                "vectors": [count] * len(totals_array),
                "total": totals_array,
            }
        )


def centred_scatter(
    df: DataFrame,
    vector_col: str,
    origin: np.ndarray,
    mapping: _VectorTransform = np.asarray,
) -> Scatter:
    """Compute the scatter matrix of the vectors after applying ``mapping``, given an ``origin`` close to their mean.

    Vectors are centred on the origin before multiplication. The residual mean is accumulated in the same pass
    and subtracted at the end, which avoids catastrophic cancellation when the mean is large relative to the spread.
    """
    partial_products_df = df.select(vector_col).mapInArrow(
        partial(_partition_cross_products, origin, mapping),
        "row LONG, col LONG, product DOUBLE",
    )
    products_table = (
        partial_products_df.groupBy("row", "col").agg(F.sum("product")).toArrow()
    )
    row, col, product = (column.to_numpy() for column in products_table.columns)
    products = np.zeros((len(origin) + 1, len(origin) + 1))
    products[row, col] = products[col, row] = product
    count = int(products[-1, -1])
    offset = products[-1, :-1] / max(count, 1)
    return Scatter(count, offset, products[:-1, :-1] - count * np.outer(offset, offset))


def _partition_cross_products(
    origin: np.ndarray, mapping: _VectorTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's summed cross products. An appended column of ones also captures the sums and the count."""
    products = np.zeros((len(origin) + 1, len(origin) + 1))
    for batch in batches:
        centred = np.ones((len(batch), len(origin) + 1))
        centred[:, :-1] = mapping(as_matrix(batch.column(0))) - origin
        products += centred.T @ centred
    row, col = np.nonzero(np.triu(products))
    yield pa.record_batch({"row": row, "col": col, "product": products[row, col]})
