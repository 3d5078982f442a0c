"""Helpers for adding result columns to DataFrames with arbitrary existing column names."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(value.cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add each of its fields as a column."""
    temp = temp_column_name()
    computed = df.withColumn(temp, evaluate_once(struct_col))
    return computed.withColumns(
        {name: F.col(temp)[name] for name in computed.schema[temp].dataType.names}
    ).drop(temp)


def join_lookup(
    df: DataFrame, lookup: DataFrame, output_col: str, **join_keys: Column
) -> DataFrame:
    """Left-join ``lookup`` on null-safe ``join_keys``, adding the matching row (or null) as struct ``output_col``.

    ``lookup`` must come from :func:`citeloom.workspace.materialize_lookup`. Either it is then broadcast, or
    both sides are read directly from a shuffle, so adaptive query execution (AQE) can split skewed keys.
    """
    packed = lookup.select(F.struct("*").alias(output_col))
    return df.join(
        packed,
        [key.eqNullSafe(F.col(output_col)[name]) for name, key in join_keys.items()],
        "left",
    )
