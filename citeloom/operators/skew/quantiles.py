"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.skew.blocks import GroupSizes
from citeloom.operators.skew.joins import attach
from citeloom.operators.skew.ordering import running_total
from citeloom.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Sequence[float],
    frequency_column: str | None = None,
) -> DataFrame:
    """Return one row per group, with an array of quantiles for each of ``columns``.

    Quantile p of n sorted values is linearly interpolated at position p * (n - 1). Nulls are ignored,
    and an all-null column yields null. Rows are weighted by ``frequency_column`` if given.

    Spark's ``percentile`` holds a group's values in a single task's memory, so it is used only when every
    group is small. Otherwise the values are ranked across tasks, with the same result.
    """
    weight = F.col(frequency_column) if frequency_column else F.lit(1)
    if GroupSizes.measure(df, keys).has_hot_group:
        return _quantiles_by_rank(
            df.withColumn("_weight", weight), keys, columns, fractions
        )
    probabilities = [float(fraction) for fraction in fractions]
    return df.groupBy(*keys).agg(
        *(F.percentile(name, probabilities, weight).alias(name) for name in columns)
    )


def _quantiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fractions: Sequence[float],
) -> DataFrame:
    series_keys = [*keys, "_column"]
    values = F.array(*(F.col(name).cast("double") for name in columns))
    histogram = materialize(
        df.select(*keys, "_weight", F.posexplode(values).alias("_column", "_value"))
        .groupBy(*series_keys, "_value")
        .agg(
            F.sum(
                F.when(F.col("_value").isNotNull(), F.col("_weight")).otherwise(0)
            ).alias("_weight")
        )
    )
    totals = histogram.groupBy(*series_keys).agg(F.sum("_weight").alias("_total"))
    ranked = attach(
        running_total(histogram, series_keys, ["_value"], F.col("_weight"), "_end"),
        totals,
        series_keys,
    )
    quantiles = ranked.groupBy(*series_keys).agg(
        F.when(F.max("_total") > 0, F.array(*map(_interpolate, fractions))).alias(
            "_quantiles"
        )
    )
    return quantiles.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_column") == index, F.col("_quantiles"))).alias(name)
            for index, name in enumerate(columns)
        )
    )


def _interpolate(fraction: float) -> Column:
    """Aggregate one interpolated quantile from histogram rows covering ranks ``_end - _weight`` to ``_end``."""
    position = (F.col("_total") - 1) * float(fraction)

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_end") > rank, F.col("_value")))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    target_rank = F.max(position)
    interpolated = (F.ceil(target_rank) - target_rank) * lower + (
        target_rank - F.floor(target_rank)
    ) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)
