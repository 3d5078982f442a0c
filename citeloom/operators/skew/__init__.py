"""Joins, ordering and quantiles that handle data skew, where one key has a large share of the rows."""

from citeloom.operators.skew.blocks import repartition_in_order
from citeloom.operators.skew.joins import attach
from citeloom.operators.skew.ordering import number_rows, running_total, with_neighbours
from citeloom.operators.skew.quantiles import exact_quantiles
from citeloom.operators.skew.top import (
    first_large_per_group,
    first_per_group,
    top_per_group,
)

__all__ = [
    "attach",
    "exact_quantiles",
    "first_large_per_group",
    "first_per_group",
    "number_rows",
    "repartition_in_order",
    "running_total",
    "top_per_group",
    "with_neighbours",
]
