"""Array helpers that keep per-row work linear.

Spark re-evaluates an expression at every reference inside a lambda or a pushed-down filter.
Wrapping it in a single-element array binds it to a variable instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream expressions."""
    return F.explode(F.array(value))


def explode_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return a generator that yields ``value`` if it satisfies ``condition`` and otherwise drops the row."""
    return F.explode(F.filter(F.array(value), lambda bound: condition(bound)))


def slice_with_padding(items: Column, offset: Column, length: Column) -> Column:
    """Return ``length`` items from the zero-based ``offset``, padding with nulls past the end of the array.

    Avoids Spark's ``slice``, which copies the whole array first when used inside a lambda.
    """
    return F.transform(
        F.array_repeat(offset, length), lambda start, index: F.get(items, start + index)
    )


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def array_max_by_key(items: Column, key: str) -> Column:
    """Return the maximum struct for each key, sorted by key. ``key`` must be the first struct field."""

    def keep_last_per_key(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: ~item[key].eqNullSafe(
                F.get(sorted_items, index + 1)[key]
            ),
        )

    return let(F.sort_array(items), keep_last_per_key)
