"""Numeric parsing for text edited by hand or in spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import SPACE, regexp_extract_or_null

_DECIMAL_PATTERN = rf"\A{SPACE}*+([+-]?[0-9]++)(?:\.[0-9]++)?{SPACE}*+\z"
_PAGE_RANGE_PATTERN = (
    rf"\A{SPACE}*+([0-9]{{1,18}}){SPACE}*+-{SPACE}*+([0-9]{{1,18}}){SPACE}*+\z"
)


def coerce_integer(cell: Column, data_type: str = "bigint") -> Column:
    """Return the integer part of a decimal string (``2013.9`` gives 2013), or null on invalid input or overflow."""
    return regexp_extract_or_null(cell, _DECIMAL_PATTERN).try_cast(data_type)


def page_count(page_range: Column) -> Column:
    """Count the pages in a range such as ``10 - 19``, or return null if it is reversed or malformed."""
    first, last = (
        regexp_extract_or_null(page_range, _PAGE_RANGE_PATTERN, group).cast("bigint")
        for group in (1, 2)
    )
    return F.when(last >= first, last - first + 1)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
