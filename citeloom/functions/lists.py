"""Helpers for tag lists stored as delimited strings in CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.arrays import let
from citeloom.functions.json_values import parse_json
from citeloom.functions.text import empty_to_null, trim_short

LIST_SEPARATOR = "; "

_PLAIN_TAG_PATTERN = "[A-Za-z]++(?: [A-Za-z]++)*+"


def join_list(items: Column | str) -> Column:
    """Join the non-null items in order. Returns null for a null array and ``''`` for an empty one."""
    return F.array_join(items, LIST_SEPARATOR)


def join_sorted_distinct(items: Column) -> Column:
    """Trim, deduplicate and join the non-blank items, sorted case-insensitively. Returns null if none remain."""
    distinct_items = F.array_distinct(
        F.filter(F.transform(items, trim_short), lambda item: item != "")
    )
    keyed_items = F.transform(
        distinct_items,
        lambda item: F.struct(F.lower(item).alias("key"), item.alias("item")),
    )
    return let(join_list(F.sort_array(keyed_items)["item"]), empty_to_null)


def normalize_list(cell: Column) -> Column:
    """Normalize a cell containing a JSON array or items delimited by ``;``, ``,`` or ``|``.

    Bracketed text that is not valid JSON is treated as one item. Most cells contain a single plain tag
    and are returned without splitting. Already joined plain tags only need deduplicating and sorting.
    """
    return (
        F.when(cell.isNull() | cell.rlike(rf"\A{_PLAIN_TAG_PATTERN}\z"), cell)
        .when(
            cell.rlike(
                rf"\A{_PLAIN_TAG_PATTERN}(?:{LIST_SEPARATOR}{_PLAIN_TAG_PATTERN})++\z"
            ),
            _join_sorted_plain_tags(cell),
        )
        .otherwise(join_sorted_distinct(let(trim_short(cell), _parse_list_items)))
    )


def _join_sorted_plain_tags(cell: Column) -> Column:
    """Like :func:`join_sorted_distinct`, but avoids lambdas, which Spark interprets per element."""
    tags = F.array_distinct(
        F.split(F.replace(cell, F.lit(LIST_SEPARATOR), F.lit(";")), ";")
    )
    sort_keys = F.split(F.lower(F.concat_ws(";", tags)), ";")
    return F.concat_ws(
        LIST_SEPARATOR,
        F.sort_array(F.arrays_zip(sort_keys.alias("key"), tags.alias("item")))["item"],
    )


def _parse_list_items(text: Column) -> Column:
    is_bracketed = text.startswith("[") & text.endswith("]")
    return (
        F.when(~is_bracketed, F.split(text, "[;,|]"))
        .when(parse_json(text).isNotNull(), F.from_json(text, "array<string>"))
        .otherwise(F.array(text))
    )
