"""Strict, type-aware JSON parsing and canonical serialization.

``from_json`` coerces numbers to strings and ignores trailing text. API responses must be
validated against their actual JSON types, so they are parsed as ``VARIANT`` values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from citeloom.functions.arrays import let

_END_SENTINEL = "citeloom:end-of-text"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_SEPARATOR_PATTERN = rf'\G(?:{_JSON_STRING_PATTERN}|[^",:]++)*+[,:]'

# Cases where a VARIANT round trip is not canonical: it loses precision on integers over 38 digits,
# sorts characters above U+FFFF before U+E000, escapes control characters in uppercase hex, and
# needs a second round trip to produce a stable format for numbers with an exponent.
_OVERSIZED_INTEGER_PATTERN = r"(?<![0-9.eE+-])-?[1-9][0-9]{38,}+(?![.eE])"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_EDGE_CASE_PATTERN = rf"\\u(?:00[01]|[dD])|{_NON_BMP_PATTERN}|[0-9](?:[0-9]{{38}}|[eE][+-]?[0-9]++\s*+[,\]}}])"
_ESCAPE_MARKER = "\uffff"
_HEX_BACKSLASH = r"\u005c"


def parse_json(text: Column) -> Column:
    """Parse ``text`` as a ``VARIANT``, or return null unless it contains exactly one JSON value.

    Spark stops parsing after the first value. Parsing ``[text, sentinel]`` forces it to consume the whole input.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def cast_variant(value: Column, schema: str) -> Column:
    """Cast a ``VARIANT`` to ``schema``. Any part that cannot be cast becomes null."""
    return F.try_variant_get(value, "$", schema)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", cast_variant(value, "string"))


def json_integer(value: Column) -> Column:
    """Return the value of a JSON integer, or null for any other type, including ``1.0`` and ``"1"``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", cast_variant(value, "bigint"))


def parse_json_record(text: Column, schema: str, output_schema: str) -> Column:
    """Parse a JSON object using ``schema`` and return a struct with the field names of ``output_schema``.

    Array items are parsed individually because Spark discards the whole array if one item is not an object.
    """
    fields = StructType.fromDDL(schema)
    item_types = {
        field.name: field.dataType.elementType
        for field in fields
        if isinstance(field.dataType, ArrayType)
    }
    string_array_fields = {
        name: StructField(name, ArrayType(StringType())) for name in item_types
    }

    def parse_items(record: Column, name: str) -> Column:
        return F.transform(
            record[name], lambda item: F.from_json(item, item_types[name])
        )

    def parse_array_fields(record: Column) -> Column:
        return F.struct(
            *(
                parse_items(record, name) if name in item_types else record[name]
                for name in fields.names
            )
        )

    raw_record = F.from_json(
        text,
        StructType([string_array_fields.get(field.name, field) for field in fields]),
    )
    return F.when(
        text.isNotNull(),
        let(raw_record, parse_array_fields).cast(f"STRUCT<{output_schema}>"),
    )


def json_key_count(value: Column) -> Column:
    """Return the number of distinct keys in a JSON object, or 0 for any other value."""
    return F.coalesce(
        F.array_size(F.map_keys(cast_variant(value, "map<string, string>"))), F.lit(0)
    )


def canonical_json(text: Column, value: Column) -> Column:
    """Serialize a non-empty JSON object in canonical form, or return null for any other value.

    Equal objects produce identical strings: keys are sorted by code point at every depth, one space
    follows each comma and colon, and non-ASCII characters are left unescaped. ``value`` must be the
    result of calling :func:`parse_json` on ``text``.
    """
    compact = F.when(
        text.rlike(_EDGE_CASE_PATTERN), _compact_json_edge_cases(text)
    ).otherwise(F.to_json(value))
    return F.when(
        json_key_count(value) > 0,
        F.regexp_replace(compact, _UP_TO_SEPARATOR_PATTERN, "$0 "),
    )


def _compact_json_edge_cases(text: Column) -> Column:
    """Return compact JSON for rare inputs that need escape markers to survive a ``VARIANT`` round trip."""
    escaped = _hex_escape_backslashes(text)
    escaped = F.regexp_replace(
        escaped, rf"{_NON_BMP_PATTERN}|\\u[dD][89abAB]..\\u[dD]", f"{_ESCAPE_MARKER}$0"
    )
    escaped = F.regexp_replace(
        escaped,
        rf'\G((?:{_JSON_STRING_PATTERN}|(?!{_OVERSIZED_INTEGER_PATTERN})[^"])*+)({_OVERSIZED_INTEGER_PATTERN})',
        f'$1"{_ESCAPE_MARKER}$2"',
    )
    compact = let(
        _compact_json(escaped),
        lambda first_pass: _hex_escape_backslashes(
            F.coalesce(_compact_json(first_pass), first_pass)
        ),
    )
    compact = F.regexp_replace(
        compact,
        rf'{_ESCAPE_MARKER}({_NON_BMP_PATTERN})|"{_ESCAPE_MARKER}(-?[0-9]{{39,}})"',
        "$1$2",
    )
    for digit in "ABCDEF":
        compact = F.regexp_replace(compact, rf"(?<=\\u00[01]){digit}", digit.lower())
    return F.replace(compact, F.lit(_HEX_BACKSLASH), F.lit("\\\\"))


def _compact_json(text: Column) -> Column:
    return F.to_json(F.try_parse_json(text))


def _hex_escape_backslashes(text: Column) -> Column:
    """Hex-encode escaped backslashes so that every remaining backslash starts an escape sequence."""
    return F.replace(text, F.lit("\\\\"), F.lit(_HEX_BACKSLASH))
