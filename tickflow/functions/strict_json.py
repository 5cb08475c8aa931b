"""Strict JSON parsing that accepts exactly one complete value.

By default, ``from_json`` ignores text after the first value, accepts a single object where an array
is expected, and returns the same all-null struct for malformed input as for ``{}``. Parsing the text as
the first element of a two-element array detects all three cases. The second element is a random sentinel,
so input that closes the array early cannot be mistaken for a single value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tickflow.functions import ColumnOrName

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_SENTINEL = secrets.token_hex(8)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity"


def parse_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse ``text`` as JSON; return null unless it is exactly one complete value matching ``schema``.

    A struct field of the wrong type becomes null without affecting the other fields. The schema's first
    leaf must be a string.
    """
    sentinel_json, sentinel_path = _build_sentinel(schema)

    def unwrap_if_valid(pair: Column) -> Column:
        sentinel = get(pair, 1)
        for segment in sentinel_path:
            sentinel = (
                get(sentinel, segment)
                if isinstance(segment, int)
                else sentinel[segment]
            )
        return when(sentinel == _SENTINEL, pair[0])

    pair = from_json(
        concat(lit("["), text, lit(f",{sentinel_json}]")), ArrayType(schema), _OPTIONS
    )
    return transform(array(pair), unwrap_if_valid)[0]


def _build_sentinel(schema: DataType) -> tuple[str, list[int | str]]:
    """Return JSON matching ``schema`` that contains only the sentinel, along with the path to the sentinel."""
    if isinstance(schema, StringType):
        return f'"{_SENTINEL}"', []
    if isinstance(schema, ArrayType):
        inner_json, path = _build_sentinel(schema.elementType)
        return f"[{inner_json}]", [0, *path]
    if isinstance(schema, MapType | StructType):
        name, data_type = (
            ("", schema.valueType)
            if isinstance(schema, MapType)
            else (schema[0].name, schema[0].dataType)
        )
        inner_json, path = _build_sentinel(data_type)
        return f'{{"{name}":{inner_json}}}', [name, *path]
    raise TypeError(
        f"the first leaf of the schema is {schema.simpleString()}, not string"
    )


def may_be_number(parsed: Column) -> Column:
    """Return whether a string field may have been an unquoted number. Spark reformats ``7.50`` and quotes ``NaN``."""
    return parsed.rlike(rf'\A"?(?:{_NUMBER_PATTERN})"?\z')


def quote_numbers(text: ColumnOrName, field_name: str) -> Column:
    """Quote the numeric values of ``field_name`` in JSON ``text`` to preserve their original formatting."""
    return regexp_replace(
        text, rf'("{field_name}"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])', '$1"$2"'
    )


def preserve_number_literal(parsed: Column, text: Column, field_name: str) -> Column:
    """Return the ``parsed`` string field, restoring its original literal from JSON ``text`` if it was a number."""
    reparsed = from_json(
        quote_numbers(text, field_name), f"`{field_name}` string", _OPTIONS
    )[field_name]
    return when(may_be_number(parsed), reparsed).otherwise(parsed)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, for use as a top-level column in a ``select``.

    The optimizer would otherwise inline an expensive parse into every downstream filter that references it.
    """
    return explode(array(value))
