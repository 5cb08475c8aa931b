"""Normalise user-entered symbols and decode symbols from message keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    octet_length,
    split,
    transform,
    translate,
    try_validate_utf8,
    upper,
    when,
)

from tickflow.functions import ColumnOrName, as_column

# Unicode has no whitespace above the ideographic space, U+3000.
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def normal_form(symbol: ColumnOrName) -> Column:
    """Trim surrounding whitespace and convert the symbol to upper case."""
    trimmed = btrim(symbol, lit(_WHITE_SPACE))
    # Avoid upper for ASCII: its first call on each executor takes seconds to load the Unicode case tables.
    is_ascii = octet_length(trimmed) == length(trimmed)
    return when(
        is_ascii, translate(trimmed, ascii_lowercase, ascii_uppercase)
    ).otherwise(upper(trimmed))


def parse_watchlist(watchlist: ColumnOrName) -> Column:
    """Split a comma-separated watchlist into distinct, normalised, non-blank symbols."""
    entries = transform(split(watchlist, ","), normal_form)
    return array_distinct(array_remove(entries, ""))


def key_or_empty(key: ColumnOrName) -> Column:
    """Coalesce a null message key to empty bytes, since brokers treat both as "no key"."""
    return coalesce(key, lit(b""))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string; return null if they aren't valid UTF-8."""
    return try_validate_utf8(as_column(data).cast("string"))


def decode_key(key: ColumnOrName) -> Column:
    """Decode a message key to a string; return null if it is missing, empty or not valid UTF-8."""
    return nullif(decode_utf8(key), lit(""))
