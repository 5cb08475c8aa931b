"""Shared column expressions for text and arrays. All run inside the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(
    array_col: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix sums of an array. Stride doubling costs O(n log n) instead of O(n^2)."""

    def add_shifted(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: add(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(array_col.cast("array<long>"), scan)
