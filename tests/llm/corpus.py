"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "content",
    "copies",
    "place",
    "key",
    "hash",
    "size",
    "start",
    "score",
    "kept",
    "label",
    "rank",
    "version",
    "block",
    "words",
    "lines",
    "fresh",
    "ids",
    "n_tokens",
    "sections",
    "n_chars",
    "a.b",
)

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "den",
    "el",
    "fa",
    "gor",
    "hin",
    "is",
    "lo",
    "mé",
    "nu",
    "or",
    "pa",
    "ri",
    "tü",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words with random punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, blanks, unusual characters, long text, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "no\xa0break\u2028line \x00 \x1c \x85 😀 日本語 É"),
        (9006, generate_text(9006, 30_000)),
        (9007, "x" * 3000),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9008, 40)),
        (9009, generate_text(1, 30)),
        (9009, generate_text(2, 30)),
        (None, generate_text(9010, 50)),
        (None, None),
        (-(2**63), generate_text(9011, 25)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding every column in ``CONFLICTING_COLUMN_NAMES``."""
    columns = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table)
        .select("*", *extra_columns)
        .repartition(n_partitions)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
