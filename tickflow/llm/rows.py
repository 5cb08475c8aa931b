"""Join keys, sampling and filtering for document tables that may contain null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tickflow.llm.columns import text_or_empty
from tickflow.session import temporary_settings
from tickflow.sources.scratch import materialize

_MAX_BITMAP_WORDS = 1 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null join key ``(doc_id, version)`` that distinguishes texts with the same id."""
    version = xxhash64(text_or_empty(), *extra_cols)
    # Match the key's type when read back from Parquet. A cast in the join would cause an extra shuffle.
    return struct("doc_id", version).cast("struct<doc_id: long, version: long>")


def repeat_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """For each ``(row, copies)`` in ``copy_counts``, emit that many copies of the ``docs`` row with that ``key``.

    Rows that share a key are deduplicated to the one whose non-text columns sort first as JSON. Partial
    aggregation also does this before the shuffle, so a heavily duplicated row does not become a hot key.
    """
    tiebreaker = to_json(col("content").dropFields("text"))
    return (
        docs.select(key.alias("row"), struct("*").alias("content"))
        .groupBy("row")
        .agg(min_by("content", tiebreaker).alias("content"))
        .join(copy_counts.select("row", "copies").where("copies > 0"), "row")
        .select("content", explode(array_repeat(lit(0), col("copies").cast("int"))))
        .select("content.*")
    )


def filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents whose id is in ``doc_ids``.

    A broadcast bitmap of hashed ids prefilters the scan, so few non-matching texts are shuffled. Its size
    is capped; a very large id set only lets more false positives through to the exact join.
    """
    distinct_ids = doc_ids.select("doc_id").distinct()
    n_words = min(doc_ids.count() // 2 + 1, _MAX_BITMAP_WORDS)
    word = pmod(xxhash64("doc_id"), lit(n_words)).alias("word")
    bit = expr("shiftleft(1L, hash(doc_id) & 63)")
    bitmap = distinct_ids.groupBy(word).agg(bit_or(bit).alias("bits"))
    texts = docs.select(col("doc_id").cast("long"), "text")
    candidates = (
        texts.select("*", word)
        .join(broadcast(bitmap), "word")
        .where(col("bits").bitwiseAND(bit) != 0)
    )
    # Use an inner join because Spark would push a semi join below the bitmap filter.
    return candidates.select("doc_id", "text").join(distinct_ids, "doc_id")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hashes, prefiltering by a threshold so no task sorts many more."""
    row_hash = xxhash64(*df.columns)
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(max_rows)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately delete its shuffle files, which will not be read again."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
