"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A document's *key* is its text with ASCII whitespace removed. The leading bits of the key's hash select a
slot in the *directory*, which points to a *bucket*, so each bucket covers a hash range. While any bucket has
too many keys, the directory doubles and those buckets split (Fagin, Nievergelt, Pippenger and Strong,
"Extendible hashing", 1979). Splitting cannot separate duplicates, so a bucket with many rows or
bytes gets *overflow pages* instead.

Each task owns an equal-sized hash range, and overflow pages go to subsequent tasks. A task resolves hash
collisions by chaining and comparing key bytes. On an overflow page, only the first row for each key
retains its bytes, for comparison across pages. The texts are therefore shuffled once, and a large
duplicate group is spread across all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    expr,
    first,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickflow.llm.columns import WHITESPACE_PATTERN, text_or_empty
from tickflow.llm.rows import repeat_rows, row_key
from tickflow.operators.joins import lookup_join
from tickflow.sources.scratch import materialize, new_scratch_path

# Cap the directory at 2 ** 20 slots to bound its broadcast size. Beyond that, buckets get overflow pages.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored as the Parquet tables ``directory`` and ``entries`` under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_keys: int = 1024,
        page_bytes: int = 32 << 20,
        hash_bits: int = 64,
    ) -> "HashIndex":
        """Build an index of ``docs`` at ``path``, which must be new and defaults to a scratch location.

        A bucket splits when it exceeds ``bucket_keys`` distinct hashes. It gets one page per ``page_bytes``
        of keys or ``4 * bucket_keys`` rows. Reducing ``hash_bits`` lengthens collision chains but does not
        affect the results.
        """
        index = cls(
            docs.sparkSession, path or new_scratch_path(docs.sparkSession, "hash-index")
        )
        keyed_docs = _compute_dedup_keys(docs, hash_bits)
        directory, depth = _build_hash_directory(keyed_docs, bucket_keys, page_bytes)
        directory.write.parquet(f"{index.path}/directory")
        bucketed_docs = keyed_docs.withColumn("slot", _hash_prefix(depth)).join(
            broadcast(index.directory()), "slot"
        )
        _group_within_pages(bucketed_docs, depth).write.parquet(f"{index.path}/entries")
        return index

    def directory(self) -> DataFrame:
        """Return one row per ``slot`` with its ``bucket`` and that bucket's local ``depth`` and ``n_pages``."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        """Return one row per document, indexed by ``bucket``, ``page``, ``hash`` and ``link`` (chain position)."""
        return self.spark.read.parquet(f"{self.path}/entries")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row`` per indexed row.

        For each key, the row with the most code points is kept, with ties broken by smallest ID (nulls
        last). Null, empty and blank texts form one group. Identical rows are all counted, and exactly one
        row per group is marked ``kept``. Empty input gives an empty result.
        """
        entries = self.entries()
        single_page = entries.where("n_pages = 1").withColumn("kept", col("copy") == 1)
        columns = ["row.doc_id", "keep_id", "group_size", "kept", "text_sha256", "row"]
        return single_page.select(columns).union(
            _merge_overflow_pages(entries.where("n_pages > 1")).select(columns)
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group in ``HashIndex.groups`` and preserving all columns."""
    canonical_rows = HashIndex.build(docs).groups().where("kept")
    return repeat_rows(docs, row_key(), canonical_rows.withColumn("copies", lit(1)))


def _compute_dedup_keys(docs: DataFrame, hash_bits: int) -> DataFrame:
    unused_bits = 64 - hash_bits
    return docs.select(
        row_key().alias("row"),
        length(text_or_empty()).alias("n_chars"),
        regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")
        .cast("binary")
        .alias("key"),
    ).withColumn(
        "hash", shiftleft(shiftrightunsigned(xxhash64("key"), unused_bits), unused_bits)
    )


def _hash_prefix(depth: int) -> Column:
    """Return the leading ``depth`` bits of the hash."""
    return shiftrightunsigned("hash", 64 - depth)


def _build_hash_directory(
    keyed_docs: DataFrame, bucket_keys: int, page_bytes: int
) -> tuple[DataFrame, int]:
    """Split overfull buckets, up to ``MAX_DEPTH``, and return the directory and its global depth."""
    size_aggs = [F.sum(name).alias(name) for name in ("n_keys", "n_rows", "n_bytes")]
    max_depth_stats = materialize(
        keyed_docs.groupBy("hash")
        .agg(
            lit(1).alias("n_keys"),
            count("*").alias("n_rows"),
            F.sum(length("key")).alias("n_bytes"),
        )
        .groupBy(shiftleft(_hash_prefix(MAX_DEPTH), 64 - MAX_DEPTH).alias("hash"))
        .agg(*size_aggs)
    )

    # Skip the smaller depths, at which even the average bucket would be overfull.
    n_keys = max_depth_stats.agg(F.sum("n_keys")).first()[0] or 0
    depth = min(max((n_keys // bucket_keys).bit_length(), 1), MAX_DEPTH)
    directory = keyed_docs.sparkSession.range(2**depth).selectExpr(
        "id AS slot", f"{depth} AS depth"
    )
    while True:
        slot_stats = max_depth_stats.groupBy(_hash_prefix(depth).alias("slot")).agg(
            *size_aggs
        )
        overfull_slots = slot_stats.where(col("n_keys") > bucket_keys).selectExpr(
            "slot", "1 AS splits"
        )
        if depth == MAX_DEPTH or overfull_slots.isEmpty():
            break
        directory = directory.join(
            broadcast(overfull_slots), "slot", "left"
        ).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "depth + coalesce(splits, 0) AS depth",
        )
        depth += 1

    by_bucket = Window.partitionBy("bucket")
    required_pages = greatest(
        F.sum("n_rows").over(by_bucket) / (4 * bucket_keys),
        F.sum("n_bytes").over(by_bucket) / page_bytes,
        lit(1),
    )
    directory = (
        directory.withColumn(
            "bucket", expr(f"slot - slot % shiftleft(1, {depth} - depth)")
        )
        .join(broadcast(slot_stats), "slot", "left")
        .select("slot", "bucket", "depth", ceil(required_pages).alias("n_pages"))
    )
    return directory, depth


def _dedup_sort_order() -> list[Column]:
    """Return the sort order for rows sharing a key. The first row is the one to keep."""
    return [-col("n_chars"), col("row.doc_id").isNull(), col("row")]


def _group_within_pages(bucketed_docs: DataFrame, depth: int) -> DataFrame:
    """Repartition by owner task, group each page's rows by key bytes and rank the keys within each hash."""
    n_partitions = int(
        bucketed_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = (
        shiftright(col("bucket") * n_partitions, depth) + col("page")
    ) % n_partitions
    by_key = Window.partitionBy("hash", "owner", "page", "key").orderBy(
        *_dedup_sort_order()
    )
    by_key_unbounded = by_key.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_hash = Window.partitionBy("hash", "owner", "page").orderBy("key")
    return (
        bucketed_docs.withColumn("page", pmod(xxhash64("row"), "n_pages"))
        .withColumn("owner", partition_id.cast("int"))
        .drop("slot", "depth")
        .repartitionById(n_partitions, "owner")
        .withColumns(
            {
                "copy": row_number().over(by_key),
                "keep_id": first("row.doc_id").over(by_key_unbounded),
                "group_size": count("*").over(by_key_unbounded),
            }
        )
        .withColumn("link", dense_rank().over(by_hash))
        .withColumn("text_sha256", sha2("key", 256))
        .withColumn("key", expr("CASE WHEN copy = 1 AND n_pages > 1 THEN key END"))
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups that span overflow pages by comparing one representative row from each page."""
    join_keys = ["page", "hash", "link"]
    first_rows = entries.where("copy = 1")
    merged_groups = first_rows.groupBy("hash", "key").agg(
        F.min(struct(*_dedup_sort_order(), "page")).alias("winner"),
        F.sum("group_size").alias("total"),
    )
    group_lookup = lookup_join(
        first_rows.select(*join_keys, "key"), merged_groups, ["hash", "key"], "page"
    ).drop("key")
    return entries.join(group_lookup, join_keys).withColumns(
        {
            "keep_id": col("winner.row.doc_id"),
            "group_size": col("total"),
            "kept": expr("copy = 1 AND page = winner.page"),
        }
    )
