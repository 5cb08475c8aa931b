"""Detect hot keys, which have too many rows for one task, so that only those keys are salted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, xxhash64

# Caps the broadcast size, at 16 bytes per key. Any key beyond the limit accounts for less than
# 1/100,000 of all rows and is left unsalted.
MAX_HOT_KEYS = 100_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the hash and salt bucket count of the largest keys with more than ``rows_per_bucket`` rows."""
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(ceil(count("*") / rows_per_bucket).alias("_shares"))
        .where("_shares > 1")
        .orderBy(desc("_shares"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_shares``, the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return (
        hashed.join(broadcast(hot_keys), "_key_hash", "left")
        .fillna({"_shares": 1})
        .drop("_key_hash")
    )
