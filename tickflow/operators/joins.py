"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, pmod, xxhash64

from tickflow.functions import ColumnOrName
from tickflow.operators.hot_keys import MAX_HOT_KEYS, find_hot_keys, with_salt_counts
from tickflow.sources.scratch import materialize

logger = logging.getLogger(__name__)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, using an inner, left, semi or anti join.

    The lookup is broadcast if it fits the session's broadcast threshold. Spark overestimates the size
    of joins and aggregates, so a lookup that appears too large is first materialized and measured.
    If it still exceeds the threshold, this falls back to ``salted_join``.
    """
    if _fits_broadcast(lookup) or _fits_broadcast(lookup := materialize(lookup)):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
    rows_per_share: int = 100_000,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` into buckets of about ``rows_per_share`` rows.

    The salt is a hash of ``spread_by``, which should be unique within a key, and the key's ``lookup``
    rows are replicated to every bucket. Counting the keys takes an extra pass over ``df``.
    """
    hot_keys = materialize(find_hot_keys(df, keys, rows_per_share))
    if hot_keys.count() == MAX_HOT_KEYS:
        logger.warning(
            "only the %d largest of the hot keys of %s are split",
            MAX_HOT_KEYS,
            list(keys),
        )
    # Equal keys produce the same hash only if they have the same type.
    lookup = lookup.withColumns(
        {name: col(name).cast(dict(df.dtypes)[name]) for name in keys}
    )
    salt = pmod(xxhash64(spread_by), "_shares")
    all_salts = expr("sequence(0, _shares - 1)")
    salted = with_salt_counts(df, keys, hot_keys).withColumn("_share", salt)
    replicated = with_salt_counts(lookup, keys, hot_keys).withColumn(
        "_share", explode(all_salts)
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_share"], how)
        .drop("_share")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of ``table`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold
