"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled and concatenated, once per epoch. That word stream is truncated at the
source's target and split into fixed-size *blocks*, of which only the last may be shorter. The mixture is a
sequence of *slots*, one per block. Slots are ranked by the fractional part of their index times the golden
ratio. Each source gets a contiguous range with one rank per block, and its ``r``-th slot holds its ``r``-th
block. Every source, however small, therefore meets its target to the word, and in any run of slots, such as
a training batch, each source is within a few blocks of its overall share.

Offsets are prefix sums computed per bucket (the ``lane`` column), so no task sorts a whole source. Only the
sources table, which has one row per source, is sorted in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickflow.llm.columns import WORD_PATTERN, count_matches, text_or_empty
from tickflow.llm.rows import repeat_rows, row_key
from tickflow.operators.joins import lookup_join
from tickflow.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
_N_BUCKETS = 4096
_SLOTS_PER_BUCKET = 4096
_GRID_CELLS = 1024

# The default block size is one training sequence, reduced as needed for a small corpus to fill the minimum
# number of slots. Block size controls how finely sources are interleaved, not which words are sampled.
_MAX_BLOCK_WORDS = 2048
_MIN_SLOTS = 100_000


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan.

    Each row of ``pieces`` places ``n_words`` words of ``doc_id``, starting at ``first_word``, into ``slot``
    at ``slot_offset``. ``tape`` holds each input row's word offset within its source.
    """

    tape: DataFrame
    pieces: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``row`` per input row."""
        join_keys = ["source_key", "start", "size"]
        sampled_words = self.pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.tape.join(sampled_words, join_keys, "left").selectExpr(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "row",
        )


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the word count of ``docs``, which must also have a ``source`` column.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is instead cycled over the sources in
    code point order, nulls last. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed to the other sources by weight. ``block_words`` only affects the order.

    Null is treated as a separate source. Texts without words are never sampled. Duplicate rows and rows
    with a null id are treated as ordinary documents. The plan depends on ``seed`` but not on partitioning.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1, and budget_share at least 0")
    doc_sizes = materialize(
        docs.select(
            _row_key().alias("row"),
            _source_key().alias("source_key"),
            count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    )
    (total_words,) = sources.agg(coalesce(F.sum("quota"), lit(0))).first()
    block_words = block_words or min(
        max(total_words // _MIN_SLOTS, 1), _MAX_BLOCK_WORDS
    )

    shuffle_key = xxhash64(lit(seed), "row")
    bucketed = doc_sizes.withColumn("lane", pmod(shuffle_key, lit(_N_BUCKETS)))
    doc_offsets = _add_exclusive_prefix_sum(
        bucketed, "start", col("size"), [shuffle_key, col("row")]
    )
    targets = sources.select("source_key", "source_size", "target", "quota")
    doc_layout = materialize(lookup_join(doc_offsets, targets, ["source_key"], "row"))

    slots = _schedule_blocks(sources, block_words)
    return Mixture(
        doc_layout,
        _split_into_blocks(doc_layout, max_epochs, block_words).join(
            slots, ["source_key", "block"]
        ),
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as many times as ``plan_mixture`` samples it.

    Texts are never truncated: the document at a source's cutoff is included if at least half of it is sampled.
    """
    sampled_words = (
        plan_mixture(docs, weights, **options)
        .pieces.groupBy("row", "size")
        .agg(F.sum("n_words").alias("n"))
    )
    return repeat_rows(
        docs,
        _row_key(),
        sampled_words.selectExpr("row", "(2 * n + size) DIV (2 * size) AS copies"),
    )


def _source_key() -> Column:
    """Encode ``source`` as a null-safe join key that sorts nulls last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _row_key() -> Column:
    return row_key(_source_key())


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        keys = lit(["-" if source is None else f"+{source}" for source in weights])
        return coalesce(
            try_element_at(map_from_arrays(keys, lit(values)), "source_key"), lit(0.0)
        )
    return get(
        lit(values), (row_number().over(Window.orderBy("source_key")) - 1) % len(values)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and its ``quota``, the target rounded to whole words preserving the total.

    Uses water-filling: sources reach their cap in order of cap / weight. Assuming that only the preceding
    sources are capped gives a level (words per unit weight) that is never too high, and is exact for one source.
    """
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    source_window = Window.orderBy("source_key")
    cap_window = Window.orderBy(try_divide("cap", "weight"), "source_key")
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    capped_words = F.sum("cap").over(cap_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn(
            "cap", when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
        )
        .withColumn("level", try_divide(budget - capped_words, uncapped_weight))
        .withColumn(
            "target",
            least(
                col("cap").cast("double"),
                F.max("level").over(global_window) * col("weight"),
            ),
        )
        .withColumn(
            "carried",
            F.round(F.sum(col("target") % 1).over(source_window)).cast("long"),
        )
        .withColumn(
            "quota",
            floor("target")
            + col("carried")
            - lag("carried", default=0).over(source_window),
        )
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a source and ``block`` to each ``slot``. Binning the ranks turns the range join into an equi-join."""
    sources = sources.where("quota > 0").withColumn(
        "n_blocks", expr(f"(quota - 1) DIV {block_words} + 1")
    )
    n_sources, n_slots = sources.agg(
        count("*"), coalesce(F.sum("n_blocks"), lit(0))
    ).first()
    cell_size = n_slots // max(n_sources, _GRID_CELLS) + 1
    rank_ranges = (
        sources.withColumn("high", F.sum("n_blocks").over(Window.orderBy("source_key")))
        .selectExpr("source_key", "high - n_blocks AS low", "high")
        .withColumn(
            "cell",
            explode(expr(f"sequence(low DIV {cell_size}, (high - 1) DIV {cell_size})")),
        )
    )
    points = (
        sources.sparkSession.range(n_slots)
        .select(
            col("id").alias("slot"),
            (col("id") * _GOLDEN_RATIO_CONJUGATE % 1).alias("point"),
        )
        .withColumn("lane", floor(col("point") * _N_BUCKETS))
    )
    ranked = _add_exclusive_prefix_sum(
        points, "rank", lit(1), [col("point"), col("slot")], within=()
    )
    slots = (
        lookup_join(
            ranked.withColumn("cell", expr(f"rank DIV {cell_size}")),
            rank_ranges,
            ["cell"],
            "slot",
        )
        .where("low <= rank AND rank < high")
        .selectExpr("slot", "source_key", f"slot DIV {_SLOTS_PER_BUCKET} AS lane")
    )
    return _add_exclusive_prefix_sum(slots, "block", lit(1), [col("slot")])


def _split_into_blocks(
    doc_layout: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Explode each document into one row per epoch and overlapping block, up to its source's quota."""
    blocks_expr = f"sequence(position DIV {block_words}, (stop - 1) DIV {block_words})"
    piece_start = greatest("position", col("block") * block_words)
    piece_end = least("stop", (col("block") + 1) * block_words)
    return (
        doc_layout.where("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("position", expr("epoch * source_size + start"))
        .where("position < quota")
        .withColumn("stop", expr("least(position + size, quota)"))
        .withColumn("block", explode(expr(blocks_expr)))
        .withColumns(
            {
                "doc_id": col("row.doc_id"),
                "slot_offset": piece_start % block_words,
                "first_word": piece_start - col("position"),
                "n_words": piece_end - piece_start,
            }
        )
        .drop("position", "stop", "source_size", "target", "quota")
    )


def _add_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: list[Column],
    within: Sequence[str] = ("source_key",),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows ``within`` each group, ordered by ``lane`` and ``order_by``."""
    bucket_keys = [*within, "lane"]
    bucket_end = F.sum("in_lane").over(Window.partitionBy(*within).orderBy("lane"))
    bucket_offsets = (
        df.groupBy(bucket_keys)
        .agg(F.sum(value).alias("in_lane"))
        .select(*bucket_keys, (bucket_end - col("in_lane")).alias("lane_start"))
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("lane_start") + F.sum(value).over(running_window) - value
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(output_col, prefix_sum)
        .drop("lane", "lane_start")
    )
