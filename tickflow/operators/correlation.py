"""Find symbols with correlated returns.

Each pair is correlated over its own common minutes, so no index can prune pairs and the cost is
quadratic in the number of symbols. The computation uses matrix products: symbols are hashed into
blocks, and one task per block pair (a *tile*) streams through their returns in two-hour chunks.
Pairs exist only as matrix cells; rows are emitted only for correlated pairs. A task holds six sums
per cell of one tile and processes one strip of rows at a time, so its memory is bounded regardless
of the number of symbols, minutes and correlated pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count

from tickflow.operators.components import connected_components, label_components
from tickflow.operators.joins import lookup_join
from tickflow.operators.returns import compute_minute_returns, pack_returns
from tickflow.sources.scratch import materialize

MIN_CORRELATION = 0.7
MIN_COMMON_MINUTES = 30

# Spark passes a task 10,000 chunks per batch, which takes 14 MB at this chunk length.
_CHUNK_MINUTES = 120
_SYMBOLS_PER_BLOCK = 1000
_SYMBOLS_PER_STRIP = 64

# Exponents of the left and right return in each sum needed to compute a correlation.
_MOMENT_EXPONENTS = [(0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)]

# A variance below this fraction of the mean square is treated as rounding error in a constant series.
_VARIANCE_EPSILON = 1e-12


def correlated_pairs(
    bars: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_common: int = MIN_COMMON_MINUTES,
) -> DataFrame:
    """Return symbol pairs whose returns reach ``min_correlation`` over at least ``min_common`` common minutes."""
    return _map_tiles(
        _build_return_chunks(bars),
        lambda tile: _find_correlated_edges(tile, min_correlation, min_common),
        "symbol_a string, symbol_b string, n_common bigint, correlation double",
    )


def comoving_groups(
    bars: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_common: int = MIN_COMMON_MINUTES,
) -> DataFrame:
    """Assign each symbol that has a return to its connected component in the correlation graph.

    Each tile emits at most one edge per symbol, so a large group is never expanded into all its pairs.
    """
    chunks = _build_return_chunks(bars)
    edges = _map_tiles(
        chunks,
        lambda tile: _find_spanning_edges(
            _find_correlated_edges(tile, min_correlation, min_common)
        ),
        "a string, b string",
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    members = materialize(
        chunks.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .selectExpr("symbol", "coalesce(component, symbol) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "symbol").drop("component")


def _build_return_chunks(bars: DataFrame) -> DataFrame:
    return materialize(pack_returns(compute_minute_returns(bars), _CHUNK_MINUTES))


def _map_tiles(
    chunks: DataFrame,
    tile_func: Callable[[Iterable], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each tile's rows, sorted by time."""
    spark = chunks.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_symbols = chunks.agg(approx_count_distinct("symbol")).first()[0]
    n_blocks = max(
        math.ceil(n_symbols / _SYMBOLS_PER_BLOCK), math.isqrt(2 * parallelism)
    )
    n_partitions = max(
        parallelism, min(n_blocks * (n_blocks + 1) // 2, 20 * parallelism)
    )
    tiled = (
        chunks.selectExpr(
            "*",
            f"pmod(hash(symbol), {n_blocks}) AS block",
            f"explode(sequence(0, {n_blocks - 1})) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
        .repartition(n_partitions, "left_block", "right_block")
        .sortWithinPartitions("left_block", "right_block", "origin")
    )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, tile in groupby(rows, attrgetter("left_block", "right_block")):
            yield from tile_func(tile)

    return tiled.mapInPandas(process_partition, schema)


def _build_power_matrices(
    chunks: list, row_indices: Iterable[int], n_rows: int, slots: np.ndarray
) -> np.ndarray:
    """Build matrices of returns to the powers 0, 1 and 2, with each chunk at its row index and 0 where missing."""
    powers = np.zeros((3, n_rows, len(slots)))
    for row_index, chunk in zip(row_indices, chunks):
        columns = slots.searchsorted(chunk.slots)
        powers[0, row_index][columns] = 1
        powers[1, row_index][columns] = chunk.returns
    powers[2] = powers[1] ** 2
    return powers


def _split_into_strips(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _SYMBOLS_PER_STRIP)
        for start in range(0, n_rows, _SYMBOLS_PER_STRIP)
    ]


def _compute_pair_sums(
    tile: Iterable,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return both blocks' symbols and the ``_MOMENT_EXPONENTS`` sums over each pair's common minutes."""
    left_symbols, right_symbols = {}, {}
    sums = [np.zeros((0, 0)) for _ in _MOMENT_EXPONENTS]
    for _, origin_group in groupby(tile, attrgetter("origin")):
        chunks = list(origin_group)
        slots = np.unique(np.concatenate([chunk.slots for chunk in chunks]))
        left_chunks = [chunk for chunk in chunks if chunk.block == chunk.left_block]
        right_chunks = [chunk for chunk in chunks if chunk.block == chunk.right_block]
        rows = [
            left_symbols.setdefault(chunk.symbol, len(left_symbols))
            for chunk in left_chunks
        ]
        columns = [
            right_symbols.setdefault(chunk.symbol, len(right_symbols))
            for chunk in right_chunks
        ]
        left_powers = _build_power_matrices(
            left_chunks, range(len(rows)), len(rows), slots
        )
        right_powers = _build_power_matrices(
            right_chunks, columns, len(right_symbols), slots
        )
        new_rows = len(left_symbols) - sums[0].shape[0]
        new_columns = len(right_symbols) - sums[0].shape[1]
        for moment_index, (i, j) in enumerate(_MOMENT_EXPONENTS):
            if new_rows or new_columns:
                sums[moment_index] = np.pad(
                    sums[moment_index], [(0, new_rows), (0, new_columns)]
                )
            for strip in _split_into_strips(len(rows)):
                sums[moment_index][rows[strip]] += (
                    left_powers[i, strip] @ right_powers[j].T
                )
    return (
        np.array(list(left_symbols), dtype=object),
        np.array(list(right_symbols), dtype=object),
        sums,
    )


def _find_correlated_edges(
    tile: Iterable, min_correlation: float, min_common: int
) -> Iterator[pd.DataFrame]:
    """Yield the correlated pairs between a tile's two blocks, one strip at a time."""
    left_symbols, right_symbols, sums = _compute_pair_sums(tile)
    is_diagonal_tile = np.array_equal(left_symbols, right_symbols)
    for strip in _split_into_strips(len(left_symbols)):
        n, x, y, xx, yy, xy = (total[strip] for total in sums)
        scaled_var_x = n * xx - x * x
        scaled_var_y = n * yy - y * y
        is_valid = (
            (n >= min_common)
            & (scaled_var_x > _VARIANCE_EPSILON * n * xx)
            & (scaled_var_y > _VARIANCE_EPSILON * n * yy)
        )
        correlation = (n * xy - x * y) / np.sqrt(
            np.where(is_valid, scaled_var_x * scaled_var_y, 1)
        )
        is_correlated = is_valid & (correlation >= min_correlation)
        rows, columns = np.nonzero(
            np.triu(is_correlated, 1 + strip.start)
            if is_diagonal_tile
            else is_correlated
        )
        left = left_symbols[strip][rows]
        right = right_symbols[columns]
        yield pd.DataFrame(
            {
                "symbol_a": np.minimum(left, right),
                "symbol_b": np.maximum(left, right),
                "n_common": n[rows, columns].astype(np.int64),
                "correlation": np.minimum(correlation[rows, columns], 1),
            }
        )


def _find_spanning_edges(
    edge_batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Reduce ``edge_batches`` to at most one edge per symbol, preserving the connected components."""
    symbols = roots = np.array([], dtype=object)
    for batch in edge_batches:
        codes, symbols = pd.factorize(
            np.concatenate([symbols, batch["symbol_a"], roots, batch["symbol_b"]])
        )
        roots = symbols[label_components(len(symbols), *codes.reshape(2, -1))]
    yield pd.DataFrame({"a": symbols, "b": roots})[symbols != roots]
