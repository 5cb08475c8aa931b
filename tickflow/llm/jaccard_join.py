"""Exact Jaccard self-join on word shingles using count-vector R-trees, returning groups or pairs.

Each task finds the similar pairs in one *tile* of documents with an R-tree (see ``count_tree``). This
module ensures that every similar pair shares a tile, without shuffling the text of non-candidates:

1. Sets of similar size hash their shingles into more parts than the maximum symmetric difference of two
   similar sets. A similar pair therefore matches exactly in some parts, and each part's hash is a
   *signature* of the set (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
   similarity joins", 2015).
2. Spare parts are added, so each set can drop that many of its most frequent signatures. This filters out
   boilerplate, and with it nearly all documents that have no match.
3. Signatures with the same minimum document id form a *block*. Small blocks are packed into tiles.
4. A block too large for a tile is first hash-partitioned into chunks twice, which connects its near
   duplicates in linear time. Documents outside its largest component are then compared with all others,
   one pair of chunks at a time.

Only the last step can be superlinear, which happens when many documents fall just below the threshold.
Thresholds far below 0.8 still give exact results, but make the signatures much less selective.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickflow.llm.count_tree import (
    N_GROUPS,
    find_similarity_components,
    find_similar_set_pairs,
)
from tickflow.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, split_batches
from tickflow.llm.rows import (
    repeat_rows,
    row_key,
    filter_by_doc_ids,
    materialize_and_clean_shuffle,
)
from tickflow.llm.shingles import distinct, hash_lowercase_words, hash_ngrams, mix64
from tickflow.operators.components import connected_components
from tickflow.operators.joins import lookup_join

# Maximum set size of each size class. A pair is matched in the class of its smaller set.
_SIZE_CLASS_BOUNDS = np.unique(np.ceil(1.25 ** np.arange(100))).astype(np.int64)

# A signature is hot once this many documents share it with another in their batch of a few hundred.
# Hot signatures are broadcast, so their number is capped. Which ones are selected does not affect results.
_HOT_SIGNATURE_MIN_REPEATS = 16
_MAX_HOT_SIGNATURES = 200_000

_SKETCH_SCHEMA = "row struct<doc_id: long, version: long>, n_shingles long, digest long, repeated array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle yields
    one shingle, and a text without words yields none. Shingles are compared by 64-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def parts_by_class(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and spare part counts for each size class."""
        max_difference = (
            _SIZE_CLASS_BOUNDS
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.numerator
        )
        n_spare = (max_difference + 3) // 4
        return max_difference + 1 + n_spare, n_spare

    def sets(self, texts: pa.Array) -> Ragged:
        return distinct(
            hash_ngrams(
                hash_lowercase_words(Ragged.of_bytes(texts))[0], self.shingle_words
            )
        )


def find_similar_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_load: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``row`` for each input row.

    ``component_id`` is the minimum id in the document's connected component of the similarity graph.
    Texts without words match nothing. Neither do rows with a null id, whose component is null. Rows sharing
    an id form one node with the edges of all their texts. Each task gets about ``tile_load`` shingles.
    """
    sketches = materialize_and_clean_shuffle(_compute_sketches(docs, config))
    members = materialize_and_clean_shuffle(_assign_blocks(docs, sketches, config))
    texts = materialize_and_clean_shuffle(filter_by_doc_ids(docs, members))
    large_blocks, n_tiles = _plan_tiles(members, tile_load)

    components = connected_components(
        _find_edges(
            _assign_initial_tiles(members, large_blocks, n_tiles), texts, config
        )
    )
    if not large_blocks.isEmpty():
        large_block_docs = lookup_join(
            members, large_blocks, ["block"], "doc_id", "semi"
        )
        tiles = materialize_and_clean_shuffle(
            _assign_remaining_tiles(
                _add_component_labels(large_block_docs, components), tile_load
            )
        )
        if not (
            edges := materialize_and_clean_shuffle(_find_edges(tiles, texts, config))
        ).isEmpty():
            components = connected_components(edges.union(components))

    labelled = _add_component_labels(
        sketches.select("row.doc_id", "n_shingles", "row"), components
    )
    return labelled.selectExpr("doc_id", "n_shingles", "label AS component_id", "row")


class SimilarPairs(NamedTuple):
    """``pairs`` holds ``(a, b, jaccard)`` for representatives ``a < b``; ``membership`` maps ``doc_id`` to ``representative``."""

    pairs: DataFrame
    membership: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_load: int = 400_000,
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Identical sets are represented by their minimum id.

    Rows with a null id or no words are ignored. If an id has several texts, a pair gets their maximum
    similarity. Near duplicates produce quadratically many pairs; ``find_similar_groups`` avoids that cost.
    """
    sketches = materialize_and_clean_shuffle(_compute_sketches(docs, config)).where(
        "row.doc_id IS NOT NULL AND n_shingles > 0"
    )
    min_ids = sketches.groupBy("digest", "n_shingles").agg(
        F.min("row.doc_id").alias("representative")
    )
    membership = lookup_join(sketches, min_ids, ["digest", "n_shingles"], "row")
    representatives = min_ids.selectExpr("representative AS doc_id", "digest")
    members = materialize_and_clean_shuffle(
        _assign_blocks(docs, sketches, config).join(
            representatives, ["doc_id", "digest"]
        )
    )
    large_blocks, n_tiles = _plan_tiles(members, tile_load)
    small_block_docs, large_block_docs = (
        lookup_join(members, large_blocks, ["block"], "doc_id", how)
        for how in ("anti", "semi")
    )
    tiles = _assign_initial_tiles(small_block_docs, large_blocks, n_tiles).union(
        _assign_remaining_tiles(
            large_block_docs.withColumn("label", col("doc_id")), tile_load
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, jaccard = find_similar_set_pairs(
            config.sets(tile["text"]), config.ratio
        )
        a, b = np.sort(
            tile["doc_id"].to_numpy()[np.stack([left_idx, right_idx])], axis=0
        )
        return pa.table({"a": a, "b": b, "jaccard": jaccard}).filter(a != b)

    tile_pairs = _group_by_tile(tiles, filter_by_doc_ids(docs, members)).applyInArrow(
        join_tile, "a long, b long, jaccard double"
    )
    pairs = tile_pairs.groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))
    return SimilarPairs(pairs, membership.select("row.doc_id", "representative"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``find_similar_groups``, with all its columns.

    Rows with a null id or no words are kept. A duplicated row is kept at most once.
    """
    representatives = find_similar_groups(docs, config).where("doc_id <=> component_id")
    return repeat_rows(
        docs, row_key(), representatives.groupBy("row").agg(lit(1).alias("copies"))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, set digest, and the signatures ``repeated`` within its batch."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = config.sets(batch["text"])
            signatures, _ = _compute_signatures(sets, config)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "n_shingles": sets.lengths,
                    "digest": sets.sum_of(sets.values, np.uint64).view(np.int64),
                    "repeated": signatures.where(
                        pd.Index(signatures.values).duplicated(keep=False)
                    ).to_lists(),
                }
            )

    return docs.select(row_key().alias("row"), "text").mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _compute_signatures(
    sets: Ragged, config: SimilarityConfig
) -> tuple[Ragged, np.ndarray]:
    """Return each set's signatures for every size class it could match in, and the class of each signature."""
    min_match_size = -(
        -sets.lengths * config.ratio.numerator // config.ratio.denominator
    )
    min_class, max_class = np.searchsorted(
        _SIZE_CLASS_BOUNDS, [min_match_size, sets.lengths]
    )
    n_classes = np.where(sets.lengths > 0, max_class - min_class + 1, 0)
    size_class = concat_ranges(min_class, n_classes)
    n_parts = config.parts_by_class()[0][size_class]

    shingles = sets.take(np.repeat(np.arange(len(sets)), n_classes))
    part_offsets = lengths_to_offsets(n_parts)
    high_bits = (shingles.values >> np.uint64(33)).astype(np.int64)
    part_idx = np.repeat(part_offsets[:-1], shingles.lengths) + (
        high_bits * np.repeat(n_parts, shingles.lengths) >> 31
    )
    signatures = mix64(concat_ranges(size_class << 40, n_parts).astype(np.uint64))
    np.add.at(signatures, part_idx, shingles.values)
    return Ragged(
        signatures.view(np.int64), part_offsets[lengths_to_offsets(n_classes)]
    ), np.repeat(size_class, n_parts)


def _assign_blocks(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(block, doc_id, digest, load)`` rows such that any two similar documents share a block.

    Signatures are numerous, so they are never materialized and are shuffled only once. Hot signatures are
    salted in that shuffle: they are known to be frequent, and any document with one can supply its block id.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures, size_classes = _compute_signatures(
                config.sets(batch["text"]), config
            )
            doc_ids = batch["doc_id"].take(signatures.owners)
            yield pa.record_batch(
                {
                    "signature": signatures.values,
                    "doc_id": doc_ids,
                    "size_class": size_classes,
                }
            )

    hot_signatures = materialize_and_clean_shuffle(
        sketches.where("row.doc_id IS NOT NULL")
        .select("row.doc_id", explode("repeated").alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("n_repeats"), F.min("doc_id").alias("hot_block"))
        .where(col("n_repeats") >= _HOT_SIGNATURE_MIN_REPEATS)
        .orderBy(desc("n_repeats"), "signature")
        .limit(_MAX_HOT_SIGNATURES)
    )
    signature_window = Window.partitionBy("signature", "salt")
    frequency_key = struct(
        col("n_repeats").isNotNull(), coalesce("n_repeats", "n"), "signature"
    )
    frequency_window = Window.partitionBy("doc_id", "size_class").orderBy(
        frequency_key.desc()
    )
    n_spare = get(
        lit(config.parts_by_class()[1].tolist()), col("size_class").cast("int")
    )
    # A document's load is its shingle count plus the length of its count vector.
    loads = sketches.select(
        "row.doc_id", "digest", (col("n_shingles") + N_GROUPS).alias("load")
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .select(col("doc_id").cast("long"), "text")
        .mapInArrow(emit_signatures, "signature long, doc_id long, size_class long")
        .join(broadcast(hot_signatures), "signature", "left")
        .selectExpr(
            "signature",
            "doc_id",
            "size_class",
            "if(n_repeats IS NULL, 0, doc_id) AS salt",
        )
        .withColumns(
            {
                "n": count("*").over(signature_window),
                "block": F.min("doc_id").over(signature_window),
            }
        )
        .join(broadcast(hot_signatures), "signature", "left")
        .where("n > 1 OR n_repeats IS NOT NULL")
        .repartition("doc_id")
        .withColumn("place", dense_rank().over(frequency_window))
        .where(col("place") > n_spare)
        .selectExpr("coalesce(hot_block, block) AS block", "doc_id")
        .distinct()
        .join(loads.repartition("doc_id").distinct(), "doc_id")
    )


def _plan_tiles(members: DataFrame, tile_load: int) -> tuple[DataFrame, int]:
    """Return the blocks too large for one tile, with their ``n_chunks``, and the tile count for the other blocks."""
    blocks = members.groupBy("block").agg(
        ceil(F.sum("load") / tile_load).alias("n_chunks")
    )
    total_load = members.agg(F.sum("load")).first()[0] or 1
    return materialize_and_clean_shuffle(blocks.where("n_chunks > 1")), math.ceil(
        2 * total_load / tile_load
    )


def _assign_initial_tiles(
    members: DataFrame, large_blocks: DataFrame, n_tiles: int
) -> DataFrame:
    """Return ``(tile, doc_id, label)`` rows, keeping small blocks whole and hash-partitioning large ones twice."""
    chunk = pmod(xxhash64("block", "deal", "doc_id"), "n_chunks")
    small_block_tile = pmod(xxhash64("block"), lit(n_tiles))
    return (
        lookup_join(members, large_blocks, ["block"], "doc_id", "left")
        .withColumn(
            "deal", expr("explode(if(n_chunks IS NULL, array(0), array(1, 2)))")
        )
        .withColumn(
            "tile",
            when(col("deal") == 0, small_block_tile).otherwise(
                xxhash64("block", "deal", chunk)
            ),
        )
        .selectExpr("tile", "doc_id", "doc_id AS label")
    )


def _assign_remaining_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign tiles so that any two distinct sets in a block share one, unless both are in its largest component.

    That component uses chunks -1, -2 and so on, and the other documents use chunks from 0 up. A tile is a
    pair of chunks, at least one of which is non-negative.
    """
    distinct_sets = materialize_and_clean_shuffle(
        members.groupBy("block", "label", "digest", "load").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    chunk_counts = (
        distinct_sets.groupBy("block", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("block")
        .agg(
            F.max(struct("load", "label"))["label"].alias("main"),
            ceil(2 * F.max("load") / tile_load).alias("n_main"),
            ceil(2 * (F.sum("load") - F.max("load")) / tile_load).alias("n_other"),
        )
        .where("n_other > 0")
    )
    chunk_expr = "if(label = main, -1 - pmod(xxhash64(doc_id), n_main), pmod(xxhash64(doc_id), n_other))"
    return (
        lookup_join(distinct_sets, chunk_counts, ["block"], "doc_id")
        .withColumn("chunk", expr(chunk_expr))
        .withColumn(
            "partner", expr("explode(sequence(if(chunk < 0, 0, -n_main), n_other - 1))")
        )
        .selectExpr(
            "xxhash64(block, least(chunk, partner), greatest(chunk, partner)) AS tile",
            "doc_id",
            "label",
        )
    )


def _find_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return just enough ``(a, b)`` edges between labels to connect all similar documents within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        min_labels = find_similarity_components(
            config.sets(tile["text"]), labels, config.ratio
        )
        return pa.table({"a": labels, "b": min_labels}).filter(labels != min_labels)

    return _group_by_tile(tiles, texts).applyInArrow(join_tile, "a long, b long")


def _group_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    distinct_assignments = tiles.repartition("doc_id").distinct()
    return distinct_assignments.join(texts, "doc_id").groupBy("tile")


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the minimum id of each document's component as its ``label``."""
    min_ids = components.groupBy("component").agg(F.min("node").alias("label"))
    labels = lookup_join(components, min_ids, ["component"], "node").selectExpr(
        "node AS doc_id", "label"
    )
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
