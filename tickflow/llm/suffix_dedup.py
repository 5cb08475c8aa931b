"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a substring of ``min_bytes`` bytes. The corpus is sharded by content to co-locate all occurrences
of a window, so the per-shard suffix arrays give exactly the same result as a single global suffix array:

1. Split texts into segments whose windows share an anchor (see ``anchors``). Only the anchors are shuffled
   at this stage. A segment with a unique anchor cannot contain duplicates, so it skips steps 2 to 4.
2. Extract and segment the remaining passages, keeping only the earliest of identical copies so that
   duplicates do not create hot keys. If an anchor still has too many segments, re-split them with longer anchors.
3. Trim segments to the windows whose hash repeats within their anchor, since the larger the corpus, the more
   segments share an anchor without sharing a window. Hashes only rule out matches and never confirm them.
4. Sort the suffixes of the trimmed segments, one shard per task (see ``induced_sorting``). Adjacent suffixes
   whose common prefix spans a full window start with the same window; the earliest is its first occurrence.
5. Remove from each text the bytes covered by any window that is not a first occurrence.
"""

import math
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from tickflow.llm.anchors import split_into_segments, flag_candidate_duplicates
from tickflow.llm.columns import text_or_empty
from tickflow.llm.induced_sorting import iter_sorted_suffixes
from tickflow.llm.ragged import (
    Ragged,
    flag_run_starts,
    split_batches,
    make_struct_list_array,
)
from tickflow.llm.rows import materialize_and_clean_shuffle
from tickflow.llm.spill import SpillSpace, SpillBuffer
from tickflow.operators.hot_keys import find_hot_keys, with_salt_counts
from tickflow.sources.folders import Folder
from tickflow.sources.scratch import get_shared_folder

# An anchor is a hot key if its segments would exceed roughly this fraction of a shard.
_MAX_ANCHOR_SHARE = 0.01

# Prefilter batch size, small enough for the window hashes to fit in the CPU cache.
_SCREENED_BYTES = 1 << 18

# A text is keyed by its id and a content hash. Null ids are replaced with this value.
_MAX_ID = 2**63 - 1
_TEXT_KEY = ["rank", "version"]
_POSITION_DTYPE = np.dtype(
    [("rank", np.int64), ("version", np.int64), ("start", np.int64)]
)
_POSITION_SCHEMA = "rank long, version long, start long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 8 << 20,
    space: SpillSpace | None = None,
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.

    A byte is removed if it lies in a ``min_bytes`` window that also starts earlier, either in a document with
    a smaller id or in the same text. Matches never cross documents, but may overlap or split a character.
    Nothing is removed from null, empty or short texts. Null ids sort last. Different texts with the same id
    are ordered by content hash. Duplicate rows count as one occurrence and all get the same result.

    Shards are roughly ``shard_bytes`` in size and spill to the shared folder if it is locally mounted.
    On other storage, pass ``space`` if shards may not fit in memory.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("rank"),
        xxhash64(text_or_empty()).alias("version"),
        text_or_empty().cast("binary").alias("text"),
    )
    anchor_bytes = max(min_bytes // 24 * 8, 8)
    unique_ranges_df = materialize_and_clean_shuffle(
        _collect_ranges_per_text(
            _find_unique_anchor_windows(texts, min_bytes, anchor_bytes)
        )
    )
    candidates_df = materialize_and_clean_shuffle(
        _deduplicate_passages(
            texts.join(unique_ranges_df, _TEXT_KEY, "left"), min_bytes
        )
    )
    max_per_anchor = max(int(_MAX_ANCHOR_SHARE * shard_bytes / min_bytes), 1)
    segments_df = _build_balanced_segments(
        candidates_df, min_bytes, anchor_bytes, max_per_anchor
    )
    prefiltered_df = materialize_and_clean_shuffle(
        _prefilter_windows(_partition_by_anchor(segments_df, shard_bytes), min_bytes)
    )

    find_first_windows = partial(
        _first_windows,
        window=min_bytes,
        space=space or _get_shared_spill_space(docs.sparkSession),
    )
    first_occurrences_df = (
        _keep_first_occurrence(
            _partition_by_anchor(prefiltered_df.where("n_bytes > 0"), shard_bytes),
            "anchor",
            "text",
        )
        .sortWithinPartitions(*_TEXT_KEY, "start")
        .mapInArrow(find_first_windows, f"{_POSITION_SCHEMA}, end long")
        .unionByName(
            prefiltered_df.where("n_bytes = 0").select(*_POSITION_DTYPE.names, "end")
        )
    )
    first_occurrences_df = materialize_and_clean_shuffle(
        _collect_ranges_per_text(first_occurrences_df)
    ).withColumnRenamed("fresh", "firsts")
    non_duplicate_ranges = concat(
        *[coalesce(name, array()) for name in ("fresh", "firsts")]
    )
    joined_df = texts.join(unique_ranges_df, _TEXT_KEY, "left").join(
        first_occurrences_df, _TEXT_KEY, "left"
    )
    remove_spans = partial(_remove_duplicate_spans, window=min_bytes)
    return joined_df.select(
        "doc_id", "text", non_duplicate_ranges.alias("fresh")
    ).mapInArrow(remove_spans, _RESULT_SCHEMA)


def _get_shared_spill_space(spark: SparkSession) -> SpillSpace:
    location = urlparse(Folder(spark, get_shared_folder(spark)).uri())
    return SpillSpace(unquote(location.path) if location.scheme == "file" else None)


def _collect_ranges_per_text(windows_df: DataFrame) -> DataFrame:
    """Collect each text's ranges of window starts into the ``fresh`` array, packing each range into one long."""
    packed_df = windows_df.select(
        *_TEXT_KEY, (shiftleft("start", 32) + col("end") - col("start")).alias("range")
    )
    return (
        packed_df.repartition(*_TEXT_KEY)
        .groupBy(_TEXT_KEY)
        .agg(collect_list("range").alias("fresh"))
    )


def _find_unique_anchor_windows(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the ``[start, end)`` ranges of windows whose anchor occurs exactly once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = split_into_segments(
                Ragged.of_bytes(batch["text"]), window, anchor_bytes
            )
            columns = {
                "start": segments.start,
                "n_windows": segments.n_windows,
                "anchor": segments.anchor,
                "times": 1 + segments.recurs,
            }
            yield pa.record_batch(_take_text_keys(batch, segments.row) | columns)

    return (
        texts.drop("doc_id")
        .mapInArrow(
            extract_anchors,
            f"{_POSITION_SCHEMA}, n_windows long, anchor long, times long",
        )
        .groupBy("anchor")
        .agg(
            F.sum("times").alias("times"),
            *[F.max(name).alias(name) for name in (*_TEXT_KEY, "start", "n_windows")],
        )
        .where("times = 1")
        .withColumn("end", expr("start + n_windows"))
    )


def _build_balanced_segments(
    passages_df: DataFrame, window: int, anchor_bytes: int, max_per_anchor: int
) -> DataFrame:
    """Split passages into distinct segments, recursively using longer anchors for hot keys to avoid skew.

    Recursion stops at the latest when the anchor spans the full window, since windows sharing it are then identical.
    """
    segments_df = materialize_and_clean_shuffle(
        _deduplicate_segments(passages_df, window, anchor_bytes)
    )
    if (
        anchor_bytes == window
        or (
            hot_keys_df := materialize_and_clean_shuffle(
                find_hot_keys(segments_df, ["anchor"], max_per_anchor)
            )
        ).isEmpty()
    ):
        return segments_df
    salt_counts_df = with_salt_counts(segments_df, ["anchor"], hot_keys_df)
    skewed_df = salt_counts_df.where("_shares > 1")
    next_anchor_bytes = window - (window - anchor_bytes) // 3
    balanced_df = salt_counts_df.where("_shares = 1").drop("_shares")
    return balanced_df.unionByName(
        _build_balanced_segments(skewed_df, window, next_anchor_bytes, max_per_anchor)
    )


def _deduplicate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages formed by runs of windows outside ``fresh``, keeping the first occurrence of each."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_texts = Ragged.of_bytes(batch["text"])
            rows, starts, ends = _complement_window_ranges(
                batch_texts, batch["fresh"], window
            )
            passages = batch_texts.cut(starts, ends - starts + window - 1).to_binary()
            yield pa.record_batch(
                _take_text_keys(batch, rows)
                | {"start": starts - batch_texts.offsets[rows], "text": passages}
            )

    passages_df = texts.select(*_TEXT_KEY, "text", "fresh").mapInArrow(
        extract_passages, f"{_POSITION_SCHEMA}, text binary"
    )
    return _keep_first_occurrence(
        passages_df, xxhash64("text").alias("digest"), "text"
    ).drop("digest")


def _deduplicate_segments(
    passages_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split passages into segments, keeping the first occurrence of each."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = Ragged.of_bytes(batch["text"])
            segments = split_into_segments(texts, window, anchor_bytes)
            columns = {
                "start": batch["start"].to_numpy()[segments.row] + segments.start,
                "anchor": segments.anchor,
                "recurs": segments.recurs,
                "text": texts.cut(
                    texts.offsets[segments.row] + segments.start,
                    segments.n_windows + window - 1,
                ).to_binary(),
            }
            yield pa.record_batch(_take_text_keys(batch, segments.row) | columns)

    segments_df = passages_df.select(*_POSITION_DTYPE.names, "text").mapInArrow(
        extract_segments,
        f"{_POSITION_SCHEMA}, anchor long, recurs boolean, text binary",
    )
    return _keep_first_occurrence(segments_df, "anchor", "recurs", "text").withColumn(
        "n_bytes", length("text")
    )


def _keep_first_occurrence(df: DataFrame, *keys: Column | str) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(
        F.min(struct(*_POSITION_DTYPE.names)).alias("earliest")
    )
    return grouped_df.select("*", "earliest.*").drop("earliest")


def _partition_by_anchor(segments_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition segments by anchor, targeting roughly ``shard_bytes`` per partition."""
    n_shards = math.ceil(
        (segments_df.agg(F.sum("n_bytes")).first()[0] or 1) / shard_bytes
    )
    return segments_df.repartition(
        max(n_shards, segments_df.sparkSession.sparkContext.defaultParallelism),
        "anchor",
    )


def _prefilter_windows(segments_df: DataFrame, window: int) -> DataFrame:
    """Return all segment windows as ``[start, end)`` ranges, with empty ``text`` where duplicates are ruled out."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            texts = Ragged.of_bytes(batch["text"])
            is_group_start = flag_run_starts(batch["anchor"].to_numpy())
            n_windows = texts.lengths - window + 1
            has_repeated_anchor = ~(
                is_group_start & np.roll(is_group_start, -1)
            ) | batch["recurs"].to_numpy(zero_copy_only=False)
            is_candidate = Ragged.of_lengths(
                np.repeat(has_repeated_anchor, n_windows), n_windows
            )
            is_candidate.values[np.flatnonzero(is_candidate.values)] = (
                flag_candidate_duplicates(
                    texts.take(np.flatnonzero(has_repeated_anchor)), window
                )
            )

            run_starts = np.union1d(
                is_candidate.offsets[:-1],
                np.flatnonzero(flag_run_starts(is_candidate.values)),
            )
            rows = np.searchsorted(is_candidate.offsets, run_starts, "right") - 1
            relative_starts = run_starts - is_candidate.offsets[rows]
            counts = np.diff(run_starts, append=len(is_candidate.values))
            starts = batch["start"].to_numpy()[rows] + relative_starts
            n_bytes = (counts + window - 1) * is_candidate.values[run_starts]
            columns = {
                "start": starts,
                "end": starts + counts,
                "anchor": batch["anchor"].take(rows),
                "text": texts.cut(
                    texts.offsets[rows] + relative_starts, n_bytes
                ).to_binary(),
                "n_bytes": n_bytes,
            }
            yield pa.record_batch(_take_text_keys(batch, rows) | columns)

    schema = f"{_POSITION_SCHEMA}, end long, anchor long, text binary, n_bytes long"
    return segments_df.sortWithinPartitions("anchor").mapInArrow(
        prefilter_batches, schema
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches, never splitting an anchor across batches."""
    pending = []
    for batch in split_batches(batches, _SCREENED_BYTES):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_group_start = np.flatnonzero(
            flag_run_starts(combined["anchor"].to_numpy())
        )[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def _first_windows(
    batches: Iterator[pa.RecordBatch], window: int, space: SpillSpace
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of first-occurrence windows in a shard. Segments must be sorted by corpus position."""
    text, has_full_window, segment_offsets, source_positions = (
        SpillBuffer(space, dtype)
        for dtype in (np.uint8, bool, np.int64, _POSITION_DTYPE)
    )
    segment_offsets.append([0])
    for batch in batches:
        segments = Ragged.of_bytes(batch["text"])
        segment_offsets.append(len(text.content) + segments.offsets[1:])
        text.append(segments.values)
        has_full_window.append(
            np.arange(len(segments.values)) + window
            <= np.repeat(segments.offsets[1:], segments.lengths)
        )
        source_positions.append(
            np.rec.fromarrays(
                [batch[name].to_numpy() for name in _POSITION_DTYPE.names],
                dtype=_POSITION_DTYPE,
            )
        )

    # A chunk's last group of equal windows may continue in the next chunk, so carry over its earliest position.
    sentinel = pending_earliest = len(text.content)
    is_first = space.zeros(sentinel + 1, bool)
    for positions, lcps in iter_sorted_suffixes(text.content, window, space):
        candidates = np.append(
            pending_earliest,
            np.where(has_full_window.content[positions], positions, sentinel),
        )
        earliest = np.minimum.reduceat(
            candidates, np.flatnonzero(np.append(True, lcps < window))
        )
        is_first[earliest[:-1]], pending_earliest = True, earliest[-1]
    is_first[pending_earliest] = True

    for chunk in space.chunks(0, len(source_positions.content)):
        offsets = segment_offsets.content[chunk.start : chunk.stop + 1]
        run_bounds = offsets[0] + np.flatnonzero(
            np.diff(is_first[offsets[0] : offsets[-1]], prepend=False)
        )
        segment_indices = np.searchsorted(offsets, run_bounds[::2], "right") - 1
        segment_positions = source_positions.content[chunk][segment_indices]
        shift = segment_positions["start"] - offsets[segment_indices]
        keys = {
            name: np.ascontiguousarray(segment_positions[name]) for name in _TEXT_KEY
        }
        yield pa.record_batch(
            keys | {"start": run_bounds[::2] + shift, "end": run_bounds[1::2] + shift}
        )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Ragged.of_bytes(batch["text"])
        rows, starts, ends = _complement_window_ranges(texts, batch["fresh"], window)
        ends = ends + window - 1
        is_span_start = flag_run_starts(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        spans = Ragged(ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1)))
        shift = texts.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "removed": make_struct_list_array(
                    spans.offsets, start=starts - shift, end=ends - shift
                ),
                "kept": Ragged.of_lengths(
                    texts.values[keep_mask], texts.lengths - spans.sum_of(spans.values)
                ).to_binary(),
            }
        )


def _complement_window_ranges(
    texts: Ragged, excluded_ranges: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ranges of window starts outside ``excluded_ranges`` as row indices and bounds in ``texts.values``."""
    packed = Ragged.of_lists(excluded_ranges)
    range_starts = texts.offsets[packed.owners] + (packed.values >> 32)
    window_start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    excluded_starts = np.sort(np.concatenate([range_starts, window_start_limits]))
    excluded_ends = np.sort(
        np.concatenate([range_starts + (packed.values & 0xFFFFFFFF), texts.offsets[1:]])
    )
    starts = np.append(0, excluded_ends[:-1])
    is_gap = starts < excluded_starts
    return (
        np.searchsorted(texts.offsets, starts[is_gap], "right") - 1,
        starts[is_gap],
        excluded_starts[is_gap],
    )


def _take_text_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in _TEXT_KEY}
