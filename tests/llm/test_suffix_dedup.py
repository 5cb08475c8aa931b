import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tickflow.llm import suffix_dedup
from tickflow.llm.anchors import split_into_segments
from tickflow.llm.induced_sorting import iter_sorted_suffixes
from tickflow.llm.ragged import Ragged
from tickflow.llm.spill import SpillSpace, SuffixQueue
from tickflow.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", removed_mask)],
            deduped,
        )
    return sort_rows(results[row] for row in rows)


def run_substring_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("ab\0", min_size=1, max_size=30),
    st.integers(1, 4),
    st.text("ab", max_size=9),
    st.integers(1, 300),
)
def test_suffix_and_lcp_arrays_are_correct_when_fully_spilled(
    tmp_path_factory, pattern, n_repeats, tail, max_lcp
):
    text = (pattern * n_repeats + tail).encode()
    space = SpillSpace(str(tmp_path_factory.getbasetemp()), memory_bytes=0, chunk=7)
    chunks = iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, space)
    positions, lcps = (np.concatenate(parts).tolist() for parts in zip(*chunks))

    assert positions == sorted(range(len(text)), key=lambda start: text[start:])
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(positions, positions[1:])
    ]
    assert lcps == [0] + [min(length, max_lcp) for length in prefix_lengths]


@pytest.mark.parametrize(
    "parts",
    [("aab", "aac", "ccb"), ("a" * 300 + "b", "a" * 300 + "c")],
    ids=["short", "long"],
)
def test_sorting_repetitive_shard_keeps_peak_memory_below_half_the_text_size(
    tmp_path, parts
):
    text = "".join(
        random.Random(0).choices(parts, k=1_000_000 // len(parts[0]))
    ).encode()
    space = SpillSpace(str(tmp_path), memory_bytes=4096, chunk=2048)
    n_sorted = 0
    last_suffix = b""
    tracemalloc.start()
    try:
        for positions, _ in iter_sorted_suffixes(
            np.frombuffer(text, np.uint8), 8, space
        ):
            assert last_suffix <= (
                last_suffix := text[positions[-1] : positions[-1] + 2000]
            )
            n_sorted += len(positions)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_sorted == len(text) and peak < len(text) / 2


@pytest.mark.parametrize("memory_bytes", [64, 2048, 1 << 20])
@pytest.mark.parametrize(
    "text",
    ["ba" * 700, "bab", generate_text(1, 60) * 4 + generate_text(2, 200)],
    ids=["cycle", "tiny", "prose"],
)
def test_suffix_and_lcp_arrays_are_correct_at_any_recursion_depth(text, memory_bytes):
    data = text.encode()
    chunks = iter_sorted_suffixes(
        np.frombuffer(data, np.uint8), 100, SpillSpace(None, memory_bytes, chunk=50)
    )
    positions, lcps = (np.concatenate(parts).tolist() for parts in zip(*chunks))

    assert positions == sorted(range(len(data)), key=lambda start: data[start:])
    windows = [data[start : start + 100] for start in positions]
    assert lcps == [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])
    ]


def test_prose_shard_is_sorted_in_few_batches(monkeypatch):
    drain, batches = SuffixQueue.drain, []
    monkeypatch.setattr(
        SuffixQueue,
        "drain",
        lambda queue: (batches.append(batch) or batch for batch in drain(queue)),
    )
    list(
        iter_sorted_suffixes(
            np.frombuffer(generate_text(1, 20_000).encode(), np.uint8),
            100,
            SpillSpace(None),
        )
    )
    assert 0 < len(batches) < 300


@pytest.mark.parametrize("anchor_bytes", [8, 13, 30])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    anchor_bytes,
):
    texts = [
        generate_text(1, 6000),
        "",
        generate_text(1, 900)[50:],
        "ab" * 500,
        "short",
        generate_text(2, 30) * 5,
    ]
    segments = split_into_segments(Ragged.of_bytes(pa.array(texts)), 30, anchor_bytes)

    data = [text.encode() for text in texts]
    anchors = {}
    positions = []
    for row, segment_start, n_windows, anchor, may_repeat in zip(*segments):
        windows = [
            data[row][start : start + 30]
            for start in range(segment_start, segment_start + n_windows)
        ]
        positions += [(row, segment_start + offset) for offset in range(n_windows)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (row, start) for row, text in enumerate(data) for start in range(len(text) - 29)
    ]


def test_removes_repeated_passages_and_keeps_first_occurrences(spark):
    passage = generate_text(100, 60)
    alphabet = "0123456789abcdefghijklmnopqrstuvwxyz"
    unique_text = "".join(random.Random(0).choices(alphabet, k=400))
    rows = [
        *[
            (
                doc_id,
                f"{generate_text(doc_id + 200, 20)} {passage} {generate_text(doc_id + 300, 20)}",
            )
            for doc_id in range(5, 0, -1)
        ],
        *[
            (doc_id, replace_random_words(generate_text(101, 300), doc_id, 3))
            for doc_id in range(10, 16)
        ],
        *[(doc_id, generate_text(102, 80)) for doc_id in range(20, 24)],
        (30, alphabet * 40),
        (31, unique_text),
        (32, f"<{unique_text[:99]}> <{unique_text[200:300]}>"),
        (33, unique_text[300:350]),
        (34, unique_text[350:400]),
        (35, "é" + unique_text[::-1][:99] + " ĩ" + unique_text[::-1][:99]),
        (None, passage),
        *make_edge_case_rows(),
    ]
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows, 100)


def test_skew_from_common_phrase_is_split_by_longer_anchors(spark, tmp_path):
    rng = random.Random(3)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=14))

    rows = [
        (doc_id, f"{generate_noise()} always this {generate_noise()}")
        for doc_id in range(300)
    ]
    space = SpillSpace(str(tmp_path), memory_bytes=256, chunk=500)
    assert run_substring_dedup(
        spark, rows, min_bytes=20, shard_bytes=800, space=space
    ) == brute_force_substring_dedup(rows, 20)
    assert not list(tmp_path.iterdir())


def test_skips_suffix_sort_when_shared_phrases_are_shorter_than_window(
    spark, monkeypatch
):
    rng = random.Random(4)
    phrases = [generate_text(seed, 20)[:60] for seed in range(50)]
    texts = [
        "".join(rng.choice(phrases) + rng.randbytes(20).hex() for _ in range(6))
        for _ in range(200)
    ]
    passage = generate_text(60, 40)
    rows = list(enumerate([*texts, f"<{passage}>", f"[{passage}]"]))
    original_first_windows = suffix_dedup._first_windows
    bytes_sorted = spark.sparkContext.accumulator(0)

    def spy_first_windows(batches, **options):
        batches = list(batches)
        bytes_sorted.add(
            sum(len(text) for batch in batches for text in batch["text"].to_pylist())
        )
        return original_first_windows(iter(batches), **options)

    monkeypatch.setattr(suffix_dedup, "_first_windows", spy_first_windows)
    assert run_substring_dedup(spark, rows) == brute_force_substring_dedup(rows, 100)
    assert 0 < bytes_sorted.value < 4 * len(passage)


def test_rebatch_groups_segments_by_anchor_across_input_batches():
    segments = pa.table({"anchor": [1, 1, 1, 1, 1, 2, 3, 3, 3, 4], "text": [b"x"] * 10})
    batches = suffix_dedup._rebatch_by_anchor(
        iter(segments.to_batches(max_chunksize=2))
    )
    assert [batch["anchor"].to_pylist() for batch in batches] == [
        [1] * 5,
        [2],
        [3] * 3,
        [4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
