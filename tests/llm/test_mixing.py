from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tickflow.llm.mixing import mix_documents, plan_mixture

DOCUMENTS_BY_SOURCE = {"": 2, "B": 30, "a": 100, "～": 40, "😀": 1, None: 12}
SOURCES = [
    source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 40), source)
    for doc_id, source in enumerate(SOURCES)
]


def size(text: str | None) -> int:
    return len(WORD_PATTERN.findall(text or ""))


def compute_expected_targets(rows: list[tuple]) -> dict[int, float]:
    """Return each source's target word count, keyed by its input word count."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                sizes[source]: capped.get(source, words_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rows = [
        *ROWS,
        *[(*row, "odd") for row in make_edge_case_rows() if size(row[1]) < 100],
        (8000, None, "blank"),
    ]
    allocations = (
        plan_mixture(documents(spark, rows), [5, 2, 1])
        .per_document()
        .drop("row")
        .collect()
    )

    assert sort_rows(row[:2] for row in allocations) == sort_rows(
        (doc_id, size(text)) for doc_id, text, _ in rows
    )
    assert {row.source_size: row.target for row in allocations} == pytest.approx(
        compute_expected_targets(rows)
    )
    assert all(0 <= row.taken <= 3 * row.size for row in allocations)
    for source_size, target in compute_expected_targets(rows).items():
        assert sum(
            row.taken for row in allocations if row.source_size == source_size
        ) == pytest.approx(target, abs=4)
    repartitioned_plan = plan_mixture(
        documents(spark, rows[::-1], n_partitions=7), [5, 2, 1]
    )
    assert sort_rows(repartitioned_plan.per_document().drop("row")) == sort_rows(
        allocations
    )


def test_slots_are_packed_to_target_and_interleaved_by_source_weight(spark):
    weights = {"a": 6, "B": 3, None: 1}
    pieces = plan_mixture(
        documents(spark, ROWS), weights, block_words=10
    ).pieces.collect()

    slots = [[] for _ in range(max(piece.slot for piece in pieces) + 1)]
    for piece in sorted(pieces, key=lambda piece: piece.slot_offset):
        assert piece.slot_offset == len(slots[piece.slot])
        slots[piece.slot] += [
            (piece.doc_id, piece.epoch, piece.first_word + n)
            for n in range(piece.n_words)
        ]
    words = [word for slot in slots for word in slot]
    assert len(set(words)) == len(words) == sum(size(text) for _, text, _ in ROWS)
    for source, quota in {"a": 2607, "B": 1304, None: 434}.items():
        assert [len(slot) for slot in slots if SOURCES[slot[0][0]] == source] == [
            10
        ] * (quota // 10) + [quota % 10]
    assert all(word_index < size(ROWS[doc_id][1]) for doc_id, _, word_index in words)
    for start in range(0, len(slots) - 50, 7):
        counts = Counter(SOURCES[slot[0][0]] for slot in slots[start : start + 50])
        assert counts == pytest.approx(
            {source: 5 * weight for source, weight in weights.items()}, abs=2
        )


def test_mix_documents_repeats_whole_rows_per_epoch(spark):
    rows = [(doc_id, "four words in each", "large") for doc_id in range(90)]
    rows += [(90, "a repeated row here", "small")] * 2
    docs = documents(spark, [*rows, (91, None, "large")])
    mixed_df = mix_documents(docs, {"large": 1, "small": 1})

    assert mixed_df.dtypes == docs.dtypes
    row_counts = Counter(tuple(row[:3]) for row in mixed_df.collect())
    assert row_counts.keys() <= set(rows) and row_counts.pop(rows[-1]) == 6
    assert set(row_counts.values()) == {1} and len(row_counts) == 86


def test_sources_smaller_than_block_size_meet_targets(spark):
    rows = [(doc_id, generate_text(doc_id, 1000), "large") for doc_id in range(40)]
    rows += [
        (doc_id, generate_text(doc_id, 100), f"small {doc_id}")
        for doc_id in range(40, 60)
    ]
    docs = documents(spark, rows)
    coarse_rows, fine_rows = (
        plan_mixture(docs, [1], block_words=n).per_document().drop("row").collect()
        for n in (2048, 1)
    )

    assert [row.taken for row in coarse_rows if row.size == 100] == [300] * 20
    assert sum(row.taken for row in coarse_rows) == 42_000
    assert sort_rows(coarse_rows) == sort_rows(fine_rows)
    doc_counts = Counter(
        row.doc_id for row in mix_documents(docs, [1], block_words=2048).collect()
    )
    assert [doc_counts[doc_id] for doc_id in range(40, 60)] == [3] * 20


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_samples_no_words(spark, rows):
    allocations_df = (
        plan_mixture(documents(spark, rows), [1]).per_document().drop("row")
    )
    assert sort_rows(allocations_df) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_long_document_is_truncated_at_target(spark):
    docs = documents(spark, [(1, generate_text(1, 30_000), "only")])
    assert (
        plan_mixture(docs, [1], budget_share=1.5, block_words=100)
        .per_document()
        .first()
        .taken
        == 45_000
    )
