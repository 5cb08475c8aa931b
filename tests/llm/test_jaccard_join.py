import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tickflow.llm.count_tree import CountTree
from tickflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        (doc_id, get_shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [(i, shingles) for i, shingles in shingle_sets if i is not None and shingles], 2
    ):
        overlap = len(set_a & set_b)
        if Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
            str(similarity.threshold)
        ):
            min_id, max_id = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles), group_ids[doc_id]) for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near-duplicate texts of varying lengths, with similarities above and below the thresholds."""
    texts = [
        replace_random_words(
            generate_text(n_words + 50, n_words), variant, variant * n_words // 250
        )
        for n_words in (1, 2, 4, 12, 30, 47, 80, 130, 210, 340, 900)
        for variant in range(8)
    ]
    return list(enumerate(reversed(texts)))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(), SimilarityConfig(1, 0.5)],
    ids=str,
)
def test_groups_match_brute_force(spark, similarity):
    words = [f"w{i}" for i in range(200)]
    rows = [
        *make_near_duplicate_rows(),
        *[
            (500 + step, " ".join(words[4 * step : 4 * step + 100]))
            for step in range(12)
        ],
        # With three-word shingles, adjacent lengths have Jaccard similarities of 8/9 and 9/10.
        *[
            (600 + length, " ".join(string.ascii_lowercase[:length]))
            for length in (10, 11, 12)
        ],
        (700, "Two\tWORDS"),
        (701, "two words\n"),
        (702, "É"),
        (703, "é"),
        (704, generate_text(2, 30)),
        *make_edge_case_rows(),
    ]
    assert sort_rows(
        find_similar_groups(documents(spark, rows), similarity).drop("row")
    ) == brute_force_similar_groups(rows, similarity)


def test_group_larger_than_tile_matches_brute_force(spark):
    base_text = generate_text(7, 200)
    similarity = SimilarityConfig(3, 0.9)
    outliers = [replace_random_words(base_text, 1000 + i, 5) for i in range(25)]
    texts = [
        *outliers,
        *[replace_random_words(base_text, i, i % 3) for i in range(120)],
        *[f"{outlier} end" for outlier in outliers],
    ]
    rows = list(enumerate(texts))

    groups_df = find_similar_groups(
        documents(spark, rows), similarity, tile_load=12_000
    )
    assert sort_rows(groups_df.drop("row")) == brute_force_similar_groups(
        rows, similarity
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    cluster_rows = [
        (200 + i, replace_random_words(generate_text(7, 200), i, i % 5))
        for i in range(70)
    ]
    rows = [
        *make_near_duplicate_rows(),
        *cluster_rows,
        (300, None),
        (None, generate_text(7, 200)),
        cluster_rows[3],
    ]
    shingle_sets = {
        doc_id: frozenset(get_shingles(text, 5))
        for doc_id, text in rows
        if doc_id is not None and text
    }
    min_doc_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    scored_pairs = [
        (*sorted((min_doc_ids[a], min_doc_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_doc_ids, 2)
    ]

    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), tile_load=12_000
    )
    assert sort_rows(pairs_df) == sort_rows(
        pair for pair in scored_pairs if pair[2] >= 0.8
    )
    assert dict(membership_df.collect()) == {
        doc_id: min_doc_ids[shingles] for doc_id, shingles in shingle_sets.items()
    }


def test_count_tree_prunes_candidates_without_false_negatives():
    texts = [text for _, text in make_near_duplicate_rows()] + [
        generate_text(seed, 100 + seed) for seed in range(300)
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    tree = CountTree(SimilarityConfig(3, 0.9).sets(pa.array(texts)))
    n_candidates = 0
    for query_index, query_set in enumerate(shingle_sets):
        candidates = set(
            tree.candidates(query_index, Fraction(9, 10), np.ones(len(texts), bool))
        )
        expected = {
            i
            for i, other in enumerate(shingle_sets)
            if 19 * len(query_set & other) >= 9 * (len(query_set) + len(other))
        }
        assert candidates >= expected
        n_candidates += len(candidates)
    assert n_candidates < 3 * len(texts)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(5, 300)
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_random_words(text, 1, 2)),
            (4, text),
            (5, None),
            (6, ""),
            *[(7, "a b")] * 2,
        ],
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
