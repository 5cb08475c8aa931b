import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tickflow.llm.exact_dedup import HashIndex, drop_exact_duplicates

ROWS = [
    *[(i, generate_text(i % 150, 8) + " " * (i % 7)) for i in range(200)],
    *[(1000 + i, "a third of all rows" + "\n" * (i % 3)) for i in range(100)],
    (2000, "ab c"),
    (2001, "a\x0bbc"),
    (2002, "ab\xa0c"),
    (2003, "Ab c"),
    (2004, generate_text(9010, 50)),
    *make_edge_case_rows(),
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(WORD_PATTERN.findall(text or ""))].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(key.encode()).hexdigest())
        for key, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    "options", [{}, {"hash_bits": 2}, {"hash_bits": 3, "page_bytes": 400}], ids=str
)
def test_groups_match_brute_force_despite_hash_collisions(spark, options):
    index = HashIndex.build(documents(spark, ROWS), **options)
    assert sort_rows(index.groups().drop("row")) == brute_force_exact_dedup(ROWS)
    assert index.entries().where("link > 1").isEmpty() == (not options)


def test_hash_index_splits_full_buckets_and_uses_overflow_pages_for_duplicates(
    spark, tmp_path
):
    HashIndex.build(documents(spark, ROWS), str(tmp_path / "index"), bucket_keys=8)
    index = HashIndex(spark, str(tmp_path / "index"))
    directory = index.directory().collect()
    entries = index.entries().collect()

    global_depth = max(slot.depth for slot in directory)
    assert sorted(slot.slot for slot in directory) == list(range(2**global_depth))
    slots_by_bucket = Counter((slot.bucket, slot.depth) for slot in directory)
    assert all(
        n_slots == 2 ** (global_depth - local_depth)
        for (_, local_depth), n_slots in slots_by_bucket.items()
    )
    assert len(slots_by_bucket) < len(directory)
    assert (
        max(
            Counter(
                bucket
                for bucket, _ in {(entry.bucket, entry.hash) for entry in entries}
            ).values()
        )
        <= 8
    )
    assert max(Counter((entry.bucket, entry.page) for entry in entries).values()) < 50
    assert sort_rows(index.groups().drop("row")) == brute_force_exact_dedup(ROWS)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in brute_force_exact_dedup(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
