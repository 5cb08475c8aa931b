"""Tests that results stay correct when tasks fail partway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm import test_exact_dedup, test_jaccard_join, test_suffix_dedup
from tests.llm.corpus import sort_rows, documents, replace_random_words, generate_text
from tickflow.llm import token_files
from tickflow.llm.exact_dedup import HashIndex
from tickflow.llm.jaccard_join import SimilarityConfig, find_similar_groups
from tickflow.llm.suffix_dedup import remove_duplicate_substrings

ROWS = [
    (
        number,
        replace_random_words(generate_text(number % 8, 120), number, number % 3 // 2),
    )
    for number in range(30)
]


@pytest.fixture
def failing_once(spark) -> DataFrame:
    """Return documents where, on every scan, the first attempt at partition 0 yields one row and then fails."""

    def fail_first_attempt(batches):
        for batch in batches:
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                yield batch[:1]
                raise OSError("made-up failure")
            yield batch

    docs = documents(spark, ROWS, n_partitions=2).select("doc_id", "text")
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_exact_dedup_does_not_double_count_on_retry(failing_once):
    assert sort_rows(
        HashIndex.build(failing_once).groups().drop("row")
    ) == test_exact_dedup.brute_force_exact_dedup(ROWS)


def test_near_duplicate_groups_are_complete_after_retry(failing_once):
    assert sort_rows(
        find_similar_groups(failing_once).drop("row")
    ) == test_jaccard_join.brute_force_similar_groups(ROWS, SimilarityConfig())


def test_substring_dedup_does_not_treat_retried_rows_as_duplicates(failing_once):
    expected = sort_rows(
        (doc_id, deduped)
        for doc_id, _, _, deduped in test_suffix_dedup.brute_force_substring_dedup(
            ROWS, 100
        )
    )
    assert (
        sort_rows(
            (row.doc_id, bytes(row.kept))
            for row in remove_duplicate_substrings(failing_once).collect()
        )
        == expected
    )


def test_partially_written_shards_are_ignored(
    spark, tmp_path, monkeypatch, byte_tokenizer
):
    class FailOnceWriter(token_files._ShardWriter):
        def finish(self) -> None:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")
            super().finish()

    monkeypatch.setattr(token_files, "_ShardWriter", FailOnceWriter)
    files = token_files.TokenFiles.write(
        documents(spark, ROWS), byte_tokenizer, 2, str(tmp_path), 50, 3
    )

    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = sort_rows(
        (doc_id, [*tokenizer.encode(text).ids, 2]) for doc_id, text in ROWS
    )
    assert sort_rows(files.read().select("doc_id", "ids")) == expected
    assert len(list((tmp_path / "tokens").iterdir())) == 2 * files.shards().count()
