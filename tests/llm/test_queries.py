"""Tests for the named corpus queries and the corpus pipeline on the sample datasets."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import test_jaccard_join, test_rule_ledger, test_suffix_dedup
from tests.llm.corpus import WORD_PATTERN, sort_rows, documents, make_edge_case_rows
from tickflow.llm import queries
from tickflow.llm.jaccard_join import SimilarityConfig
from tickflow.plans.catalog import equivalent_sql
from tickflow.sources.scratch import materialize


@pytest.fixture(scope="module")
def small(sample_dirs) -> str:
    return sample_dirs["sf0.001"]


@pytest.fixture(scope="module")
def texts(small) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.near_duplicates])
def test_query_matches_equivalent_sql(spark, sample_dirs, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dirs['sf0.01']}/documents.parquet").to_view(
            "documents"
        )
        expected = connection.sql(equivalent_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, sample_dirs["sf0.01"]).toArrow(), expected)


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample_dirs, tmp_path
):
    data_dir = sample_dirs["sf0.01"]
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = queries.quality_scores(spark, data_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    holdout_labels = dict(
        labels.where(queries.is_held_out()).select("doc_id", "quality").collect()
    )
    assert sum(
        row.predicted == holdout_labels.get(row.doc_id) for row in scores
    ) >= 0.97 * len(holdout_labels)
    labels.where(~queries.is_held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_documents(spark, data_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sort_rows(queries.quality_scores(spark, str(tmp_path))) == sort_rows(scores)


def test_repeated_passages_match_brute_force(spark, small, texts):
    assert sort_rows(queries.repeated_passages(spark, small)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in test_suffix_dedup.brute_force_substring_dedup(
            texts, 100
        )
    )


def test_base_rule_verdicts_match_reference(spark, small, texts):
    verdicts = {
        row.doc_id: row for row in queries.rule_verdicts(spark, small).collect()
    }
    for doc_id, text in texts:
        row, metrics = verdicts[doc_id], test_rule_ledger.compute_expected_metrics(text)
        assert row[1:7] == (*metrics, metrics[0] < 10 or 5 * metrics[4] > metrics[0])
        assert not (row.base_failed and row.kept)


def test_token_queries_match_reference_tokenizers(
    spark, small, texts, byte_tokenizer, piece_model
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    sp_processor = SentencePieceProcessor(piece_model)
    counts = sort_rows((doc_id, len(tokenizer.encode(text))) for doc_id, text in texts)

    assert (
        sort_rows(queries.line_token_counts(spark, small).select("doc_id", "n_tokens"))
        == counts
    )
    assert (
        sort_rows(
            queries.packed_tokens(spark, small).selectExpr("doc_id", "n_tokens - 1")
        )
        == counts
    )
    encoded = queries.piece_ids(spark, small).drop("n_tokens")
    assert sort_rows(encoded) == sort_rows(
        (doc_id, sp_processor.encode(text), True) for doc_id, text in texts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.source_mixture,
        queries.rule_verdicts,
        queries.secret_spans,
    ],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, small, monkeypatch, query):
    original_write, dfs = DataFrameWriter.parquet, []

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    dfs.append(query(spark, small))
    plans = " ".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert not re.findall("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_each_pipeline_stage_produces_expected_output(spark, small, piece_model):
    sample_rows = [
        tuple(row)
        for row in queries.read_documents(spark, small)
        .select("doc_id", "text", "source")
        .collect()
    ]
    docs = documents(spark, [*sample_rows, *make_edge_case_rows()])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = materialize(stage(spark, docs, small))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    labels = dict(
        spark.read.parquet(f"{small}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    filtered_keys, deduped_keys = (
        ["".join(WORD_PATTERN.findall(row.text or "")) for row in rows]
        for rows in (filtered, exact_deduped)
    )
    assert len(exact_deduped) < len(filtered) and sorted(deduped_keys) == sorted(
        set(filtered_keys)
    )
    groups = test_jaccard_join.brute_force_similar_groups(
        [row[:2] for row in exact_deduped], SimilarityConfig()
    )
    assert len(near_deduped) < len(exact_deduped)
    assert sort_rows(row[:1] for row in near_deduped) == sort_rows(
        row[:1] for row in groups if row[0] == row[2]
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    sp_processor = SentencePieceProcessor(piece_model)
    assert sort_rows(
        (row.doc_id, sp_processor.decode(row.ids)) for row in encoded
    ) == sort_rows(row[:2] for row in mixed)


def test_pipeline_handles_empty_tables(spark, small, tmp_path, tokenizer_dir):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
