import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tickflow.llm.ragged import Ragged
from tickflow.llm.token_counts import (
    CROSSING_RULES,
    count_tokens,
    concat_fields,
    line_sections,
)
from tickflow.llm.token_files import Shard, TokenFiles
from tickflow.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x1c",
        "\x85",
        "\x00",
        ".",
        ",",
        "'",
        "'s",
        "=",
        "12",
    ),
    *("a", "the", "ing", "A", "é", "ß", "日本", "😀", "<|endoftext|>"),
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


@pytest.fixture(scope="module")
def library(byte_tokenizer) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_spans_match_reference_tokenizer_with_cold_and_warm_cache(
    tokenizer_dir, name
):
    tokenizer_json = Path(tokenizer_dir, name).read_text("utf-8")
    texts = generate_random_texts(2000)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json)
    for _ in range(2):
        ids, starts, ends = encoder.encode_with_spans(Ragged.of_bytes(pa.array(texts)))
        assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]
        assert list(zip(starts, ends)) == [
            span for encoding in expected for span in encoding.offsets
        ]


def test_token_files_store_all_ids_in_order_with_masks(
    spark, tmp_path, byte_tokenizer, library
):
    rows = [
        *[(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60, 0, -1)],
        *make_edge_case_rows(),
    ]
    expected = [(doc_id, [*library.encode(text or "").ids, 2]) for doc_id, text in rows]
    docs = documents(spark, rows)
    path = tmp_path / "token files"
    files = TokenFiles.write(
        docs, byte_tokenizer, 2, str(path), sequence_length=50, batch_sequences=3
    )
    # Simulate a truncated shard left behind by a lost executor.
    (path / "tokens" / "000000000-stray.arrows").write_bytes(b"cut off")

    actual = files.read().orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert sort_rows(files.checksums()) == sort_rows(
        (
            row.doc_id,
            row.start,
            len(row.ids),
            zlib.crc32(struct.pack(f"<{len(row.ids)}I", *row.ids)),
        )
        for row in actual
    )

    token_records = []
    for entry in files.shards().orderBy("shard_start").collect():
        sequences = pa.ipc.open_stream(str(path / "tokens" / entry.shard)).read_all()
        assert sequences.schema.field("input_ids").type == pa.list_(pa.uint16(), 50)
        assert sequences.num_rows == entry.n_sequences
        token_records += [
            record
            for sequence in sequences.to_pylist()
            for record in zip(*sequence.values())
            if record[1]
        ]
        with Shard(f"{files.shard_folder()}/{entry.shard}") as shard:
            for index in (entry.n_sequences - 1, 0, entry.n_sequences // 2):
                allocated = pa.total_allocated_bytes()
                sequence = shard.sequence(index)
                assert pa.total_allocated_bytes() <= allocated
                assert (
                    sequence["input_ids"].to_pylist()
                    == sequences["input_ids"][index].as_py()
                )
    assert [record[0] for record in token_records] == [
        token for row in actual for token in row.ids
    ]
    assert [position for position, record in enumerate(token_records) if record[2]] == [
        row.start for row in actual
    ]


def test_preserves_token_ids_above_uint16_range(spark, byte_tokenizer):
    assert TokenFiles.write(
        documents(spark, [(1, "")]), byte_tokenizer, 70_000
    ).read().first().ids == [70_000]


def test_empty_input_returns_no_checksums_or_counts(spark, byte_tokenizer):
    assert (
        TokenFiles.write(documents(spark, []), byte_tokenizer, 2).checksums().collect()
        == []
    )
    assert (
        count_tokens(documents(spark, []), line_sections(), byte_tokenizer).collect()
        == []
    )


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_assigns_tokens_to_sections_by_crossing_rule(
    spark, byte_tokenizer, library, rule
):
    rng = random.Random(2)
    texts = [*generate_random_texts(150), None]
    spans = [
        [(f"s{n}", rng.randint(-3, 40), rng.randint(0, 60)) for n in range(row % 7)]
        for row in range(151)
    ]
    docs = spark.createDataFrame(
        [
            (row, text, [*spans[row], ("open", 1, None), None] if row else None)
            for row, text in enumerate(texts)
        ],
        "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>",
    )

    token_counts = count_tokens(
        docs.coalesce(2), col("parts"), byte_tokenizer, rule
    ).collect()
    assert len(token_counts) == len(texts)
    for row in token_counts:
        section_by_pos = {}
        for name, start, end in sorted(spans[row.doc_id], key=lambda span: span[1:]):
            section_by_pos = dict.fromkeys(range(start, end), name) | section_by_pos
        tokens = library.encode(texts[row.doc_id] or "").offsets
        overlaps = [
            Counter(
                section_by_pos[pos] for pos in range(*token) if pos in section_by_pos
            )
            for token in tokens
        ]
        expected_counts = Counter(
            {
                "first": list(overlap)[0],
                "last": list(overlap)[-1],
                "largest_overlap": max(overlap, key=overlap.get),
            }[rule]
            for overlap in overlaps
            if overlap
        )
        assert (
            Counter({section.name: section.n_tokens for section in row.sections})
            == expected_counts
        )
        assert (row.n_tokens, row.n_unassigned) == (
            len(tokens),
            len(tokens) - expected_counts.total(),
        )
        assert row.n_crossing == sum(len(overlap) > 1 for overlap in overlaps)


def test_line_token_counts_sum_to_document_total_for_edge_cases(
    spark, byte_tokenizer, library
):
    token_counts = count_tokens(
        documents(spark, make_edge_case_rows()), line_sections(), byte_tokenizer
    ).collect()

    expected = sort_rows(
        (doc_id, len(library.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert sort_rows((row.doc_id, row.n_tokens) for row in token_counts) == expected
    assert (
        sort_rows(
            (row.doc_id, sum(line.n_tokens for line in row.sections))
            for row in token_counts
        )
        == expected
    )


def test_counts_tokens_per_field_in_concatenated_text(spark, byte_tokenizer):
    text, fields = concat_fields(["title", "note", "body"], separator=" ")
    docs = spark.sql(
        "SELECT 1 AS doc_id, 'Big news' AS title, NULL AS note, 'It is raining.' AS body"
    )

    row = count_tokens(docs.withColumn("text", text), fields, byte_tokenizer).first()
    assert list(map(tuple, row.sections)) == [
        ("title", 0, 8, 2),
        ("note", 9, 9, 0),
        ("body", 10, 24, 4),
    ]
    assert (row.n_tokens, row.n_unassigned) == (7, 1)
