import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tickflow.llm.piece_model import PieceModel
from tickflow.llm.piece_transducer import PieceTransducer
from tickflow.llm.pieces import PieceCodec

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        " " * 9,
        "\n",
        "\t",
        "\x00",
        "▁",
        ".",
        "=",
        "==",
        "-",
        "12",
        "<s>",
        "<0x41>",
    ),
    *("a", "aa", "the", "ing", "tion", "er", "A", "é", "ß", "при", "日本", "😀", "𒀀"),
]

# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_OVERRIDE = bytes.fromhex("12021801")
COLLAPSE_WHITESPACE_OVERRIDE = bytes.fromhex("1a022001")
NO_DUMMY_PREFIX_OVERRIDE = bytes.fromhex("1a021800")
# These two character maps are synthetic and truncated to one byte.
CORRUPT_CHARACTER_MAP_OVERRIDE = bytes.fromhex("1a03120100")
DENORMALIZER_OVERRIDE = bytes.fromhex("2a03120100")

# Characters that Unicode normalization expands, composes, maps to spaces or removes.
NORMALIZATION_FRAGMENTS = [
    *"ﬁＡ①½™ｶﾞeEİ¨ﷺ",
    *"\u0301\u0302\u0323\u1100\u1161\u11a8\xa0\u3000\u200b\ufeff\x01\x7f",
]


def generate_random_texts(
    count: int, longest: int = 25, fragments: list[str] = FRAGMENTS
) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def write_model_variant(piece_model: str, output_dir: Path, override: bytes) -> str:
    (output_dir / "variant.model").write_bytes(
        Path(piece_model).read_bytes() + override
    )
    return str(output_dir / "variant.model")


@pytest.fixture(scope="module")
def codec(spark, piece_model) -> PieceCodec:
    return PieceCodec(spark, piece_model)


@pytest.mark.parametrize(
    "override",
    [b"", COLLAPSE_WHITESPACE_OVERRIDE, NO_DUMMY_PREFIX_OVERRIDE],
    ids=bytes.hex,
)
def test_shortest_path_encoding_matches_sentencepiece(piece_model, tmp_path, override):
    long_words = [
        "a" * 40_001,
        f"x{' ' * 1000}y",
        "при" * 3000,
        "".join(filter(str.isalpha, generate_text(2, 5000))),
    ]
    model_path = write_model_variant(piece_model, tmp_path, override)
    texts = [*generate_random_texts(3000), generate_text(1, 5000), *long_words]
    transducer = PieceTransducer(PieceModel.read(model_path))
    expected = SentencePieceProcessor(model_path).encode(texts)
    for _ in range(2):
        assert transducer.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_unigram_path_scores_match_sentencepiece(piece_model, tmp_path):
    model_path = write_model_variant(piece_model, tmp_path, UNIGRAM_OVERRIDE)
    texts = generate_random_texts(1000, longest=8)
    # Runs of spaces score -1e9 in this model, so SentencePiece's float32 sums would lose all other scores to rounding.
    Path(model_path).write_bytes(
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -9000))
    )
    reference = SentencePieceProcessor(model_path)

    actual = (
        PieceTransducer(PieceModel.read(model_path))
        .encode(pa.array(texts))
        .to_lists()
        .to_pylist()
    )
    for actual_ids, expected_ids in zip(actual, reference.encode(texts)):
        assert reference.decode(actual_ids) == reference.decode(expected_ids)
        assert sum(map(reference.get_score, actual_ids)) == sum(
            map(reference.get_score, expected_ids)
        )


@pytest.mark.parametrize(
    "rules, override",
    [("nmt_nfkc", COLLAPSE_WHITESPACE_OVERRIDE), ("nmt_nfkc_cf", b"")],
    ids=repr,
)
def test_normalization_matches_sentencepiece(piece_model, tmp_path, rules, override):
    model_path = write_model_variant(
        piece_model,
        tmp_path,
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto() + override,
    )
    transducer = PieceTransducer(PieceModel.read(model_path))
    reference = SentencePieceProcessor(model_path)
    mixed_texts = [
        *generate_random_texts(3000, fragments=FRAGMENTS + NORMALIZATION_FRAGMENTS),
        *generate_random_texts(3000, 6, NORMALIZATION_FRAGMENTS),
        "e",
        "\u0301",
    ]
    bmp_characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for texts in (mixed_texts, bmp_characters, ["no rule fits"], [""]):
        assert transducer.encode(
            pa.array(texts)
        ).to_lists().to_pylist() == reference.encode(texts)


@pytest.mark.parametrize(
    "override", [CORRUPT_CHARACTER_MAP_OVERRIDE, DENORMALIZER_OVERRIDE], ids=bytes.hex
)
def test_rejects_corrupt_or_unsupported_character_map(piece_model, tmp_path, override):
    with pytest.raises(ValueError, match="character map"):
        PieceTransducer(
            PieceModel.read(write_model_variant(piece_model, tmp_path, override))
        )


def test_dataframe_encode_decode_round_trip(spark, codec, piece_model):
    rows = [*make_edge_case_rows(), (1, "a▁b")]
    reference = SentencePieceProcessor(piece_model)
    encoded_df = codec.encode(documents(spark, rows), verify=True)

    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(encoded_df) == sort_rows(
        (doc_id, len(ids), ids, doc_id != 1) for doc_id, ids in expected
    )
    assert sort_rows(codec.decode(encoded_df)) == sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, codec, piece_model):
    rng = random.Random(4)
    reference = SentencePieceProcessor(piece_model)
    id_sequences = [
        [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(i % 9)]
        for i in range(400)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, 32_000])]

    decoded_df = codec.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    )
    assert sort_rows(decoded_df) == sort_rows(
        [
            *enumerate(map(reference.decode, id_sequences)),
            (-1, ""),
            (-2, reference.decode([0, 0])),
        ]
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []
