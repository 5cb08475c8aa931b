"""Named queries that apply each corpus operator to the ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tickflow.llm import (
    mixing,
    quality_classifier,
    rule_ledger,
    secret_scan,
    token_counts,
)
from tickflow.llm.boosting import Forest
from tickflow.llm.exact_dedup import HashIndex
from tickflow.llm.jaccard_join import SimilarityConfig, find_similar_groups
from tickflow.llm.pieces import PieceCodec
from tickflow.llm.suffix_dedup import remove_duplicate_substrings
from tickflow.llm.token_files import TokenFiles

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the 25% of document ids whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on ``docs`` and the ``labels`` table in ``data_dir``, excluding held-out ids."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.fit_quality_model(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_documents(spark, data_dir)
    score = quality_classifier.quality_score(train_quality_model(docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality_classifier.MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which member is retained."""
    return HashIndex.build(read_documents(spark, data_dir)).groups().drop("row")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mixture, capped at three epochs."""
    return (
        mixing.plan_mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS)
        .per_document()
        .drop("row")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and remaining-text digest."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with Jaccard similarity >= 0.9 over three-word shingles."""
    return find_similar_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    ).drop("row")


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in scratch space and read back each document's location and checksum."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return TokenFiles.write(
        read_documents(spark, data_dir), tokenizer_file, END_ID
    ).checksums()


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and filter results under the base and latest policies."""
    evaluated = rule_ledger.apply_policy(
        rule_ledger.write_ledger(read_documents(spark, data_dir))
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        rule_ledger.BASE_POLICY.rejects().alias("base_failed"),
        *("kept", "failed_bits", "policy_version", "rejected_by"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir), verify=True)


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and its distribution across lines."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_documents(spark, data_dir), token_counts.line_sections(), tokenizer_file
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets detected in each document, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, data_dir)
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_training_samples(docs))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_matches = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in secret_scan.BASE_PATTERNS],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
