"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the output of the previous stage. All
stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import queries
from tickflow.llm.exact_dedup import drop_exact_duplicates
from tickflow.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tickflow.llm.mixing import mix_documents
from tickflow.llm.pieces import PieceCodec
from tickflow.llm.quality_classifier import drop_low_quality
from tickflow.llm.rows import materialize_and_clean_shuffle


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``data_dir``."""
    return drop_low_quality(docs, queries.train_quality_model(docs, data_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Upsampled documents appear as duplicate rows."""
    return mix_documents(docs, queries.SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip decoding check."""
    return PieceCodec(spark, queries.tokenizer_path(queries.PIECE_MODEL)).encode(
        docs, verify=True
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each result as temporary Parquet."""
    docs = queries.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, data_dir))
    return docs
