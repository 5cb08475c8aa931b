"""Document quality scoring with gradient-boosted trees over document-level text features.

Features are extracted on the executors. Only the features of a bounded sample of labelled documents are
collected to the driver for training. Scoring is a single pass over the texts with no shuffle.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast

from tickflow.llm.boosting import BoostingParams, Forest
from tickflow.llm.ragged import Ragged, slice_by_text_bytes
from tickflow.llm.rows import bounded_sample
from tickflow.llm.shingles import (
    distinct,
    hash_lowercase_words,
    hash_ngrams,
    hash_byte_runs,
)

MIN_QUALITY_SCORE = 0.7

# The fraction of a text's bytes in each class is a feature. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&|<>{}[]=_~^\\@",
)
_NGRAM_WIDTHS = (1, 2, 5)
N_FEATURES = len(_BYTE_CLASSES) + len(_NGRAM_WIDTHS) + 8


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train the classifier on at most ``max_training_rows`` documents that have a ``quality`` in ``labels``.

    Labels that are not 0 or 1, have a null id or conflict with each other are dropped. Duplicate labels and
    duplicate ids in ``docs`` count once. If no labels remain, every text scores 0.5.
    """
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"), max_training_rows
    )

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return Ragged.of_lengths(
            matrix.ravel(), np.full(len(matrix), N_FEATURES)
        ).to_lists()

    training_table = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            _apply_to_features(to_list_array, "array<float>").alias("statistics"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        training_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return Forest.fit(features, training_table["label"].to_numpy(), boosting_params)


def quality_score(model: Forest) -> Column:
    """Return the probability that the ``text`` column has quality 1. Null is scored as an empty string."""
    return _apply_to_features(
        lambda features: pa.array(model.probability(features)), "double"
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, preserving duplicates."""
    return docs.where(quality_score(model) >= min_score)


def extract_features(texts: Ragged) -> np.ndarray:
    """Return one row of ``N_FEATURES`` byte, word, line and repetition features per text.

    The features do not depend on any language's vocabulary and are all 0 for empty text.
    """

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def compute_duplicate_ratio(rows: Ragged) -> np.ndarray:
        return safe_divide(rows.lengths - distinct(rows).lengths, rows.lengths)

    byte_counts = np.array(
        [np.bincount(texts[row], minlength=256) for row in range(len(texts))]
    )
    class_counts = [
        byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    class_counts.append(texts.lengths - sum(class_counts))
    words, word_bytes = hash_lowercase_words(texts)
    lines, _ = hash_byte_runs(texts, texts.values != ord("\n"))
    mean_length = safe_divide(words.sum_of(word_bytes), words.lengths)
    columns = [
        *(safe_divide(count, texts.lengths) for count in class_counts),
        *(compute_duplicate_ratio(hash_ngrams(words, n)) for n in _NGRAM_WIDTHS),
        compute_duplicate_ratio(lines),
        np.log1p(words.lengths),
        np.log1p(safe_divide(words.lengths, lines.lengths)),
        mean_length,
        np.sqrt(
            np.maximum(
                safe_divide(words.sum_of(word_bytes**2), words.lengths)
                - mean_length**2,
                0,
            )
        ),
        safe_divide(words.sum_of(word_bytes <= 3), words.lengths),
        safe_divide(words.sum_of(word_bytes >= 20), words.lengths),
    ]
    return np.column_stack(columns).astype(np.float32)


def _apply_to_features(
    transform: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``transform`` to the feature matrix of the ``text`` column in an Arrow UDF."""

    @arrow_udf(return_type)
    def extract_and_transform(texts: pa.Array) -> pa.Array:
        features = np.empty((len(texts), N_FEATURES), np.float32)
        for row_slice in slice_by_text_bytes(texts):
            features[row_slice] = extract_features(Ragged.of_bytes(texts[row_slice]))
        return transform(features)

    return extract_and_transform("text")
