import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tickflow.llm.boosting import BoostingParams, Forest
from tickflow.llm.quality_classifier import (
    extract_features,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from tickflow.llm.ragged import Ragged

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_text(doc_id: int) -> tuple[str, int]:
    """Return a synthetic ``(text, label)`` pair: low-quality text (0) for every fourth id, otherwise prose (1)."""
    text = generate_text(doc_id, 20 + doc_id % 90)
    low_quality_text = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text[:9]} " * 50,
    ][doc_id % 3]
    return (text, 1) if doc_id % 4 else (low_quality_text, 0)


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = ((samples[:, 0] > 0.5) ^ (samples[:, 2] > -0.3)).astype(float)
    forest = Forest.fit(samples[:3000], labels[:3000], BoostingParams(feature_share=1))
    assert ((forest.probability(samples[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def traverse(tree: int, sample: np.ndarray, node: int = 0) -> float:
        if node >= forest.feature.shape[1]:
            return forest.leaf_value[tree, node - forest.feature.shape[1]]
        goes_right = sample[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse(tree, sample, 2 * node + 2 if goes_right else 2 * node + 1)

    log_odds = [
        forest.prior_log_odds
        + sum(traverse(tree, s) for tree in range(len(forest.feature)))
        for s in samples[:50]
    ]
    assert forest.probability(samples[:50]) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_batch_features_match_per_text_features():
    texts = [text for _, text in make_edge_case_rows()]
    batch_features = extract_features(Ragged.of_bytes(pa.array(texts)))
    per_text_features = [
        extract_features(Ragged.of_bytes(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert (
        np.isfinite(batch_features).all()
        and np.array_equal(batch_features, per_text_features)
        and not batch_features[:2].any()
    )


def test_drops_unlabelled_low_quality_documents_despite_noisy_labels(spark):
    docs = documents(
        spark,
        [
            *[(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(500)],
            *make_edge_case_rows(),
        ],
    )
    label_rows = [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(300)]
    labels_df = spark.createDataFrame(
        [
            *label_rows,
            *label_rows[:9],
            (1, 0),
            (None, 1),
            (9004, None),
            (9005, 7),
            (-5, 0),
        ],
        LABELS_SCHEMA,
    )

    model = fit_quality_model(docs, labels_df, max_training_rows=250)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    assert (
        np.mean(
            [
                (doc_id in retained_ids) == make_labelled_text(doc_id)[1]
                for doc_id in range(300, 500)
            ]
        )
        >= 0.99
    )
    scores = docs.select("doc_id", quality_score(model)).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text")]], ids=["no documents", "no labels"]
)
def test_score_defaults_to_one_half_without_training_data(spark, rows):
    docs = documents(spark, rows)
    model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert sort_rows(docs.select(quality_score(model))) == [(0.5,)] * len(rows)
