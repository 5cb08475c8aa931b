"""Predict the probability that the next minute's mean price is at least the previous minute's.

Mean prices show minute-to-minute momentum, especially after a move that is large for the symbol.
The model groups minutes into 120 buckets using scale-invariant features and estimates each bucket's
rise rate across all symbols in a single aggregation. To avoid overfitting, sparse buckets are shrunk
towards a prior: the overall rise rate after a rise, or after a fall.
"""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tickflow.functions.times import MINUTE
from tickflow.operators.bars import BAR_KEY, select_priced_bars
from tickflow.operators.returns import with_lagged_columns

# Maps each feature to (cardinality, SQL expression). p1 to p3 are the mean prices at lags of 1 to 3
# minutes; low and high are the minimum and maximum prices at lag 1.
_FEATURES = {
    "last_direction": (3, "sign(p1 - p2) + 1"),
    "direction_before": (4, "coalesce(sign(p2 - p3) + 1, 3)"),
    "is_accelerating": (2, "if(abs(p1 - p2) > abs(p2 - p3), 1, 0)"),
    "move_in_half_ranges": (
        5,
        "if(high > low, floor(least(2 * abs(p1 - p2) / (high - low), 3)), 4)",
    ),
}
_FEATURE_CARDINALITIES = tuple(cardinality for cardinality, _ in _FEATURES.values())


def _build_examples(bars: DataFrame) -> DataFrame:
    """Return the label (``rising``) and feature bucket (``situation``) of each bar with two preceding bars."""
    bucket_expr = "0"
    for cardinality, feature_expr in _FEATURES.values():
        bucket_expr = f"({bucket_expr}) * {cardinality} + int({feature_expr})"
    return (
        with_lagged_columns(
            select_priced_bars(bars, "min_price", "max_price"),
            p1=("avg_price", 1),
            p2=("avg_price", 2),
            p3=("avg_price", 3),
            low=("min_price", 1),
            high=("max_price", 1),
        )
        .where("p2 IS NOT NULL")
        .selectExpr(
            *BAR_KEY, "avg_price >= p1 AS rising", f"{bucket_expr} AS situation"
        )
    )


@dataclass(frozen=True)
class DirectionModel:
    """A lookup table of rise probabilities, indexed by feature bucket."""

    probabilities: tuple[float, ...]

    @classmethod
    def fit(cls, bars: DataFrame, prior_weight: float = 50.0) -> "DirectionModel":
        """Fit the model to ``bars``. The prior counts as ``prior_weight`` pseudo-observations per bucket."""
        totals, rises = np.zeros((2, math.prod(_FEATURE_CARDINALITIES)))
        counts = (
            _build_examples(bars)
            .groupBy("situation")
            .agg(count("*"), count_if("rising"))
        )
        for bucket, n_examples, n_rises in counts.collect():
            totals[bucket], rises[bucket] = n_examples, n_rises

        after_fall = np.indices(_FEATURE_CARDINALITIES)[0].ravel() == 0
        prior = np.full(len(totals), 0.5)
        for mask in (after_fall, ~after_fall):
            if totals[mask].any():
                prior[mask] = rises[mask].sum() / totals[mask].sum()
        return cls(
            tuple(((rises + prior_weight * prior) / (totals + prior_weight)).tolist())
        )

    def score(self, bars: DataFrame, start: datetime) -> DataFrame:
        """Return the label and predicted probability for bars at or after ``start``."""
        probability_literals = ", ".join(
            f"{probability!r}D" for probability in self.probabilities
        )
        return (
            _build_examples(bars.where(col("window_start") >= start - 3 * MINUTE))
            .where(col("window_start") >= start)
            .selectExpr(
                *BAR_KEY,
                "rising",
                f"array({probability_literals})[situation] AS p_rising",
            )
        )
