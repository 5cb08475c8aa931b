"""Test fitted models against brute-force solutions or the ground truth of simulated data."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    at,
    make_bar,
    make_df,
    to_epoch_millis,
    make_tick,
    write_data_dir,
)
from tests.comparing import connect_duckdb, to_sorted_rows
from tickflow import schemas
from tickflow.models import clusters, factor, regimes, regression
from tickflow.models.direction import DirectionModel
from tickflow.plans.defaults import TRAINING_END
from tickflow.plans.learning import queries as learning
from tickflow.sources.warehouse import read_table


def make_bars_from_returns(spark, **returns: np.ndarray):
    """Build bars starting at minute 0 from each symbol's one-minute log returns."""
    prices = {
        symbol: 100 * np.exp(np.cumsum([0, *series]))
        for symbol, series in returns.items()
    }
    rows = [
        make_bar(symbol, minute, price)
        for symbol in prices
        for minute, price in enumerate(prices[symbol])
    ]
    return make_df(spark, schemas.MINUTE_BARS, rows)


def load_lagged_bars(data_dir: str) -> pd.DataFrame:
    """Load bars with valid prices, adding log returns and one- and two-minute price lags ``p1`` and ``p2``."""
    with connect_duckdb(data_dir) as connection:
        bars = connection.sql(
            "FROM minute_bars WHERE isfinite(avg_price) AND avg_price > 0"
        ).df()
    for lag in (1, 2):
        lagged_columns = {
            "window_start": bars.window_start + pd.Timedelta(minutes=lag),
            f"p{lag}": bars.avg_price,
        }
        bars = bars.merge(bars[["symbol"]].assign(**lagged_columns), how="left")
    return bars.assign(log_return=np.log(bars.avg_price / bars.p1))


@pytest.mark.parametrize(
    "query",
    [
        learning.direction_classifier,
        learning.symbol_clusters,
        learning.market_factor,
        learning.volatility_regimes,
        learning.feed_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).count() == 0


def test_autoregression_matches_least_squares_solution(spark):
    series = np.convolve(np.random.default_rng(0).normal(1e-4, 1e-3, 200), [1, 0.5])
    design = np.column_stack([np.ones(len(series) - 2), series[1:-1], series[:-2]])
    expected = np.linalg.solve(
        design.T @ design + np.diag([0, 1e-8, 1e-8]), design.T @ series[2:]
    )

    fitted = to_sorted_rows(
        regression.fit_autoregression(
            make_bars_from_returns(spark, A=series, PEG=np.zeros(20))
        )
    )
    assert fitted[0][1:] == pytest.approx(expected, rel=1e-8)
    assert fitted[1] == ("PEG", 0, 0, 0)


@pytest.mark.parametrize("data, gain", [("sample", 0.005), ("awkward", -0.002)])
def test_direction_brier_score_is_competitive_with_last_move_baseline(
    spark, data_dirs, data, gain
):
    examples = load_lagged_bars(data_dirs[data]).dropna(subset=["p1", "p2"])
    examples = examples.assign(
        truth=examples.avg_price >= examples.p1, rose=examples.p1 >= examples.p2
    )
    is_training = examples.window_start < TRAINING_END
    baseline_probs = examples[is_training].groupby("rose").truth.mean()

    predictions = (
        learning.direction_classifier(spark, data_dirs[data]).toArrow().to_pandas()
    )
    holdout = examples[~is_training].merge(predictions, on=["symbol", "window_start"])
    assert len(holdout) == len(predictions) == (~is_training).sum() >= 1000
    assert (holdout.rising == holdout.truth).all() and holdout.p_rising.between(
        0, 1
    ).all()
    baseline_error = ((holdout.rose.map(baseline_probs) - holdout.truth) ** 2).mean()
    assert ((holdout.p_rising - holdout.truth) ** 2).mean() <= baseline_error - gain


def test_direction_prediction_has_no_target_leakage(spark):
    history = np.random.default_rng(0).normal(0, 1e-3, 300)
    bars_df = make_bars_from_returns(spark, UP=[*history, 0.5], DOWN=[*history, -0.5])
    scored_df = DirectionModel.fit(bars_df).score(bars_df, start=at(60 * 301))
    down_row, up_row = to_sorted_rows(scored_df.select("rising", "p_rising"))
    assert (down_row[0], up_row[0]) == (False, True) and down_row[1] == up_row[1]


def compute_cluster_quality(result: pd.DataFrame) -> tuple[np.ndarray, float, float]:
    """Return the standardised points, the inertia, and the fraction assigned to their nearest centroid."""
    points = np.column_stack(
        [np.log(result.volatility + 1e-4), np.log(result.tick_rate + 1)]
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    cluster_ids = range(result.cluster_no.max() + 1)
    centroids = np.array(
        [
            points[result.cluster_no == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster_no]
    return (
        points,
        assigned_sq_distances.sum(),
        (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean(),
    )


def run_clustering(spark, profiles: list[tuple]) -> pd.DataFrame:
    schema = schemas.columns(volatility=schemas.DOUBLE, tick_rate=schemas.DOUBLE)
    return clusters.cluster_profiles(make_df(spark, schema, profiles)).toPandas()


def test_cluster_inertia_matches_brute_force_optimum(spark):
    profiles = np.random.default_rng(3).lognormal([-6, 3], 1, (8, 2)).tolist()
    points, inertia, _ = compute_cluster_quality(run_clustering(spark, profiles))
    membership = (
        np.array(list(product(range(4), repeat=len(points))))[:, None, :]
        == np.arange(4)[:, None]
    )
    explained = ((membership @ points) ** 2).sum(axis=2) / np.maximum(
        membership.sum(axis=2), 1
    )
    assert inertia == pytest.approx((points**2).sum() - explained.sum(axis=1).max())


@pytest.mark.parametrize(
    "profiles, n_clusters",
    [
        ([(0.1, 3.0)] * 7, 1),
        ([(0.1, 3.0), (0.3, 3.0), (0.7, 3.0)] * 3, 3),
        ([(0.1, 3.0), (0.1 + 1e-7, 3.0), (0.1 + 2e-7, 3.0), (9.0, 90.0)], 4),
    ],
)
def test_cluster_count_equals_distinct_profile_count_up_to_four(
    spark, profiles, n_clusters
):
    assert set(run_clustering(spark, profiles).cluster_no) == set(range(n_clusters))


def test_symbol_profiles_match_pandas_and_are_assigned_to_nearest_centroid(
    spark, data_dirs
):
    bars = load_lagged_bars(data_dirs["awkward"])
    bars = bars.assign(
        square=bars.log_return**2, n=bars.n_ticks.fillna(0).clip(lower=0)
    )
    expected = bars.groupby("symbol").agg(
        count=("square", "count"), square=("square", "mean"), n=("n", "mean")
    )
    expected = expected[expected["count"] >= 10]

    result = (
        learning.symbol_clusters(spark, data_dirs["awkward"])
        .toPandas()
        .sort_values("symbol")
    )
    assert result.symbol.tolist() == expected.index.tolist()
    assert result.volatility.tolist() == pytest.approx(
        np.sqrt(expected.square).tolist()
    )
    assert result.tick_rate.tolist() == pytest.approx(expected.n.tolist())
    assert (
        set(result.cluster_no) == {0, 1, 2, 3}
        and compute_cluster_quality(result)[2] >= 0.98
    )


def assert_first_principal_component(
    result: pd.DataFrame, returns: pd.DataFrame
) -> None:
    assert sorted(result.symbol) == sorted(returns.columns)
    assert result.n_returns.tolist() == returns[result.symbol].count().tolist()
    matrix = returns[result.symbol].fillna(0).to_numpy()
    matrix = matrix / np.linalg.norm(matrix, axis=0)
    explained_variance = np.linalg.norm(matrix @ result.loading) ** 2
    assert (
        np.linalg.norm(result.loading) == pytest.approx(1, abs=1e-9)
        and result.loading.sum() >= -1e-12
    )
    assert explained_variance >= 0.9999 * np.linalg.norm(matrix, 2) ** 2
    assert result.explained_share.tolist() == pytest.approx(
        [explained_variance / len(result)] * len(result), rel=1e-9
    )


def test_market_factor_matches_top_singular_vector(spark, data_dirs):
    bars = load_lagged_bars(data_dirs["awkward"])
    returns = bars.pivot(index="window_start", columns="symbol", values="log_return")
    eligible_returns = returns.loc[
        :, (returns.count() >= 30) & (returns.abs().max() > 1e-12)
    ]
    assert_first_principal_component(
        learning.market_factor(spark, data_dirs["awkward"]).toPandas(), eligible_returns
    )


@pytest.mark.parametrize("market", ["mirrored", "pure_noise"])
def test_market_factor_converges_for_anticorrelated_and_uncorrelated_returns(
    spark, market
):
    noise = np.random.default_rng(0).normal(0, 1e-3, (40, 100))
    series = [noise[0], -noise[0]] if market == "mirrored" else noise
    returns = {f"S{i}": symbol_returns for i, symbol_returns in enumerate(series)}
    result = factor.fit_market_factor(
        make_bars_from_returns(spark, **returns)
    ).toPandas()
    assert_first_principal_component(result, pd.DataFrame(returns))


def test_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.arange(1500) % 250 >= 190
    steady_returns = rng.normal(0, 1e-3, 1500)
    steady_returns[700] = 0.5
    bars_df = make_bars_from_returns(
        spark,
        SWITCHING=rng.normal(0, np.where(is_turbulent, 6e-4, 2e-4)),
        STEADY=steady_returns,
        PEG=np.zeros(200),
    )
    labels = (
        regimes.label_volatility_regimes(bars_df)
        .toArrow()
        .to_pandas()
        .sort_values("window_start")
    )
    switching_labels = labels[labels.symbol == "SWITCHING"]

    assert ((switching_labels.regime == "turbulent") == is_turbulent).mean() > 0.95
    volatilities = switching_labels.groupby("regime").regime_volatility.max().tolist()
    assert volatilities == pytest.approx([2e-4, 6e-4], rel=0.2)
    assert (labels[labels.symbol != "SWITCHING"].regime == "calm").mean() > 0.995


def test_regimes_are_stable_across_tolerance_and_chunk_size(spark, data_dirs):
    bars_df = read_table(spark, data_dirs["sample"], "minute_bars")
    sort_keys = [("symbol", "ascending"), ("window_start", "ascending")]
    default_labels, strict_labels, rechunked_labels = (
        regimes.label_volatility_regimes(bars_df, **options)
        .toArrow()
        .sort_by(sort_keys)
        .to_pandas()
        for options in ({}, {"tolerance": 1e-9}, {"stretch": 7})
    )
    assert (default_labels.regime != strict_labels.regime).mean() < 0.001
    assert default_labels.p_turbulent.tolist() == pytest.approx(
        rechunked_labels.p_turbulent.tolist(), abs=1e-6
    )


def test_regimes_are_unchanged_when_history_is_split_across_tasks(spark):
    rng = np.random.default_rng(0)
    returns = rng.normal(0, np.where(np.arange(600) % 200 >= 140, 2e-3, 2e-4), (2, 600))
    bars_df = make_bars_from_returns(
        spark,
        LONG=returns[0],
        NAMELESS=returns[1],
        PEG=np.zeros(200),
        SHORT=returns[0, :40],
    )
    bars_df = bars_df.where("minute(window_start) != 17").replace(
        "NAMELESS", None, "symbol"
    )
    sort_keys = [("symbol", "ascending"), ("window_start", "ascending")]
    unsplit_labels, split_labels = (
        regimes.label_volatility_regimes(bars_df, tolerance=0.1, **options)
        .toArrow()
        .sort_by(sort_keys)
        .to_pandas()
        for options in ({}, {"bars_per_task": 50})
    )
    assert unsplit_labels.symbol.nunique(dropna=False) == 4
    pd.testing.assert_frame_equal(split_labels, unsplit_labels, rtol=1e-9, atol=1e-12)


def test_fit_raises_when_not_converged_within_iteration_limit(
    spark, data_dirs, monkeypatch
):
    bars_df = read_table(spark, data_dirs["sample"], "minute_bars")
    monkeypatch.setattr(clusters, "_MAX_STEPS", 0)
    for fit in (
        lambda: regimes.label_volatility_regimes(bars_df, max_rounds=4),
        lambda: factor.fit_market_factor(bars_df, max_steps=1),
        lambda: clusters.cluster_profiles(clusters.build_symbol_profiles(bars_df), 4),
    ):
        with pytest.raises(Exception, match="not settled"):
            fit().collect()


def test_every_return_has_regime_label(spark, data_dirs):
    labels = (
        learning.volatility_regimes(spark, data_dirs["awkward"]).toArrow().to_pandas()
    )
    returns = load_lagged_bars(data_dirs["awkward"]).dropna(subset="log_return")
    assert (
        len(labels)
        == len(returns)
        == len(labels.merge(returns, on=["symbol", "window_start"]))
    )
    assert (
        labels.p_turbulent.between(0, 1).all()
        and np.isfinite(labels.regime_volatility).all()
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng, rows = np.random.default_rng(0), []
    for source, tick_interval, base_delay in (("fast", 2, 5), (None, 30, 120)):
        seconds = np.arange(0, 12_000, tick_interval)
        prices = 100 * np.exp(np.cumsum(rng.normal(0, 1e-4, len(seconds))))
        for second, price in zip(seconds.tolist(), prices.tolist()):
            minute, delay, n_copies = second // 60, base_delay + rng.uniform(0, 4), 1
            if source == "fast":
                n_copies = {20: 5, 40: second % 60 in (0, 58), 60: 0, 61: 0, 62: 0}.get(
                    minute, 1
                )
                delay = {80: 120, 100: -300}.get(minute, delay)
                price = {7230: price * 1.03, 8430: math.nan}.get(second, price)
            rows += [
                (
                    "A",
                    price,
                    source,
                    at(second),
                    to_epoch_millis(at(second)),
                    at(second + delay),
                )
            ] * n_copies
    rows.append(("NEW", 1.0, "slow", at(11_990), None, None))
    data_dir = write_data_dir(
        tmp_path, price_ticks=[(tick_id, *row) for tick_id, row in enumerate(rows)]
    )

    scores_df = learning.feed_anomaly_scores(spark, data_dir, as_of=at(12_000))
    injected_anomalies = {
        20: "tick_burst",
        40: "few_ticks",
        **dict.fromkeys(range(60, 64), "silence"),
        80: "late_load",
        100: "clock_ahead",
        120: "price_swing",
        140: "unusable_price",
    }
    assert to_sorted_rows(
        scores_df.where("is_anomaly AND symbol = 'A'").select(
            "source", "window_start", "reason"
        )
    ) == [
        ("fast", at(60 * minute), reason)
        for minute, reason in injected_anomalies.items()
    ]
    assert (
        scores_df.where("symbol = 'NEW'").count() == 1
        and scores_df.where("score IS NULL").isEmpty()
    )


def test_ongoing_outage_is_flagged_until_as_of_with_bounded_row_count(spark, tmp_path):
    seconds = [-1_700_000_000, *range(0, 1800, 5)]
    data_dir = write_data_dir(
        tmp_path,
        price_ticks=[make_tick(i, "A", 1, second) for i, second in enumerate(seconds)],
    )

    scores_df = learning.feed_anomaly_scores(spark, data_dir, as_of=at(86_400))
    outage_rows = to_sorted_rows(
        scores_df.where(scores_df.window_start >= at(1800)).select(
            "window_start", "window_end", "reason"
        )
    )
    per_minute_rows = [
        (at(60 * minute), at(60 * minute + 60), "silence") for minute in range(30, 90)
    ]
    assert outage_rows == [*per_minute_rows, (at(5400), at(86_400), "silence")]
    assert scores_df.count() == 1 + 61 + 30 + 61


def test_sample_outage_is_flagged_for_its_full_duration(spark, data_dirs):
    scores_df = learning.feed_anomaly_scores(spark, data_dirs["sample"])
    flagged_df = (
        scores_df.where("symbol = 'KORVXQD' AND reason = 'silence'")
        .select("window_start")
        .distinct()
    )
    assert set(to_sorted_rows(flagged_df)) >= {
        (at(60 * minute),) for minute in range(42, 57)
    }


def test_anomaly_scores_cover_every_tick_in_edge_case_data(spark, data_dirs):
    scores = (
        learning.feed_anomaly_scores(spark, data_dirs["awkward"]).toArrow().to_pandas()
    )
    with connect_duckdb(data_dirs["awkward"]) as connection:
        assert [(scores.n_ticks.sum(),)] == connection.sql(
            "SELECT count(*) FROM price_ticks"
        ).fetchall()
    assert np.isfinite(scores.score).all()
