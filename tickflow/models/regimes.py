"""Calm and turbulent volatility regimes, detected with a two-state hidden Markov model (HMM) per symbol.

Each state has its own return scale. Returns follow Student's t distribution so that a single outlier does not
trigger a regime change. The model is fitted by expectation-maximisation (EM) until its likelihood converges,
which can take hundreds of iterations, so a symbol whose history fits in one task is shuffled once and fitted there.

Longer histories are split into segments of at most a week and distributed across tasks. Each iteration reduces
the segments to 2x2 transfer matrices, derives the exact odds at every segment boundary from them, and sums the
segments' sufficient statistics per symbol. Both paths are mathematically equivalent and produce the same labels.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_max, col, expr, lag, struct, to_json

from tickflow.functions.times import MINUTE, MINUTE_MICROS, interval_index
from tickflow.models import ConvergenceError
from tickflow.operators.market import FLAT_RETURN
from tickflow.operators.returns import compute_minute_returns
from tickflow.sources.scratch import materialize

_DEGREES_OF_FREEDOM = 6
_RETURNS_PER_BATCH = 100_000
_SEGMENT_MINUTES = 7 * 24 * 60

_POINTS_EXPR = "sort_array(collect_list(struct(unix_micros(window_start) AS at, log_return))) AS points"
_LABEL_SCHEMA = "symbol string, at bigint, log_return double, p double, scale double"
_FIT_SCHEMA = "key string, typical double, model array<double>, likelihood double, settled boolean"

# Minimum ratio of the turbulent scale to the calm scale.
_MIN_SCALE_RATIO = 2

# Transition prior: mean durations of four hours (calm) and half an hour (turbulent), and an episode pseudo-count.
_CALM_MINUTES = 240
_TURBULENT_MINUTES = 30
_PRIOR_EPISODES = 5


def label_volatility_regimes(
    bars: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 5000,
    stretch: int | None = None,
    bars_per_task: int = 1_000_000,
) -> DataFrame:
    """Label every minute that has a return, using the symbol's full history before and after it.

    The output includes ``regime`` ('calm' or 'turbulent'), ``p_turbulent``, and ``regime_volatility``, the
    standard deviation of the symbol's returns in that regime. A symbol's fit converges when an iteration changes
    its log-likelihood by less than ``tolerance``. ``stretch`` (the vectorisation block size) and ``bars_per_task``
    (the bar count above which a symbol is split across tasks) only affect performance.
    """
    stddev_per_scale = (_DEGREES_OF_FREEDOM / (_DEGREES_OF_FREEDOM - 2)) ** 0.5
    # Encode the symbol as JSON to get a null-safe join key.
    join_key = to_json(struct("symbol")).alias("key")
    large_symbols = materialize(
        bars.groupBy(join_key).count().where(col("count") > bars_per_task)
    )
    returns = compute_minute_returns(bars).select("*", join_key)
    if large_symbols.isEmpty():
        labels = _label_unsegmented(returns, tolerance, max_rounds, stretch)
    else:
        segments = _split_into_segments(
            returns.join(large_symbols, "key", "left_semi"),
            min(bars_per_task, _SEGMENT_MINUTES),
        )
        fits = _fit_segmented_hmm(segments, tolerance, max_rounds, stretch)
        labels = _label_unsegmented(
            returns.join(large_symbols, "key", "left_anti"),
            tolerance,
            max_rounds,
            stretch,
        ).union(
            _map_segments(
                _with_boundary_odds(segments, fits),
                partial(_label_segment, stretch=stretch),
                _LABEL_SCHEMA,
            )
        )
    return labels.selectExpr(
        "symbol",
        "timestamp_micros(at) AS window_start",
        "log_return",
        "if(p > 0.5, 'turbulent', 'calm') AS regime",
        "p AS p_turbulent",
        f"scale * {stddev_per_scale!r}D AS regime_volatility",
    )


class _ReturnSequences(NamedTuple):
    """Concatenated returns of several symbols. ``owner`` is the symbol index, ``minutes`` the gap since the previous return."""

    owner: np.ndarray
    minutes: np.ndarray
    returns: np.ndarray

    def per_symbol(self, values: np.ndarray) -> np.ndarray:
        is_first = np.isinf(self.minutes)
        is_first[0] = True
        return np.add.reduceat(values, np.flatnonzero(is_first), dtype=float)


def _label_unsegmented(
    returns: DataFrame, tolerance: float, max_rounds: int, stretch: int | None
) -> DataFrame:
    return (
        returns.repartition(
            int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol"
        )
        .groupBy("symbol")
        .agg(expr(_POINTS_EXPR))
        .mapInArrow(
            partial(
                _label_batches,
                tolerance=tolerance,
                max_rounds=max_rounds,
                stretch=stretch,
            ),
            _LABEL_SCHEMA,
        )
    )


def _label_batches(
    batches: Iterator[pa.RecordBatch],
    tolerance: float,
    max_rounds: int,
    stretch: int | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["points"].value_lengths()) // _RETURNS_PER_BATCH
        for chunk in (
            batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
        ):
            timestamps, returns = (
                field.to_numpy() for field in chunk["points"].flatten().flatten()
            )
            symbol_idx = chunk["points"].value_parent_indices().to_numpy()
            gap_minutes = np.maximum(np.diff(timestamps, prepend=0) // MINUTE_MICROS, 1)
            chains = _ReturnSequences(
                symbol_idx,
                np.where(np.diff(symbol_idx, prepend=-1) > 0, np.inf, gap_minutes),
                returns,
            )
            model = _fit_hmm(chains, tolerance, max_rounds, stretch)
            p = _compute_posterior(chains, model, stretch).turbulent
            scale = np.where(p > 0.5, model[1, symbol_idx], model[0, symbol_idx])
            yield pa.record_batch(
                {
                    "symbol": chunk["symbol"].take(symbol_idx),
                    "at": timestamps,
                    "log_return": returns,
                    "p": p,
                    "scale": scale,
                }
            )


def _fit_hmm(
    chains: _ReturnSequences, tolerance: float, max_rounds: int, stretch: int | None
) -> np.ndarray:
    """Fit an HMM to each symbol by EM and return one column of parameters per symbol.

    The rows are the calm scale, the turbulent scale, and the per-minute probabilities of entering and
    leaving turbulence.
    """
    typical_return, model = _init_model(_compute_initial_stats(chains))
    unconverged, log_likelihood = np.ones(len(typical_return), bool), np.full(
        len(typical_return), -np.inf
    )
    for _ in range(max_rounds):
        posterior = _compute_posterior(chains, model, stretch)
        model[:, unconverged] = _maximise_likelihood(
            _compute_sufficient_stats(chains, model, posterior),
            typical_return[unconverged],
        )
        prev_log_likelihood, log_likelihood[unconverged] = (
            log_likelihood.copy(),
            chains.per_symbol(posterior.log_likelihood),
        )
        unconverged = abs(log_likelihood - prev_log_likelihood) >= tolerance
        if not unconverged.any():
            return model
        chains = _ReturnSequences(
            *(column[unconverged[chains.owner]] for column in chains)
        )
    raise ConvergenceError(
        f"the regimes of {unconverged.sum()} symbols have not settled after {max_rounds} rounds"
    )


def _split_into_segments(returns: DataFrame, segment_minutes: int) -> DataFrame:
    """Collect returns into ``points`` per symbol and segment, with the preceding return's timestamp in ``previous_at``."""
    segment_id = interval_index("window_start", segment_minutes * MINUTE).alias(
        "section"
    )
    segments = materialize(
        returns.groupBy("key", "symbol", segment_id).agg(expr(_POINTS_EXPR))
    )
    segment_ends = segments.select(
        "key", "section", array_max("points.at").alias("last_at")
    )
    previous_at = (
        lag("last_at")
        .over(Window.partitionBy("key").orderBy("section"))
        .alias("previous_at")
    )
    return materialize(
        segments.join(
            segment_ends.select("key", "section", previous_at), ["key", "section"]
        )
    )


def _map_segments(
    segments: DataFrame, func: Callable[[dict, _ReturnSequences], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each segment's row and return sequence to produce the output columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, points in zip(
                batch.drop_columns("points").to_pylist(), batch["points"]
            ):
                timestamps, returns = (
                    field.to_numpy() for field in points.values.flatten()
                )
                first_gap = (
                    np.inf
                    if row["previous_at"] is None
                    else (timestamps[0] - row["previous_at"]) // MINUTE_MICROS
                )
                gap_minutes = np.maximum(
                    np.append(first_gap, np.diff(timestamps) // MINUTE_MICROS), 1.0
                )
                yield pa.record_batch(
                    func(
                        row | {"at": timestamps},
                        _ReturnSequences(
                            np.zeros(len(timestamps), int), gap_minutes, returns
                        ),
                    )
                )

    return segments.mapInArrow(process_batches, schema)


def _summarise_segments(
    segments: DataFrame, summary_func: Callable[[dict, _ReturnSequences], np.ndarray]
) -> DataFrame:
    """Reduce each segment to a few values, then collect the ordered ids (``sections``) and ``summaries`` per symbol."""

    def summarise_segment(row: dict, chain: _ReturnSequences) -> dict:
        return {
            "key": [row["key"]],
            "section": [row["section"]],
            "summary": [np.ravel(summary_func(row, chain))],
        }

    return (
        _map_segments(
            segments,
            summarise_segment,
            "key string, section bigint, summary array<double>",
        )
        .groupBy("key")
        .agg(expr("sort_array(collect_list(struct(section, summary))) AS in_order"))
        .selectExpr(
            "key", "in_order.section AS sections", "in_order.summary AS summaries"
        )
    )


def _map_symbols(
    summaries: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    return summaries.mapInArrow(
        lambda batches: (
            pa.record_batch(func(row)) for batch in batches for row in batch.to_pylist()
        ),
        schema,
    )


def _get_model_params(row: dict) -> np.ndarray:
    return np.array(row["model"])[:, None]


def _with_boundary_odds(segments: DataFrame, fits: DataFrame) -> DataFrame:
    """Join segments to their models in ``fits`` and add ``edges``, the forward and backward odds at their boundaries."""

    def compute_boundary_odds(row: dict) -> dict:
        transfer_matrices = np.transpose(row["summaries"])
        forward = np.append(1, _propagate_odds(transfer_matrices, None)[:-1])
        backward = np.append(
            1, _propagate_odds(_reverse_steps(transfer_matrices), None)[:-1]
        )[::-1]
        return {
            "key": [row["key"]] * len(forward),
            "section": row["sections"],
            "edges": list(np.c_[forward, backward]),
        }

    with_models = segments.join(fits.select("key", "model"), "key")
    transfer_matrices = _summarise_segments(
        with_models,
        lambda row, chain: _compose_steps(
            _compute_steps(chain, _get_model_params(row)).matrices
        ),
    )
    boundary_odds = _map_symbols(
        transfer_matrices,
        compute_boundary_odds,
        "key string, section bigint, edges array<double>",
    )
    return with_models.join(boundary_odds, ["key", "section"])


def _fit_segmented_hmm(
    segments: DataFrame, tolerance: float, max_rounds: int, stretch: int | None
) -> DataFrame:
    """Run the equivalent of ``_fit_hmm`` for symbols split across tasks. Each iteration skips converged symbols."""

    def build_fit_record(
        key: str,
        typical_return: float,
        model: np.ndarray,
        log_likelihood: float,
        converged: bool,
    ) -> dict:
        row = {
            "key": key,
            "typical": typical_return,
            "model": np.ravel(model),
            "likelihood": log_likelihood,
            "settled": converged,
        }
        return {name: [value] for name, value in row.items()}

    def init_fit(row: dict) -> dict:
        return build_fit_record(
            row["key"], *_init_model(np.sum(row["summaries"], axis=0)), -np.inf, False
        )

    def e_step(row: dict, chain: _ReturnSequences) -> np.ndarray:
        posterior = _compute_posterior(
            chain, _get_model_params(row), stretch, *row["edges"]
        )
        return np.append(
            _compute_sufficient_stats(chain, _get_model_params(row), posterior),
            posterior.log_likelihood.sum(),
        )

    def m_step(row: dict) -> dict:
        *stats, log_likelihood = np.sum(row["summaries"], axis=0)
        converged = bool(abs(log_likelihood - row["likelihood"]) < tolerance)
        return build_fit_record(
            row["key"],
            row["typical"],
            _maximise_likelihood(stats, row["typical"]),
            log_likelihood,
            converged,
        )

    initial_stats = _summarise_segments(
        segments, lambda _, chain: _compute_initial_stats(chain)
    )
    unconverged = fits = materialize(_map_symbols(initial_stats, init_fit, _FIT_SCHEMA))
    for _ in range(max_rounds):
        sufficient_stats = _summarise_segments(
            _with_boundary_odds(segments, unconverged), e_step
        ).join(unconverged, "key")
        fits = materialize(
            _map_symbols(sufficient_stats, m_step, _FIT_SCHEMA).union(
                fits.where("settled")
            )
        )
        if (unconverged := fits.where("NOT settled")).isEmpty():
            return fits
    raise ConvergenceError(
        f"the regimes of {unconverged.count()} symbols have not settled after {max_rounds} rounds"
    )


def _label_segment(row: dict, chain: _ReturnSequences, stretch: int | None) -> dict:
    p = _compute_posterior(
        chain, _get_model_params(row), stretch, *row["edges"]
    ).turbulent
    symbol = pa.array([row["symbol"]] * len(p), pa.string())
    scale = np.where(p > 0.5, row["model"][1], row["model"][0])
    return {
        "symbol": symbol,
        "at": row["at"],
        "log_return": chain.returns,
        "p": p,
        "scale": scale,
    }


def _compute_initial_stats(chains: _ReturnSequences) -> np.ndarray:
    abs_returns = abs(chains.returns)
    return np.array(
        [
            chains.per_symbol(abs_returns > FLAT_RETURN),
            chains.per_symbol(abs_returns**0.5),
        ]
    )


def _init_model(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each symbol's typical return magnitude and initial model parameters."""
    # The mean square root of the absolute returns gives an initial scale that is robust to outliers.
    n_moves, sqrt_sum = stats
    typical_return = np.maximum(
        1.3 * (sqrt_sum / np.maximum(n_moves, 1)) ** 2, FLAT_RETURN
    )
    model = np.array(
        np.broadcast_arrays(
            typical_return,
            _MIN_SCALE_RATIO * typical_return,
            1 / _CALM_MINUTES,
            1 / _TURBULENT_MINUTES,
        )
    )
    return typical_return, model


class _Steps(NamedTuple):
    """Emission and transition terms for each return.

    ``evidence`` is the turbulent-to-calm likelihood ratio. ``enter`` and ``leave`` are the transition
    probabilities into and out of turbulence since the previous return.
    """

    evidence: np.ndarray
    enter: np.ndarray
    leave: np.ndarray
    calm_log_likelihood: np.ndarray

    @property
    def matrices(self) -> np.ndarray:
        return np.array(
            [
                (1 - self.leave) * self.evidence,
                self.enter * self.evidence,
                self.leave,
                1 - self.enter,
            ]
        )


class _Posterior(NamedTuple):
    """Posterior probability of turbulence at each return and the previous one, and the expected transitions between them."""

    turbulent: np.ndarray
    turbulent_before: np.ndarray
    entries: np.ndarray
    exits: np.ndarray
    log_likelihood: np.ndarray


def _student_t_weight(returns: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Compute each return's Student's t weight: about 1 near the scale, and close to 0 for outliers."""
    return (_DEGREES_OF_FREEDOM + 1) / (_DEGREES_OF_FREEDOM + (returns / scale) ** 2)


def _compute_steps(chains: _ReturnSequences, model: np.ndarray) -> _Steps:
    """Compute each return's update to the odds of turbulence. An infinite gap resets to the stationary distribution."""
    calm_scale, turbulent_scale, p_enter, p_leave = model[:, chains.owner]
    calm_log_density, turbulent_log_density = (
        (_DEGREES_OF_FREEDOM + 1) / 2 * np.log(_student_t_weight(chains.returns, scale))
        - np.log(scale)
        for scale in (calm_scale, turbulent_scale)
    )
    # Stale prices are uninformative. Counting them as evidence would make every price move look turbulent.
    has_moved = abs(chains.returns) > FLAT_RETURN
    likelihood_ratio = np.exp(has_moved * (turbulent_log_density - calm_log_density))
    gap_factor = (1 - abs(1 - p_enter - p_leave) ** chains.minutes) / (
        p_enter + p_leave
    )
    return _Steps(
        likelihood_ratio,
        p_enter * gap_factor,
        p_leave * gap_factor,
        has_moved * calm_log_density,
    )


def _compute_posterior(
    chains: _ReturnSequences,
    model: np.ndarray,
    stretch: int | None,
    forward_init: float = 1.0,
    backward_init: float = 1.0,
) -> _Posterior:
    """Run forward filtering and backward smoothing from the boundary odds ``forward_init`` and ``backward_init``."""
    likelihood_ratio, p_enter, p_leave, calm_log_likelihood = steps = _compute_steps(
        chains, model
    )
    matrices = steps.matrices
    forward_odds = np.append(
        forward_init, _propagate_odds(matrices, stretch, forward_init)
    )
    backward_odds = np.append(
        backward_init, _propagate_odds(_reverse_steps(matrices), stretch, backward_init)
    )[::-1]
    p_turbulent = forward_odds * backward_odds / (1 + forward_odds * backward_odds)

    smoothed = p_turbulent[1:]
    prev_filtered = (forward_odds / (1 + forward_odds))[:-1]
    predicted = prev_filtered * (1 - p_leave) + (1 - prev_filtered) * p_enter
    return _Posterior(
        smoothed,
        turbulent_before=p_turbulent[:-1],
        entries=(1 - prev_filtered) * p_enter * smoothed / predicted,
        exits=prev_filtered * p_leave * (1 - smoothed) / (1 - predicted),
        log_likelihood=calm_log_likelihood
        + np.log1p(predicted * (likelihood_ratio - 1)),
    )


def _reverse_steps(steps: np.ndarray) -> np.ndarray:
    """Transpose the step matrices and reverse their order for the backward pass."""
    return steps[[0, 2, 1, 3], ::-1]


def _compose_steps(steps: np.ndarray) -> np.ndarray:
    """Multiply the step matrices, in order, into a single transfer matrix."""
    matrices = steps.T.reshape(-1, 2, 2)
    while len(matrices) > 1:
        n_paired = len(matrices) // 2 * 2
        matrices = np.concatenate(
            [matrices[1:n_paired:2] @ matrices[:n_paired:2], matrices[n_paired:]]
        )
        matrices /= matrices.max(axis=(1, 2), keepdims=True)
    return matrices.ravel()


def _propagate_odds(
    steps: np.ndarray, stretch: int | None, initial_odds: float = 1.0
) -> np.ndarray:
    """Return the odds after each step, where a step ``(a, b, c, d)`` maps odds x to (ax + b) / (cx + d).

    Each block of ``stretch`` steps is multiplied into one 2x2 transfer matrix, vectorised across blocks. Only
    those matrices are applied sequentially to ``initial_odds``, giving the exact odds at the start of every block.
    """
    n_steps = steps.shape[1]
    stretch = stretch or math.isqrt(n_steps // 20) + 1
    block_steps = (
        np.pad(steps, ((0, 0), (0, -n_steps % stretch)), "edge")
        .reshape(4, -1, stretch)
        .transpose(2, 0, 1)
    )
    upper, lower = np.eye(2)[:, :, None]
    for a, b, c, d in block_steps:
        upper, lower = a * upper + b * lower, c * upper + d * lower
        upper, lower = upper / lower[1], lower / lower[1]

    block_start_odds = [initial_odds]
    for a, b, c, d in np.vstack([upper, lower]).T[:-1].tolist():
        block_start_odds.append(
            (a * block_start_odds[-1] + b) / (c * block_start_odds[-1] + d)
        )
    odds = [np.array(block_start_odds)]
    for a, b, c, d in block_steps:
        odds.append((a * odds[-1] + b) / (c * odds[-1] + d))
    return np.transpose(odds[1:]).ravel()[:n_steps]


def _compute_sufficient_stats(
    chains: _ReturnSequences, model: np.ndarray, posterior: _Posterior
) -> np.ndarray:
    """Compute the expected sufficient statistics for each symbol in ``chains``.

    Each state, calm first, has four: weighted sum of squared returns, number of price moves, number of
    outgoing transitions, and minutes spent in the state.
    """
    has_moved = abs(chains.returns) > FLAT_RETURN
    is_consecutive = chains.minutes == 1

    def compute_state_stats(
        prob: np.ndarray,
        prev_prob: np.ndarray,
        transitions: np.ndarray,
        scale: np.ndarray,
    ) -> list:
        squares = (
            prob
            * _student_t_weight(chains.returns, scale[chains.owner])
            * chains.returns**2
        )
        return list(
            map(
                chains.per_symbol,
                (
                    squares,
                    prob * has_moved,
                    transitions * is_consecutive,
                    prev_prob * is_consecutive,
                ),
            )
        )

    calm_stats = compute_state_stats(
        1 - posterior.turbulent,
        1 - posterior.turbulent_before,
        posterior.entries,
        model[0],
    )
    return np.array(
        calm_stats
        + compute_state_stats(
            posterior.turbulent, posterior.turbulent_before, posterior.exits, model[1]
        )
    )


def _maximise_likelihood(stats: np.ndarray, typical_return: np.ndarray) -> list:
    """Run the M-step: re-estimate the model parameters from the output of ``_compute_sufficient_stats``."""

    def estimate_scale(sum_squares: np.ndarray, n_moves: np.ndarray) -> np.ndarray:
        return np.sqrt(sum_squares / np.maximum(n_moves, 1e-12))

    def estimate_transition_prob(
        n_transitions: np.ndarray, minutes: np.ndarray, prior_minutes: int
    ) -> np.ndarray:
        return (n_transitions + _PRIOR_EPISODES) / (
            minutes + _PRIOR_EPISODES * prior_minutes
        )

    calm_stats, turbulent_stats = stats[:4], stats[4:]
    calm_scale = np.maximum(estimate_scale(*calm_stats[:2]), typical_return / 2)
    return [
        calm_scale,
        np.maximum(estimate_scale(*turbulent_stats[:2]), _MIN_SCALE_RATIO * calm_scale),
        estimate_transition_prob(*calm_stats[2:], _CALM_MINUTES),
        estimate_transition_prob(*turbulent_stats[2:], _TURBULENT_MINUTES),
    ]
