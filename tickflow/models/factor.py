"""Estimate the market factor: the first (uncentred) principal component of all symbols' scaled returns.

Given the sparse returns matrix A (minutes by symbols, unit-norm columns), the factor is the leading
eigenvector of A'A. A restarted block Krylov method finds it without forming A'A: each multiplication
takes two joins. All vectors stay distributed; only their small Gram matrix is collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tickflow.models import ConvergenceError
from tickflow.operators.joins import lookup_join
from tickflow.operators.market import FLAT_RETURN
from tickflow.operators.returns import compute_minute_returns
from tickflow.sources.scratch import materialize

# Number of basis vectors added per iteration, and number of Ritz vectors retained on restart.
_NEW, _KEPT = 6, 12

# Early iterations can appear to converge to a smaller eigenvalue before the dominant one emerges.
_MIN_STEPS = 3


def fit_market_factor(
    bars: DataFrame,
    min_returns: int = 30,
    tolerance: float = 1e-5,
    max_steps: int = 100,
) -> DataFrame:
    """Return each symbol's ``loading`` on the market factor, and the factor's explained variance ratio.

    Iteration stops when that ratio is estimated to be within a relative ``tolerance`` of its maximum.
    """
    returns = materialize(compute_minute_returns(bars))
    # Equal loadings are usually a good initial guess; the pseudo-random vectors cover markets where they are not.
    initial_block_sql = ", ".join(
        ["1D", *(f"xxhash64(symbol, {i}) / 9.3e18" for i in range(1, _NEW))]
    )
    state = materialize(
        returns.groupBy("symbol")
        .agg(
            count("*").alias("n_returns"),
            expr("sqrt(sum(log_return * log_return)) AS norm"),
            expr("max(abs(log_return)) AS largest"),
        )
        .where(f"n_returns >= {min_returns:d} AND largest > {FLAT_RETURN}")
    ).selectExpr(
        "*",
        "array() AS basis",
        "array() AS image",
        f"array({initial_block_sql}) AS fresh",
    )

    basis_size = _NEW
    for step in range(1, max_steps + 1):
        subspace = materialize(_extend_basis(state, returns))
        gram = _compute_gram_matrix(subspace, basis_size)
        if gram is None:
            return subspace.selectExpr(
                "symbol", "n_returns", "0D AS loading", "0D AS explained_share"
            )
        ritz_values, coeffs, residuals = _compute_ritz_pairs(gram, basis_size)
        if step >= _MIN_STEPS and _has_converged(ritz_values, residuals, tolerance):
            break
        state = _restart_basis(subspace, ritz_values, coeffs)
        basis_size = coeffs.shape[1] + _NEW
    else:
        raise ConvergenceError(
            f"the market factor has not settled after {max_steps} steps"
        )

    basis_sums = gram[-1, :basis_size]
    n_symbols = gram[-1, -1]
    leading_coeffs = (
        coeffs[:, 0] if basis_sums[: len(coeffs)] @ coeffs[:, 0] >= 0 else -coeffs[:, 0]
    )
    return subspace.select(
        "symbol",
        "n_returns",
        expr(_linear_combination_sql("basis", leading_coeffs)).alias("loading"),
        lit(float(ritz_values[0] / n_symbols)).alias("explained_share"),
    )


def _extend_basis(state: DataFrame, returns: DataFrame) -> DataFrame:
    """Append the ``fresh`` vectors to ``basis``, and their products with A'A to ``image``."""
    sums_sql = ", ".join(f"sum(log_return * vector[{i}])" for i in range(_NEW))
    vectors = state.selectExpr("symbol", "transform(fresh, v -> v / norm) AS vector")
    for join_key, group_key in (("symbol", "window_start"), ("window_start", "symbol")):
        joined_df = lookup_join(returns, vectors, [join_key], group_key)
        vectors = joined_df.groupBy(group_key).agg(expr(f"array({sums_sql}) AS vector"))
    return state.join(vectors, "symbol").selectExpr(
        "symbol",
        "n_returns",
        "norm",
        "concat(basis, fresh) AS basis",
        "concat(image, transform(vector, v -> v / norm)) AS image",
    )


def _compute_gram_matrix(subspace: DataFrame, basis_size: int) -> np.ndarray | None:
    """Return the Gram matrix of ``basis``, ``image`` and the all-ones vector, or None if there are no symbols."""
    inner_products = [
        expr(f"sum(value * vectors[{i}])") for i in range(2 * basis_size + 1)
    ]
    rows = (
        subspace.selectExpr("concat(basis, image, array(1D)) AS vectors")
        .selectExpr("vectors", "posexplode(vectors) AS (number, value)")
        .groupBy("number")
        .agg(*inner_products)
        .collect()
    )
    return np.array(sorted(rows))[:, 1:] if rows else None


def _compute_ritz_pairs(
    gram: np.ndarray, basis_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz and return the top Ritz values, their basis coefficients and their residual norms."""
    basis = slice(0, basis_size)
    image = slice(basis_size, 2 * basis_size)
    norms = np.sqrt(np.diag(gram[basis, basis]))
    scale = np.divide(1, norms, out=np.zeros(basis_size), where=norms > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[basis, basis] * np.outer(scale, scale)
    )
    is_independent = eigenvalues > 1e-8
    orthonormal = (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )

    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ gram[basis, image] @ orthonormal
    )
    ritz_values = ritz_values[::-1][:_KEPT]
    coeffs = orthonormal @ rotation[:, ::-1][:, :_KEPT]
    squared_image_norms = np.einsum("ik,ij,jk->k", coeffs, gram[image, image], coeffs)
    return (
        ritz_values,
        coeffs,
        np.sqrt(np.maximum(squared_image_norms - ritz_values**2, 0)),
    )


def _has_converged(
    ritz_values: np.ndarray, residuals: np.ndarray, tolerance: float
) -> bool:
    """Return whether the leading Ritz value is within ``tolerance``, by its residual norm or Temple's bound."""
    max_error = tolerance * ritz_values[0]
    spectral_gap = ritz_values[0] - (ritz_values + residuals)[1:].max(initial=0)
    return residuals[0] <= max_error or residuals[0] ** 2 <= max_error * spectral_gap


def _linear_combination_sql(array_col: str, coeffs: np.ndarray) -> str:
    coeff_literals = ", ".join(f"{coeff!r}D" for coeff in coeffs.tolist())
    return f"aggregate(zip_with({array_col}, array({coeff_literals}), (v, w) -> v * w), 0D, (a, b) -> a + b)"


def _restart_basis(
    subspace: DataFrame, ritz_values: np.ndarray, coeffs: np.ndarray
) -> DataFrame:
    """Restart from the top Ritz vectors, using the leading residual vectors as the next ``fresh`` block."""
    ritz_columns = {
        name: expr(
            f"array({', '.join(_linear_combination_sql(name, weights) for weights in coeffs.T)})"
        )
        for name in ("basis", "image")
    }
    residual_exprs = [
        f"image[{i}] - {ritz_value!r}D * basis[{i}]"
        for i, ritz_value in enumerate(ritz_values.tolist())
    ]
    next_block_sql = ", ".join((residual_exprs + ["0D"] * _NEW)[:_NEW])
    return subspace.withColumns(ritz_columns).selectExpr(
        "*", f"array({next_block_sql}) AS fresh"
    )
