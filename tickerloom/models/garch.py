"""GARCH(1,1) with variance targeting, fitted to each return series by maximum likelihood.

In units of the long-run variance, h(t+1) = 1 - alpha - beta + alpha * e(t)^2 + beta * h(t), where
alpha is reported as `shock_weight` and beta as `memory_weight`. This equals 1 + alpha * s(t+1), where
s is the sum of past e^2 - 1 discounted by beta, so one discounted sum can be reused for every alpha.
The likelihood can have several local maxima; a full grid search locates the highest and a shrinking
local grid refines it.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.operators.arrays import Columns, map_chunks
from tickerloom.operators.panel_views import to_vectors
from tickerloom.operators.skew import repartition_by_key
from tickerloom.schemas import build_uniform_schema

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.02
_FINEST_STEP = 1e-5
_MAX_REFINEMENTS = 100_000
_SERIES_PER_CHUNK = 100
_LOCAL_GRID = np.arange(-2, 3)

_ESTIMATES = build_uniform_schema(
    "double",
    "long_run_variance",
    "shock_weight",
    "memory_weight",
    "log_likelihood",
    "next_day_stdev",
)
_FIT = {"symbol": "string", "n": "bigint"} | _ESTIMATES


def forecast_volatility(panel: DataFrame, min_periods: int = 250) -> DataFrame:
    """Return GARCH parameters and next-period volatility for each non-constant series of at least `min_periods`."""
    series = (
        to_vectors(panel)
        .filter(f"n >= {min_periods} AND varies")
        .select("symbol", "n", "returns")
    )
    return map_chunks(
        repartition_by_key(series, "symbol"), _fit_chunk, _FIT, _SERIES_PER_CHUNK
    )


def _fit_chunk(series: Columns) -> Columns:
    estimates = np.array(
        [_fit_series(returns[~np.isnan(returns)]) for returns in series["returns"]]
    )
    return series | dict(zip(_ESTIMATES, estimates.T))


def _fit_series(returns: np.ndarray) -> tuple[float, ...]:
    squared_residuals = (returns - returns.mean()) ** 2
    variance = squared_residuals.mean()
    squared_residuals /= variance

    grid = np.arange(0, MAX_PERSISTENCE, _GRID_STEP)
    deviance, alpha, beta = _grid_search(squared_residuals, grid, grid)
    step = _GRID_STEP / 2
    for _ in range(_MAX_REFINEMENTS):
        local_best = _grid_search(
            squared_residuals, alpha + step * _LOCAL_GRID, beta + step * _LOCAL_GRID
        )
        if local_best[0] < deviance:
            deviance, alpha, beta = local_best
        elif (step := step / 4) < _FINEST_STEP:
            break
    else:
        raise ArithmeticError(
            f"The GARCH weights did not settle in {_MAX_REFINEMENTS} refinements."
        )

    log_likelihood = -0.5 * (len(returns) * math.log(2 * math.pi * variance) + deviance)
    next_variance = variance * (
        1
        + alpha
        * _discounted_innovation_sums(squared_residuals, np.array([beta]))[0, -1]
    )
    return variance, alpha, beta, log_likelihood, math.sqrt(next_variance)


def _grid_search(
    squared_residuals: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float]:
    """Return (deviance, alpha, beta) for the feasible parameter pair with the lowest deviance."""
    alphas = alphas[alphas >= 0]
    betas = betas[(betas >= 0) & (betas + alphas[0] <= MAX_PERSISTENCE)]
    candidates = []
    for beta, innovation_sums in zip(
        betas, _discounted_innovation_sums(squared_residuals, betas)
    ):
        feasible_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        variances = 1 + np.outer(feasible_alphas, innovation_sums[:-1])
        deviances = (
            np.log(variances).sum(axis=1) + np.reciprocal(variances) @ squared_residuals
        )
        candidates.append((deviances.min(), feasible_alphas[deviances.argmin()], beta))
    return min(candidates)


def _discounted_innovation_sums(
    squared_residuals: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute s(1..n+1) for each beta, using a prefix scan that doubles its stride on every pass."""
    sums = np.tile(np.concatenate([[0], squared_residuals - 1]), (len(betas), 1))
    stride = 1
    while stride < len(squared_residuals):
        sums[:, stride:] += betas[:, None] ** stride * sums[:, :-stride]
        stride *= 2
    return sums
