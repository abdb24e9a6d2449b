"""Estimate alpha and beta with the Huber loss, which penalizes large residuals linearly rather than quadratically."""

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import varies
from tickerloom.operators.arrays import Columns, map_chunks
from tickerloom.operators.performance import with_excess_returns
from tickerloom.schemas import build_uniform_schema

# Huber's tuning constant for 95% efficiency, divided by the median absolute value of a standard normal.
_CUTOFF_PER_MEDIAN_RESIDUAL = 1.345 / 0.6745
_NEGLIGIBLE_CUTOFF = 1e-12
_MAX_STEPS = 100_000
_SERIES_PER_CHUNK = 1000

_FIT = {"symbol": "string", "n": "bigint"} | build_uniform_schema(
    "double", "cutoff", "alpha", "beta", "loss"
)


def fit_huber_regressions(paired: DataFrame, min_periods: int = 24) -> DataFrame:
    """Fit a robust regression on `benchmark_ret` per symbol, also returning the `cutoff` used and the minimized `loss`.

    The cutoff is fixed up front from the median absolute residual of the ordinary least squares fit.
    """
    series = (
        with_excess_returns(paired)
        .groupBy("symbol")
        .agg(
            *named_columns(
                n="count(a)",
                can_fit=varies("b"),
                pairs="sort_array(collect_list(struct(trade_date, a, b)))",
            )
        )
    )
    eligible_series = series.filter(f"n >= {min_periods} AND can_fit").select(
        "symbol", "n", "pairs.a", "pairs.b"
    )
    return map_chunks(eligible_series, _fit_chunk, _FIT, _SERIES_PER_CHUNK)


def _fit_chunk(series: Columns) -> Columns:
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        return series | _fit_batch(
            np.nan_to_num(series["a"]),
            np.nan_to_num(series["b"]),
            ~np.isnan(series["a"]),
        )


def _fit_batch(a: np.ndarray, b: np.ndarray, valid_mask: np.ndarray) -> Columns:
    """Fit all series in a chunk at once, iterating only on those whose loss is still decreasing."""
    line = _solve_weighted_least_squares(b, valid_mask, a)
    residuals = _residuals(a, b, valid_mask, line)
    median_residual = np.nanmedian(
        np.where(valid_mask, abs(residuals), np.nan), axis=1, keepdims=True
    )
    cutoff = _CUTOFF_PER_MEDIAN_RESIDUAL * median_residual
    cutoff[cutoff < _NEGLIGIBLE_CUTOFF] = 0
    loss = _huber_loss(residuals, cutoff)
    active = np.flatnonzero(cutoff)
    for _ in range(_MAX_STEPS):
        if not len(active):
            break
        next_line, next_loss = _descent_step(
            a[active], b[active], valid_mask[active], cutoff[active], line[active]
        )
        improved = next_loss < loss[active]
        active = active[improved]
        line[active], loss[active] = next_line[improved], next_loss[improved]
    if len(active):
        raise ArithmeticError(
            f"{len(active)} robust lines did not settle in {_MAX_STEPS} steps."
        )
    return {
        "cutoff": cutoff[:, 0],
        "alpha": line[:, 0],
        "beta": line[:, 1],
        "loss": loss,
    }


def _descent_step(
    a: np.ndarray,
    b: np.ndarray,
    valid_mask: np.ndarray,
    cutoff: np.ndarray,
    line: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Take an iteratively reweighted least squares (IRLS) step or a Newton step, whichever gives the lower loss.

    IRLS guarantees descent, while Newton's method terminates at the exact optimum.
    """
    residuals = _residuals(a, b, valid_mask, line)
    clipped_residuals = np.clip(residuals, -cutoff, cutoff)
    irls_line = line + _solve_weighted_least_squares(
        b, valid_mask * np.minimum(1, cutoff / abs(residuals)), clipped_residuals
    )
    newton_line = line + _solve_weighted_least_squares(
        b, valid_mask & (abs(residuals) <= cutoff), clipped_residuals
    )
    irls_loss = _huber_loss(_residuals(a, b, valid_mask, irls_line), cutoff)
    newton_loss = _huber_loss(_residuals(a, b, valid_mask, newton_line), cutoff)
    use_newton = newton_loss < irls_loss
    return np.where(use_newton[:, None], newton_line, irls_line), np.where(
        use_newton, newton_loss, irls_loss
    )


def _solve_weighted_least_squares(
    b: np.ndarray, weights: np.ndarray, weighted_targets: np.ndarray
) -> np.ndarray:
    """Return the (intercept, slope) of each row's weighted least squares regression on `b`."""
    total_weight = weights.sum(axis=1)
    mean = (weights * b).sum(axis=1) / total_weight
    centred = b - mean[:, None]
    slope = np.vecdot(weighted_targets, centred) / np.vecdot(weights * centred, centred)
    return np.column_stack(
        [weighted_targets.sum(axis=1) / total_weight - slope * mean, slope]
    )


def _residuals(
    a: np.ndarray, b: np.ndarray, valid_mask: np.ndarray, line: np.ndarray
) -> np.ndarray:
    return (a - line[:, :1] - line[:, 1:] * b) * valid_mask


def _huber_loss(residuals: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    clipped = np.minimum(abs(residuals), cutoff)
    return np.vecdot(clipped, abs(residuals) - clipped / 2)
