"""Compute the long-only minimum-variance portfolio for each watchlist.

Treating each member's centred returns as a point, this portfolio is the minimum-norm point of their
convex hull. It needs at most one member per period, so no task has to load a large watchlist: a task
solves for a batch of candidates, Spark then scans the full watchlist for members that would improve
the solution, and this repeats until none remain. The result is the exact optimum.
"""

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.operators.arrays import Columns, map_groups
from tickerloom.operators.ordering import top_k
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import build_uniform_schema
from tickerloom.workspace import checkpoint, materialize_to_parquet

BATCH_SIZE = 500

# A solution has converged once no member could lower its standard deviation by more than this.
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200

_RESULT_SCHEMA = {"watchlist_id": "bigint", "symbol": "string"} | build_uniform_schema(
    "double", "weight", "portfolio_stdev"
)
_SOLUTION_SCHEMA = (
    _RESULT_SCHEMA
    | {"n_candidates": "int"}
    | build_uniform_schema("array<double>", "returns", "gradient")
)


def optimize_weights(members: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the optimal `weight` of each (watchlist_id, symbol, returns) row and its watchlist's `portfolio_stdev`."""
    members = checkpoint(members)
    initial_solutions = _solve_portfolios(
        top_k(members, ["watchlist_id"], "symbol", batch_size)
    )
    small_watchlist_results = initial_solutions.filter(
        f"n_candidates < {batch_size}"
    ).select(*_RESULT_SCHEMA)
    initial_active_set = initial_solutions.filter(
        f"n_candidates = {batch_size} AND weight > 0"
    )
    if initial_active_set.isEmpty():
        return small_watchlist_results
    large_watchlist_ids = initial_active_set.select("watchlist_id").distinct()
    members = checkpoint(join_skewed(members, large_watchlist_ids, ["watchlist_id"]))
    active_set = _refine_active_set(members, initial_active_set, batch_size)
    all_members = join_skewed(
        members.drop("returns"), _distinct_portfolios(active_set), ["watchlist_id"]
    )
    weighted = all_members.join(
        active_set.select("watchlist_id", "symbol", "weight"),
        ["watchlist_id", "symbol"],
        "left",
    )
    return small_watchlist_results.union(
        weighted.fillna({"weight": 0.0}).select(*_RESULT_SCHEMA)
    )


def _refine_active_set(
    members: DataFrame, active_set: DataFrame, batch_size: int
) -> DataFrame:
    """Add the members with the lowest marginal risk to `active_set` and re-solve until none improves the solution."""
    marginal_risk_sql = "aggregate(zip_with(returns, gradient, (r, g) -> r * g), 0D, (s, x) -> s + x) AS marginal_risk"
    for _ in range(_MAX_ITERATIONS):
        risky_portfolios = _distinct_portfolios(active_set).filter(
            f"portfolio_stdev > {_TOLERANCE}"
        )
        scored = join_skewed(members, risky_portfolios, ["watchlist_id"]).selectExpr(
            "*", marginal_risk_sql
        )
        improving_members = scored.filter(
            f"marginal_risk < portfolio_stdev - {_TOLERANCE} * (1 + portfolio_stdev)"
        )
        candidates = improving_members.join(
            active_set, ["watchlist_id", "symbol"], "left_anti"
        )
        top_candidates = top_k(
            candidates, ["watchlist_id"], "marginal_risk, symbol", batch_size
        )
        entering_members = materialize_to_parquet(
            top_candidates.select(members.columns)
        )
        if entering_members.isEmpty():
            return active_set
        active_set = _solve_portfolios(
            entering_members.union(active_set.select(members.columns))
        ).filter("weight > 0")
    raise ArithmeticError(
        f"The portfolio weights did not settle in {_MAX_ITERATIONS} passes."
    )


def _distinct_portfolios(active_set: DataFrame) -> DataFrame:
    return active_set.select(
        "watchlist_id", "portfolio_stdev", "gradient"
    ).dropDuplicates(["watchlist_id"])


def _solve_portfolios(candidates: DataFrame) -> DataFrame:
    candidate_returns = candidates.select("watchlist_id", "symbol", "returns")
    return checkpoint(
        map_groups(
            candidate_returns, ["watchlist_id"], _solve_watchlist, _SOLUTION_SCHEMA
        )
    )


def _solve_watchlist(candidates: Columns) -> Columns:
    returns = candidates["returns"]
    n_candidates, n_periods = returns.shape
    scale = np.sqrt(n_periods - 1)
    points = (returns - returns.mean(axis=1, keepdims=True)) / scale
    weights = _min_norm_weights(points)
    portfolio = weights @ points
    stdev = np.linalg.norm(portfolio)
    gradient = portfolio / (scale * max(stdev, _TOLERANCE))
    return candidates | {
        "weight": weights,
        "portfolio_stdev": np.full(n_candidates, stdev),
        "n_candidates": np.full(n_candidates, n_candidates),
        "gradient": np.tile(gradient, (n_candidates, 1)),
    }


def _min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the convex weights of the minimum-norm point in the convex hull (Wolfe, 1976)."""
    weights = np.zeros(len(points))
    weights[np.vecdot(points, points).argmin()] = 1
    while True:
        current_point = weights @ points
        entering_idx = (points @ current_point).argmin()
        if (
            weights[entering_idx] > 0
            or points[entering_idx] @ current_point >= current_point @ current_point
        ):
            return weights
        next_weights = _add_to_active_set(points, weights, entering_idx)
        if not np.linalg.norm(next_weights @ points) < np.linalg.norm(current_point):
            return weights
        weights = next_weights


def _add_to_active_set(
    points: np.ndarray, weights: np.ndarray, entering_idx: int
) -> np.ndarray:
    """Add the entering point and step towards the affine minimizer, dropping each point whose weight reaches 0."""
    active_set = np.append(np.flatnonzero(weights), entering_idx)
    current = weights[active_set]
    while (target := _affine_min_norm_weights(points[active_set])).min() < 0:
        negative_indices = np.flatnonzero(target < 0)
        step_sizes = current[negative_indices] / (
            current[negative_indices] - target[negative_indices]
        )
        current = np.maximum(current + step_sizes.min() * (target - current), 0)
        leaving_idx = negative_indices[step_sizes.argmin()]
        active_set = np.delete(active_set, leaving_idx)
        current = np.delete(current, leaving_idx)
    result = np.zeros(len(points))
    result[active_set] = target
    return result


def _affine_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm affine combination. They sum to 1 and may be negative."""
    min_norm_idx = np.vecdot(points, points).argmin()
    edges = points - points[min_norm_idx]
    edge_norms = np.linalg.norm(edges, axis=1)
    edge_norms[edge_norms == 0] = 1
    weights = (
        np.linalg.lstsq(edges.T / edge_norms, -points[min_norm_idx])[0] / edge_norms
    )
    weights[min_norm_idx] += 1 - weights.sum()
    return weights
