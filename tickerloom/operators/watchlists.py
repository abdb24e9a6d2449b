"""Reports on analysts' watchlists (watchlist_id, symbol, benchmark_symbol).

A popular symbol or benchmark can appear in a large share of watchlists, so every join to the return
panel is salted.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import compound_rate, slope, stdev
from tickerloom.operators import performance
from tickerloom.operators.arrays import Columns, n_rows
from tickerloom.operators.panel_views import to_vectors
from tickerloom.operators.performance import growth_aggregates, with_excess_returns
from tickerloom.operators.series import with_wealth
from tickerloom.operators.skew import join_skewed
from tickerloom.operators.tiles import Tile, compare_tiles
from tickerloom.schemas import build_uniform_schema
from tickerloom.workspace import checkpoint

# Keep blocks small because every symbol pair in a tile produces an output row.
BLOCK_SIZE = 256
PAIR_KEY = ["symbol", "benchmark_symbol"]

_CANCELLATION_THRESHOLD = 1e-4
_COMOVEMENT_SCHEMA = {
    "watchlist_id": "bigint",
    **build_uniform_schema("string", "symbol_a", "symbol_b"),
    "n": "bigint",
    **build_uniform_schema("double", "covariance", "correlation"),
}


def members(watchlists: DataFrame, per_symbol: DataFrame) -> DataFrame:
    """Join each distinct `watchlist_id` and symbol to the matching rows of `per_symbol`."""
    watchlist_symbols = (
        watchlists.filter("symbol IS NOT NULL")
        .select("watchlist_id", "symbol")
        .distinct()
    )
    return join_skewed(watchlist_symbols, per_symbol, ["symbol"])


def choices(watchlists: DataFrame) -> DataFrame:
    """Return the distinct watchlist entries that have both an asset and a benchmark."""
    return watchlists.select("watchlist_id", *PAIR_KEY).dropna().distinct()


def paired_returns(watchlists: DataFrame, panel: DataFrame) -> DataFrame:
    """Return `ret` and `benchmark_ret` by date for each asset-benchmark pair, deduplicated across watchlists.

    `outcome` indicates whether the panel has both series. A pair with neither series still produces one row.
    """
    pairs = choices(watchlists).select(PAIR_KEY).distinct()
    unpivoted = pairs.selectExpr(
        "*", "stack(2, true, symbol, false, benchmark_symbol) AS (is_asset, name)"
    )
    joined = join_skewed(
        unpivoted,
        to_vectors(panel).selectExpr("symbol AS name", "dates", "returns"),
        ["name"],
        "left",
    )
    series = named_columns(
        dates="first(dates, true)",
        asset="first(returns) FILTER (WHERE is_asset)",
        benchmark="first(returns) FILTER (WHERE NOT is_asset)",
    )
    outcome = "CASE WHEN asset IS NULL THEN 'no_asset' WHEN benchmark IS NULL THEN 'no_benchmark' ELSE 'ok' END"
    periods = "inline_outer(arrays_zip(dates, asset, benchmark)) AS (trade_date, ret, benchmark_ret)"
    return (
        joined.groupBy(PAIR_KEY)
        .agg(*series)
        .selectExpr(*PAIR_KEY, f"{outcome} AS outcome", periods)
    )


def join_to_watchlists(watchlists: DataFrame, per_pair: DataFrame) -> DataFrame:
    """Join each asset-benchmark pair's rows to every watchlist that contains the pair."""
    return join_skewed(choices(watchlists), per_pair, PAIR_KEY).select(
        "watchlist_id", *per_pair.columns
    )


def chart_series(paired: DataFrame) -> DataFrame:
    """Compute asset and benchmark cumulative returns and drawdowns over their overlapping periods in `paired_returns`."""
    overlapping = paired.dropna(subset=["ret", "benchmark_ret"]).selectExpr(
        "*", f"struct({', '.join(PAIR_KEY)}) AS pair"
    )
    cumulative_window = (
        "OVER (PARTITION BY pair ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    )
    prefixes = ("", "benchmark_")
    return with_wealth(
        overlapping, "pair", wealth="ret", benchmark_wealth="benchmark_ret"
    ).selectExpr(
        *PAIR_KEY,
        "trade_date",
        *(f"{prefix}wealth - 1 AS {prefix}cumulative_return" for prefix in prefixes),
        *(
            f"{prefix}wealth / greatest(1D, max({prefix}wealth) {cumulative_window}) - 1 AS {prefix}drawdown"
            for prefix in prefixes
        ),
    )


def capm_measures(paired: DataFrame) -> DataFrame:
    """Compute CAPM measures for each pair from `paired_returns` that has both series in the panel."""
    pair_series = paired.filter("outcome = 'ok'").withColumn(
        "symbol", F.struct(*PAIR_KEY)
    )
    measures = performance.compute_measures(
        pair_series.select("symbol", "trade_date", "ret", "benchmark_ret")
    )
    return performance.table(measures, performance.CAPM).selectExpr(
        "symbol.*", "* EXCEPT (symbol)"
    )


def build_report(
    watchlists: DataFrame, panel: DataFrame, periods_per_year: int = 12
) -> DataFrame:
    """Compare each watchlist asset with its benchmark over the periods in which both have a return."""
    totals = (
        with_excess_returns(paired_returns(watchlists, panel))
        .groupBy(*PAIR_KEY, "outcome")
        .agg(
            *named_columns(
                n="count(a)",
                a_mean="avg(a)",
                b_mean="avg(b)",
                a_stdev=stdev("a"),
                beta=slope("a", "b"),
            ),
            *growth_aggregates(a_growth="a", b_growth="b"),
        )
    )
    measures = totals.selectExpr(
        *PAIR_KEY,
        "outcome",
        "n",
        "a_growth - 1 AS cumulative_return",
        f"{compound_rate('a_growth', 'n', periods_per_year)} AS annualized_return",
        f"{compound_rate('b_growth', 'n', periods_per_year)} AS benchmark_annualized_return",
        f"sqrt({periods_per_year}) * a_stdev AS annualized_stdev",
        "a_mean - beta * b_mean AS alpha",
        "beta",
    )
    return join_to_watchlists(watchlists, measures)


def portfolio_returns(watchlists: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted portfolio returns, using the members that have a return on each date."""
    member_returns = members(watchlists, panel.filter("ret IS NOT NULL"))
    portfolios = member_returns.groupBy("watchlist_id", "trade_date").agg(
        *named_columns(n_members="count(*)", ret="avg(ret)")
    )
    wealth = with_wealth(portfolios, "watchlist_id", wealth="ret")
    return wealth.selectExpr(*portfolios.columns, "wealth - 1 AS cumulative_return")


def correlation_matrices(
    watchlists: DataFrame, panel: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the upper triangle of each watchlist's covariance and correlation matrices over pairwise-complete periods."""
    series = checkpoint(
        members(watchlists, to_vectors(panel).select("symbol", "returns"))
    )
    return compare_tiles(
        series, ["watchlist_id"], _pairwise_moments, _COMOVEMENT_SCHEMA, block_size
    ).selectExpr(
        "watchlist_id",
        "least(symbol_a, symbol_b) AS symbol_a",
        "greatest(symbol_a, symbol_b) AS symbol_b",
        "n",
        "covariance",
        "correlation",
    )


def _pairwise_moments(tile: Tile) -> Columns:
    shape = n_rows(tile.left), n_rows(tile.right)
    left_idx, right_idx = (
        np.triu_indices(shape[0], 1)
        if tile.is_diagonal
        else np.indices(shape).reshape(2, -1)
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        n, xx, yy, xy = _centred_products(tile.left["returns"], tile.right["returns"])[
            :, left_idx, right_idx
        ]
        covariance = np.where(n > 1, xy / (n - 1), np.nan)
        correlation = np.where(n > 1, np.clip(xy / np.sqrt(xx * yy), -1, 1), np.nan)
    return {
        "watchlist_id": tile.left["watchlist_id"][left_idx],
        "symbol_a": tile.left["symbol"][left_idx],
        "symbol_b": tile.right["symbol"][right_idx],
        "n": n.astype(np.int64),
        "covariance": covariance,
        "correlation": correlation,
    }


def _centred_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute n and the centred sums xx, yy and xy for each pair of left and right rows over their overlapping periods.

    Matrix products compute all pairs at once. The few pairs affected by catastrophic cancellation,
    such as those that are constant where they overlap, are then recomputed directly.
    """
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    x = np.nan_to_num(_subtract_first_value(left))
    y = np.nan_to_num(_subtract_first_value(right))
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    raw_xx, raw_yy = x**2 @ has_y.T, has_x @ y.T**2
    xx = raw_xx - sum_x**2 / n
    yy = raw_yy - sum_y**2 / n
    xy = x @ y.T - sum_x * sum_y / n

    i, j = np.nonzero(
        (n > 1)
        & (
            (xx < _CANCELLATION_THRESHOLD * raw_xx)
            | (yy < _CANCELLATION_THRESHOLD * raw_yy)
        )
    )
    if len(i):
        x = _deviations(left[i], has_y[j])
        y = _deviations(right[j], has_x[i])
        xx[i, j], yy[i, j], xy[i, j] = np.vecdot(x, x), np.vecdot(y, y), np.vecdot(x, y)
    return np.stack([n, xx, yy, xy])


def _subtract_first_value(rows: np.ndarray) -> np.ndarray:
    """Subtract each row's first non-NaN value, so that a constant row becomes exactly zero."""
    return rows - np.take_along_axis(
        rows, np.isnan(rows).argmin(axis=1, keepdims=True), axis=1
    )


def _deviations(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    shifted = _subtract_first_value(np.where(mask, rows, np.nan))
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))
