"""Time series measures of returns: wealth index, drawdowns, calendar-year returns and rolling windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import compound_rate, slope, stdev
from tickerloom.operators.performance import growth_aggregates

# Drawdowns within this tolerance are treated as equal, so floating-point noise does not start an episode.
DRAWDOWN_TOLERANCE = 1e-9

_WINDOW_SPEC = "PARTITION BY symbol ORDER BY trade_date"
_CUMULATIVE_WINDOW = f"OVER ({_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"


def with_wealth(
    df: DataFrame, partition_column: str = "symbol", **returns: str
) -> DataFrame:
    """Add a wealth index column (cumulative growth of 1) for each keyword; null before the first return."""
    cumulative_window = (
        Window.partitionBy(partition_column)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: F.product(F.expr(f"1 + {ret}")).over(cumulative_window)
            for name, ret in returns.items()
        }
    )


def cumulative_returns(paired: DataFrame) -> DataFrame:
    """Compute the compounded return to date of each symbol and of its `benchmark_ret`."""
    wealth = with_wealth(paired, wealth="ret", benchmark_wealth="benchmark_ret")
    return wealth.selectExpr(
        "symbol",
        "trade_date",
        "wealth - 1 AS cumulative_return",
        "benchmark_wealth - 1 AS benchmark_cumulative_return",
    )


def with_drawdown(panel: DataFrame) -> DataFrame:
    """Add `wealth`, its running `peak`, which starts at 1, and the `drawdown` from that peak."""
    peak = f"if(wealth IS NULL, NULL, greatest(1D, max(wealth) {_CUMULATIVE_WINDOW})) AS peak"
    return (
        with_wealth(panel, wealth="ret")
        .selectExpr("*", peak)
        .selectExpr("*", "wealth / peak - 1 AS drawdown")
    )


def drawdown_episodes(panel: DataFrame) -> DataFrame:
    """Return each run of consecutive periods in drawdown, with its start, trough, recovery, length and depth."""
    in_drawdown = f"coalesce(drawdown < -{DRAWDOWN_TOLERANCE}, false)"
    with_episode_ids = with_drawdown(panel).selectExpr(
        "*",
        f"count_if(NOT {in_drawdown}) {_CUMULATIVE_WINDOW} AS episode",
        f"lead(trade_date) OVER ({_WINDOW_SPEC}) AS next_date",
    )
    drawdown_months = with_episode_ids.filter(in_drawdown).selectExpr(
        "*", "min(drawdown) OVER (PARTITION BY symbol, episode) AS lowest"
    )
    episodes = drawdown_months.groupBy("symbol", "episode").agg(
        *named_columns(
            start_date="min(trade_date)",
            trough_date=f"min(trade_date) FILTER (WHERE drawdown <= lowest + {DRAWDOWN_TOLERANCE})",
            recovery_date="max_by(next_date, trade_date)",
            n_months="count(*)",
            depth="min(drawdown)",
        )
    )
    return episodes.drop("episode")


def returns_by_calendar_year(paired: DataFrame) -> DataFrame:
    """Compute each symbol's return per calendar year, and the benchmark return over the same months."""
    benchmark = "if(ret IS NULL, NULL, benchmark_ret)"
    yearly_totals = paired.groupBy(
        "symbol", *named_columns(calendar_year="year(trade_date)")
    ).agg(
        *named_columns(n_months="count(ret)", n_shared=f"count({benchmark})"),
        *growth_aggregates(own="ret", benchmark=benchmark),
    )
    yearly_returns = yearly_totals.selectExpr(
        "symbol",
        "calendar_year",
        "n_months",
        "own - 1 AS year_return",
        "if(n_shared = n_months, benchmark - 1, NULL) AS benchmark_return",
    )
    return yearly_returns.selectExpr(
        "*", "year_return - benchmark_return AS excess_return"
    )


def rolling_measures(
    paired: DataFrame, width: int = 12, periods_per_year: int = 12
) -> DataFrame:
    """Compute beta and annualized return, volatility and Sharpe ratio over each complete window of `width` periods."""
    over_clause = f"OVER ({_WINDOW_SPEC} ROWS {width - 1} PRECEDING)"
    window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - width, 0)
    )
    rolling_stats = paired.select(
        "symbol",
        "trade_date",
        F.product(F.expr("1 + ret")).over(window).alias("growth"),
        *named_columns(
            n=f"count(ret) {over_clause}",
            rolling_stdev=f"sqrt({periods_per_year}) * {stdev('ret', over_clause)}",
            rolling_beta=f"if(count(benchmark_ret) {over_clause} = {width}, {slope('ret', 'benchmark_ret', over_clause)}, NULL)",
        ),
    )
    annualized = (
        "growth - 1"
        if width == periods_per_year
        else compound_rate("growth", "n", periods_per_year)
    )
    return rolling_stats.filter(f"n = {width}").selectExpr(
        "symbol",
        "trade_date",
        f"{annualized} AS rolling_return",
        "rolling_stdev",
        f"try_divide({annualized}, rolling_stdev) AS rolling_sharpe",
        "rolling_beta",
    )
