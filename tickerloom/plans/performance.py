"""Return and risk reports for each symbol in the monthly return panel.

When `symbols` is given, a report reads only the quotes for those symbols and its benchmark, if any.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import diagnostics, performance, risk, series
from tickerloom.operators.panel import BENCHMARK
from tickerloom.operators.performance import MONTHLY_CONVENTIONS, Conventions
from tickerloom.plans.market import Market
from tickerloom.sources.tables import store
from tickerloom.workspace import checkpoint, run_in_parallel, new_scratch_path

_SIDE_TABLES = {
    "return_stats": performance.STATISTICS,
    "return_distribution": performance.DISTRIBUTION,
    "annualized_returns": performance.ANNUALIZED,
    "capm": performance.CAPM,
}


def performance_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    benchmark: str = BENCHMARK,
    symbols: tuple[str, ...] = (),
    conventions: Conventions = MONTHLY_CONVENTIONS,
    database: str | None = None,
) -> DataFrame:
    """Return summary metrics for all symbols, or for `symbols` and the benchmark, and store the four detail tables.

    `target` is used only for output. The panel is computed from the source, or read from `database`
    if it is stored there. A stored panel must be up to date and not screened for extreme returns.
    """
    market = Market(spark, source, database, symbols)
    market.require_unscreened()
    metrics_df = checkpoint(
        performance.compute_measures(market.benchmarked_returns(benchmark), conventions)
    )
    target = target or new_scratch_path(spark)
    tables = {
        name: performance.table(metrics_df, columns)
        for name, columns in _SIDE_TABLES.items()
    }
    run_in_parallel(
        spark,
        [
            partial(store, df, target, name, benchmark=benchmark)
            for name, df in tables.items()
        ],
    )
    flagged_df = metrics_df.withColumn("is_benchmark", F.col("symbol") == benchmark)
    return performance.table(flagged_df, ("is_benchmark", *performance.HEADLINE))


def return_stats(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    conventions: Conventions = MONTHLY_CONVENTIONS,
) -> DataFrame:
    """Compute sixteen summary statistics of each symbol's returns, including a confidence interval for the mean."""
    returns_df = Market(spark, source, database).monthly_returns()
    return performance.table(
        performance.compute_measures(returns_df, conventions), performance.STATISTICS
    )


def return_distribution(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute six dispersion, skewness and kurtosis metrics for each symbol's returns."""
    returns_df = Market(spark, source, database).monthly_returns()
    return performance.table(
        performance.compute_measures(returns_df), performance.DISTRIBUTION
    )


def annualized_returns(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    conventions: Conventions = MONTHLY_CONVENTIONS,
) -> DataFrame:
    """Compute each symbol's cumulative return and its annualized return, volatility and Sharpe ratio."""
    returns_df = Market(spark, source, database).monthly_returns()
    return performance.table(
        performance.compute_measures(returns_df, conventions), performance.ANNUALIZED
    )


def capm(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
    conventions: Conventions = MONTHLY_CONVENTIONS,
    symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Compute twelve CAPM metrics for each symbol against the benchmark, using months where both have a return."""
    returns_df = Market(spark, source, database, symbols).benchmarked_returns(benchmark)
    return performance.table(
        performance.compute_measures(returns_df, conventions), performance.CAPM
    )


def benchmark_aligned_returns(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Align each asset's monthly returns with the benchmark's by date and compute the active return."""
    returns_df = Market(spark, source, database).benchmarked_returns(benchmark)
    return returns_df.filter(F.col("symbol") != benchmark).selectExpr(
        "*", "ret - benchmark_ret AS active_ret"
    )


def cumulative_return_series(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
    symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Compute each symbol's cumulative return series alongside the benchmark's, for charting."""
    return series.cumulative_returns(
        Market(spark, source, database, symbols).benchmarked_returns(benchmark)
    )


def drawdown_series(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Compute each symbol's monthly wealth index, running peak and drawdown."""
    return series.with_drawdown(
        Market(spark, source, database, symbols).monthly_returns()
    ).drop("ret")


def drawdown_episodes(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """List each symbol's drawdown episodes with their start, trough, recovery, duration and depth."""
    return series.drawdown_episodes(Market(spark, source, database).monthly_returns())


def boxplot_summary(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Compute box plot statistics for each symbol's returns: hinges, whiskers, mean and outlier count."""
    return risk.boxplot_stats(
        Market(spark, source, database, symbols).monthly_returns()
    )


def downside_risk(
    spark: SparkSession, source: str, database: str | None = None, tail_percent: int = 5
) -> DataFrame:
    """Compute each symbol's downside deviation, Sortino ratio, VaR, expected shortfall and maximum drawdown."""
    return risk.downside_measures(
        Market(spark, source, database).monthly_returns(), tail_percent
    )


def calendar_year_returns(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compound monthly returns by calendar year and compare each symbol with the benchmark."""
    return series.returns_by_calendar_year(
        Market(spark, source, database).benchmarked_returns(benchmark)
    )


def rolling_performance(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
    months: int = 12,
) -> DataFrame:
    """Compute rolling return, volatility, Sharpe ratio and beta for each symbol and month."""
    return series.rolling_measures(
        Market(spark, source, database).benchmarked_returns(benchmark), months
    )


def capture_ratios(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute each symbol's upside and downside capture ratios and win rates against the benchmark."""
    return diagnostics.capture_ratios(
        Market(spark, source, database).benchmarked_returns(benchmark)
    )


def risk_decomposition(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Decompose each symbol's volatility into systematic and specific (diversifiable) risk."""
    return diagnostics.risk_decomposition(
        Market(spark, source, database).benchmarked_returns(benchmark)
    )


def trailing_returns(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    months: tuple[int, ...] = (12, 36, 60),
) -> DataFrame:
    """Compute each symbol's trailing annualized return and volatility, by default over one, three and five years."""
    return diagnostics.trailing_returns(
        Market(spark, source, database).monthly_returns(), months
    )


def return_autocorrelation(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Test each return series for autocorrelation, which can indicate stale prices and understated volatility."""
    return diagnostics.autocorrelations(
        Market(spark, source, database).monthly_returns()
    )
