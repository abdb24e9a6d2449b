"""Reports that compare symbols by sector, industry, momentum and watchlist."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import correlation, cross_section, risk, watchlists
from tickerloom.operators.panel import BENCHMARK, drop_extreme_series
from tickerloom.operators.panel_views import usable_vectors
from tickerloom.plans.market import Market
from tickerloom.schemas import SOURCE_SCHEMAS
from tickerloom.sources.inputs import create_literal_df
from tickerloom.sources.tables import store
from tickerloom.workspace import checkpoint, new_scratch_path


def sector_returns(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute equal-weighted and cap-weighted monthly returns by exchange and sector, excluding extreme series."""
    market = Market(spark, source, database)
    return cross_section.sector_returns(
        drop_extreme_series(market.monthly_returns()), market.companies()
    )


def sector_leaders(
    spark: SparkSession, source: str, database: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` symbols by Sharpe ratio in each sector, excluding extreme series."""
    market = Market(spark, source, database)
    return cross_section.sector_leaders(
        drop_extreme_series(market.monthly_returns()), market.companies(), k
    )


def momentum_deciles(
    spark: SparkSession, source: str, database: str | None = None, months: int = 12
) -> DataFrame:
    """Rank all symbols each month by trailing return and report each decile's forward return."""
    return cross_section.momentum_deciles(
        Market(spark, source, database).monthly_returns(), months
    )


def industry_peers(
    spark: SparkSession, source: str, database: str | None = None, k: int = 5
) -> DataFrame:
    """Return each company's top `k` industry peers by return correlation."""
    return correlation.nearest_peers(
        _load_industry_members(Market(spark, source, database)), k
    )


def comovement_groups(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Group highly correlated industry peers into connected components, each representing a single exposure."""
    return correlation.comovement_groups(
        _load_industry_members(Market(spark, source, database)), threshold
    )


def approx_correlated_pairs(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    threshold: float = 0.95,
) -> DataFrame:
    """Search the whole market for pairs with highly correlated returns, such as share classes and tracking funds."""
    return correlation.correlated_pairs(
        usable_vectors(Market(spark, source, database).monthly_returns()), threshold
    )


def watchlist_report(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compare each watchlist asset with its benchmark, flagging symbols that have no return series."""
    market = Market(spark, source, database)
    return watchlists.build_report(market.raw("watchlists"), market.monthly_returns())


def watchlist_charts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
    symbols: tuple[str, ...] = (),
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Return cumulative return and drawdown series for each asset and its benchmark; store box plot and CAPM stats.

    If `symbols` is given, compare them with `benchmark` as watchlist 0. Otherwise, use the source watchlists.
    """
    market = Market(spark, source, database, symbols and (*symbols, benchmark))
    rows = [(0, symbol, benchmark) for symbol in symbols]
    watchlists_df = (
        create_literal_df(spark, rows, SOURCE_SCHEMAS["watchlists"])
        if rows
        else market.raw("watchlists")
    )
    symbols_df = (
        watchlists.choices(watchlists_df)
        .selectExpr("explode(array(symbol, benchmark_symbol)) AS symbol")
        .distinct()
    )
    returns = checkpoint(
        market.monthly_returns().join(symbols_df, "symbol", "left_semi")
    )
    paired_returns = checkpoint(watchlists.paired_returns(watchlists_df, returns))
    target = target or new_scratch_path(spark)
    store(risk.boxplot_stats(returns), target, "watchlist_boxplots")
    store(
        watchlists.join_to_watchlists(
            watchlists_df, watchlists.capm_measures(paired_returns)
        ),
        target,
        "watchlist_capm",
    )
    return watchlists.join_to_watchlists(
        watchlists_df, watchlists.chart_series(paired_returns)
    )


def watchlist_portfolio_returns(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Track each watchlist as an equal-weighted portfolio, rebalanced monthly."""
    market = Market(spark, source, database)
    return watchlists.portfolio_returns(
        market.raw("watchlists"), market.monthly_returns()
    )


def watchlist_correlations(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute the covariance and correlation matrices of the assets in each watchlist."""
    market = Market(spark, source, database)
    return watchlists.correlation_matrices(
        market.raw("watchlists"), market.monthly_returns()
    )


def _load_industry_members(market: Market) -> DataFrame:
    return correlation.join_industries(
        usable_vectors(market.monthly_returns()), market.companies()
    )
