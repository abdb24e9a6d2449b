"""Cross-sectional analysis of a return panel by sector and by momentum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.operators import performance
from tickerloom.operators.ordering import top_k, with_position

# Round scores to this many decimals before ranking, so that floating-point error cannot reorder ties.
RANK_DECIMALS = 9


def sector_returns(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the equal-weighted and cap-weighted mean return per exchange, sector and date."""
    weights_df = companies.selectExpr(
        "*", "if(mkt_cap_usd > 0, mkt_cap_usd, NULL) AS cap"
    )
    return (
        panel.filter("ret IS NOT NULL")
        .join(weights_df, "symbol")
        .groupBy("stock_mkt_name", "sector", "trade_date")
        .agg(
            *named_columns(
                n_symbols="count(*)",
                equal_weighted_ret="avg(ret)",
                cap_weighted_ret="sum(cap * ret) / sum(cap)",
            )
        )
    )


def sector_leaders(panel: DataFrame, companies: DataFrame, k: int) -> DataFrame:
    """Return the top `k` symbols in each sector by annualized Sharpe ratio."""
    scores_df = performance.compute_measures(panel).select(
        "symbol", "annualized_sharpe", "annualized_return"
    )
    sectors_df = (
        companies.filter("sector IS NOT NULL").select("sector", "symbol").distinct()
    )
    candidates_df = scores_df.filter("annualized_sharpe IS NOT NULL").join(
        sectors_df, "symbol"
    )
    leaders_df = top_k(
        candidates_df,
        ["sector"],
        f"round(annualized_sharpe, {RANK_DECIMALS}) DESC, symbol",
        k,
    )
    return leaders_df.select(
        "sector", "place", "symbol", "annualized_sharpe", "annualized_return"
    )


def momentum_deciles(panel: DataFrame, lookback: int = 12) -> DataFrame:
    """Compute the mean return per date and decile, ranking symbols by return over the previous `lookback` periods."""
    window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-lookback, -1)
    )
    history_df = panel.withColumns(
        {
            "past_growth": F.product(F.expr("1 + ret")).over(window),
            "n_past": F.count("ret").over(window),
        }
    )
    eligible_df = history_df.filter(
        f"n_past = {lookback} AND ret IS NOT NULL"
    ).selectExpr(
        *panel.columns,
        "past_growth - 1 AS past_return",
        f"round(past_growth - 1, {RANK_DECIMALS}) AS score",
    )
    return (
        with_position(eligible_df, ["trade_date"], ["score", "symbol"])
        .groupBy(
            "trade_date",
            *named_columns(decile="int(10 * (position - 1) DIV group_size) + 1"),
        )
        .agg(
            *named_columns(
                n_symbols="count(*)",
                mean_past_return="avg(past_return)",
                mean_ret="avg(ret)",
            )
        )
    )
