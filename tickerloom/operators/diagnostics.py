"""Per-symbol diagnostics: capture ratios, risk decomposition, trailing returns and autocorrelation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import compound_rate, slope, stdev, varies
from tickerloom.operators.performance import growth_aggregates, with_excess_returns

# Must be even so that the chi-squared tail probability of the Ljung-Box test has a closed form.
AUTOCORRELATION_LAGS = 6


def capture_ratios(paired_df: DataFrame) -> DataFrame:
    """Compute each symbol's capture ratio and win rate for the benchmark's up and down periods."""
    agg_exprs = {}
    for direction, condition in {"up": "b > 0", "down": "b < 0"}.items():
        filter_clause = f"FILTER (WHERE {condition})"
        agg_exprs[f"n_{direction}"] = f"count(*) {filter_clause}"
        agg_exprs[f"{direction}_capture"] = (
            f"sum(a) {filter_clause} / sum(b) {filter_clause}"
        )
        agg_exprs[f"{direction}_win_rate"] = f"avg(int(a > b)) {filter_clause}"
    return (
        with_excess_returns(paired_df)
        .groupBy("symbol")
        .agg(*named_columns(**agg_exprs))
    )


def risk_decomposition(paired_df: DataFrame, periods_per_year: int = 12) -> DataFrame:
    """Decompose annualized volatility into systematic and specific risk, whose squares sum to the total variance."""
    fitted_df = with_excess_returns(paired_df).selectExpr(
        "*", f"b * {slope('a', 'b', 'OVER (PARTITION BY symbol)')} AS explained"
    )
    components = {
        "total_risk": "a",
        "systematic_risk": "explained",
        "specific_risk": "a - explained",
    }
    risk_exprs = {
        name: f"sqrt({periods_per_year}) * {stdev(expr)}"
        for name, expr in components.items()
    }
    return fitted_df.groupBy("symbol").agg(*named_columns(n="count(a)", **risk_exprs))


def trailing_returns(
    panel_df: DataFrame, lookbacks: Sequence[int], periods_per_year: int = 12
) -> DataFrame:
    """Compute annualized return and volatility over each trailing window in `lookbacks` that has no missing returns."""
    ranked_df = panel_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS age"
    )
    exploded_df = ranked_df.selectExpr(
        "*",
        f"explode(array({', '.join(map(str, sorted(set(lookbacks))))})) AS n_periods",
    )
    agg_df = (
        exploded_df.filter("age <= n_periods")
        .groupBy("symbol", "n_periods")
        .agg(
            *growth_aggregates(growth="ret"),
            *named_columns(n="count(ret)", stdev=stdev("ret")),
        )
    )
    return agg_df.filter("n = n_periods").selectExpr(
        "symbol",
        "n_periods",
        f"{compound_rate('growth', 'n', periods_per_year)} AS annualized_return",
        f"sqrt({periods_per_year}) * stdev AS annualized_stdev",
    )


def autocorrelations(panel_df: DataFrame) -> DataFrame:
    """Compute each symbol's first autocorrelations and the Ljung-Box test that they are jointly zero.

    Stale or smoothed prices show up as positive autocorrelation. Null returns keep their position
    when lagging and are ignored in the sums.
    """
    lags = range(1, AUTOCORRELATION_LAGS + 1)
    demeaned_df = panel_df.selectExpr(
        "*", "ret - avg(ret) OVER (PARTITION BY symbol) AS d"
    )
    over_clause = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    lagged_df = demeaned_df.selectExpr(
        "*", *(f"lag(d, {k}) {over_clause} AS d{k}" for k in lags)
    )
    rho_exprs = {
        f"rho_{k}": f"if({varies('ret')}, try_divide(sum(d * d{k}), sum(d * d)), NULL)"
        for k in lags
    }
    weighted_sum = " + ".join(f"rho_{k} * rho_{k} / (n - {k})" for k in lags)
    tail_series = " + ".join(
        f"pow(ljung_box / 2, {j}) / {math.factorial(j)}"
        for j in range(AUTOCORRELATION_LAGS // 2)
    )
    return (
        lagged_df.groupBy("symbol")
        .agg(*named_columns(n="count(ret)", **rho_exprs))
        .selectExpr(
            "*",
            f"if(n > {AUTOCORRELATION_LAGS}, n * (n + 2) * ({weighted_sum}), NULL) AS ljung_box",
        )
        .selectExpr("*", f"exp(-ljung_box / 2) * ({tail_series}) AS p_value")
    )
