"""Per-symbol performance tables: statistics, distribution, annualized returns and CAPM.

All tables derive from the same per-symbol aggregates, so any number of them needs only one
aggregation, and Spark prunes the aggregates that a table does not use. Undefined values are null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import (
    compound_rate,
    correlation,
    slope,
    stdev,
    varies,
)
from tickerloom.functions.student_t import correlation_p_value, critical_value

STATISTICS = (
    "observations",
    "nas",
    "minimum",
    "q1",
    "median",
    "arithmetic_mean",
    "geometric_mean",
    "q3",
    "maximum",
    "se_mean",
    "lcl_mean",
    "ucl_mean",
    "variance",
    "stdev",
    "skewness",
    "excess_kurtosis AS kurtosis",
)
DISTRIBUTION = (
    "stdev",
    "skewness",
    "kurtosis",
    "excess_kurtosis",
    "sample_skewness",
    "sample_excess_kurtosis",
)
ANNUALIZED = (
    "observations AS n",
    "cumulative_return",
    "annualized_return",
    "annualized_stdev",
    "annualized_sharpe",
)
CAPM = (
    "n_pairs AS n",
    "alpha",
    "beta",
    "beta_bull",
    "beta_bear",
    "r_squared",
    "annualized_alpha",
    "correlation",
    "correlation_p_value",
    "tracking_error",
    "active_premium",
    "information_ratio",
    "treynor_ratio",
)
HEADLINE = (
    "observations",
    "nas",
    "median",
    "arithmetic_mean",
    "geometric_mean",
    "stdev",
    "skewness",
    "excess_kurtosis",
    "annualized_return",
    "annualized_stdev",
    "annualized_sharpe",
    "cumulative_return",
    "alpha",
    "beta",
    "r_squared",
    "tracking_error",
    "information_ratio",
    "treynor_ratio",
)


@dataclass(frozen=True)
class Conventions:
    """Parameters for computing performance measures.

    Attributes:
        periods_per_year: 12 for monthly returns, 252 for daily returns.
        risk_free: The risk-free return per period.
        confidence: The level of the confidence interval for the mean.
    """

    periods_per_year: int = 12
    risk_free: float = 0.0
    confidence: float = 0.95


MONTHLY_CONVENTIONS = Conventions()


def compute_measures(
    panel_df: DataFrame, conventions: Conventions = MONTHLY_CONVENTIONS
) -> DataFrame:
    """Compute all measures per symbol. CAPM measures are included only if the panel has `benchmark_ret`."""
    agg_exprs = _asset_aggregates(conventions)
    projections = _asset_formulas(conventions)
    if "benchmark_ret" in panel_df.columns:
        panel_df = with_excess_returns(panel_df, conventions.risk_free)
        agg_exprs += _capm_aggregates(conventions)
        projections = [
            asset | capm
            for asset, capm in zip(
                projections, _capm_formulas(conventions), strict=True
            )
        ]
    measures_df = panel_df.groupBy("symbol").agg(*agg_exprs)
    for exprs in projections:
        measures_df = measures_df.select("*", *named_columns(**exprs))
    return measures_df


def table(measures_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select a table's columns, such as `STATISTICS`, from the result of `compute_measures`."""
    return measures_df.selectExpr("symbol", *columns)


def with_excess_returns(panel_df: DataFrame, risk_free: float = 0.0) -> DataFrame:
    """Add excess returns for the asset (`a`) and benchmark (`b`). Both are null if either return is null."""
    return panel_df.selectExpr(
        "*",
        f"if(benchmark_ret IS NULL, NULL, ret - {risk_free}D) AS a",
        f"if(ret IS NULL, NULL, benchmark_ret - {risk_free}D) AS b",
    )


def growth_aggregates(**return_exprs: str) -> list:
    """Build a product(1 + return) aggregate named after each keyword. Spark SQL has no `product` function."""
    return [
        F.product(F.expr(f"1 + ({expr})")).alias(name)
        for name, expr in return_exprs.items()
    ]


def _asset_aggregates(conventions: Conventions) -> list:
    return growth_aggregates(
        growth="ret", excess_growth=f"ret - {conventions.risk_free}D"
    ) + named_columns(
        observations="count(ret)",
        nas="count_if(ret IS NULL)",
        minimum="min(ret)",
        maximum="max(ret)",
        quartiles="percentile(ret, array(0.25, 0.5, 0.75))",
        arithmetic_mean="avg(ret)",
        stdev=stdev("ret"),
        skewness=f"if({varies('ret')}, skewness(ret), NULL)",
        excess_kurtosis=f"if({varies('ret')}, kurtosis(ret), NULL)",
    )


def _asset_formulas(conventions: Conventions) -> list[dict[str, str]]:
    n = "observations"
    periods_per_year = conventions.periods_per_year
    base_exprs = {
        "q1": "quartiles[0]",
        "median": "quartiles[1]",
        "q3": "quartiles[2]",
        "geometric_mean": compound_rate("growth", n, 1),
        "variance": "stdev * stdev",
        "se_mean": f"try_divide(stdev, sqrt({n}))",
        "critical_t": critical_value(conventions.confidence, f"{n} - 1"),
        "kurtosis": "excess_kurtosis + 3",
        "sample_skewness": f"if({n} > 2, skewness * {n} * {n} / (({n} - 1) * ({n} - 2)), NULL)",
        "sample_excess_kurtosis": (
            f"if({n} > 3, (({n} + 1) * excess_kurtosis + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)), NULL)"
        ),
        "cumulative_return": "growth - 1",
        "annualized_return": compound_rate("growth", n, periods_per_year),
        "annualized_stdev": f"sqrt({periods_per_year}) * stdev",
    }
    derived_exprs = {
        "lcl_mean": "arithmetic_mean - critical_t * se_mean",
        "ucl_mean": "arithmetic_mean + critical_t * se_mean",
        "annualized_sharpe": f"try_divide({compound_rate('excess_growth', n, periods_per_year)}, annualized_stdev)",
    }
    return [base_exprs, derived_exprs]


def _capm_aggregates(conventions: Conventions) -> list:
    risk_free = f"{conventions.risk_free}D"
    return growth_aggregates(
        a_growth=f"a + {risk_free}", b_growth=f"b + {risk_free}", a_excess_growth="a"
    ) + named_columns(
        n_pairs="count(a)",
        a_mean="avg(a)",
        b_mean="avg(b)",
        beta=slope("a", "b"),
        beta_bull=slope("if(b > 0, a, NULL)", "if(b > 0, b, NULL)"),
        beta_bear=slope("if(b < 0, a, NULL)", "if(b < 0, b, NULL)"),
        correlation=correlation("a", "b"),
        active_stdev=stdev("a - b"),
    )


def _capm_formulas(conventions: Conventions) -> list[dict[str, str]]:
    n = "n_pairs"
    periods_per_year = conventions.periods_per_year
    base_exprs = {
        "alpha": "a_mean - beta * b_mean",
        "r_squared": "correlation * correlation",
        "correlation_p_value": correlation_p_value("correlation", n),
        "tracking_error": f"sqrt({periods_per_year}) * active_stdev",
        "active_premium": f"{compound_rate('a_growth', n, periods_per_year)} - {compound_rate('b_growth', n, periods_per_year)}",
        "treynor_ratio": f"try_divide({compound_rate('a_excess_growth', n, periods_per_year)}, beta)",
    }
    derived_exprs = {
        "annualized_alpha": f"pow(1 + alpha, {periods_per_year}) - 1",
        "information_ratio": "try_divide(active_premium, tracking_error)",
    }
    return [base_exprs, derived_exprs]
