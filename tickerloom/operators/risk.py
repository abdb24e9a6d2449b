"""Per-symbol tail risk measures. Each symbol's sorted returns array is bounded by the number of calendar periods."""

from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import sorted_quantile
from tickerloom.operators.series import with_drawdown

_SORTED_RETURNS = "sort_array(collect_list(ret))"


def boxplot_stats(panel: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute Tukey's hinges and whiskers. Outliers lie more than `iqr_multiplier` hinge spreads beyond a hinge."""
    series = panel.groupBy("symbol").agg(
        *named_columns(n="count(ret)", mean="avg(ret)", sorted=_SORTED_RETURNS)
    )

    def get_value_at(position: str) -> str:
        return f"(get(sorted, int(floor({position})) - 1) + get(sorted, int(ceil({position})) - 1)) / 2"

    depth = "((n + 3) DIV 2) / 2"
    hinges = named_columns(
        lower_hinge=get_value_at(depth),
        median=get_value_at("(n + 1) / 2"),
        upper_hinge=get_value_at(f"n + 1 - {depth}"),
    )
    with_hinges = series.select("*", *hinges)
    margin = f"{iqr_multiplier}D * (upper_hinge - lower_hinge)"
    inliers = f"filter(sorted, r -> r >= lower_hinge - {margin} AND r <= upper_hinge + {margin}) AS inside"
    return with_hinges.selectExpr("*", inliers).selectExpr(
        "symbol",
        "n",
        "array_min(inside) AS lower_whisker",
        "lower_hinge",
        "median",
        "upper_hinge",
        "array_max(inside) AS upper_whisker",
        "mean",
        "n - size(inside) AS outliers",
    )


def downside_measures(panel: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute downside deviation, Sortino ratio, historical value at risk, expected shortfall and maximum drawdown."""
    series = (
        with_drawdown(panel)
        .groupBy("symbol")
        .agg(
            *named_columns(
                n="count(ret)",
                mean="avg(ret)",
                downside_deviation="sqrt(avg(if(ret > 0, 0D, ret * ret)))",
                worst_drawdown="min(drawdown)",
                sorted=_SORTED_RETURNS,
            )
        )
    )
    tail_size = f"int((n * {tail_percent} + 99) DIV 100)"
    return series.selectExpr(
        "symbol",
        "n",
        "downside_deviation",
        "try_divide(mean, downside_deviation) AS sortino_ratio",
        f"{sorted_quantile('sorted', f'(n - 1) * {tail_percent} / 100')} AS value_at_risk",
        f"try_divide(aggregate(slice(sorted, 1, {tail_size}), 0D, (s, r) -> s + r), {tail_size}) AS expected_shortfall",
        "worst_drawdown",
    )
