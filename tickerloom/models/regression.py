"""Grouped ordinary least squares (OLS) regression and the return models built on it."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import clip, varies
from tickerloom.operators.panel_views import with_series

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-13

HISTORY_FEATURES = ("last_ret", "mean_ret", "stdev_ret")


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Regress `target` on `features` with an intercept for each group, ignoring rows with nulls.

    Returns `n`, `target_mean`, `intercept`, one coefficient named after each feature, and `r_squared`.
    The estimates are null if there is no unique solution. Partial aggregation reduces groups of any
    size to covariances, and the normal equations are solved by Gaussian elimination in column expressions.
    """
    variables = [*features, target]
    target_idx = len(features)
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in variables)
    values_df = df.selectExpr(
        *group_cols,
        *(
            f"if({all_not_null}, {name}, NULL) AS v{i}"
            for i, name in enumerate(variables)
        ),
    )

    def upper_triangle_indices(start: int):
        return combinations_with_replacement(range(start, target_idx + 1), 2)

    def covariance_sql(i: int, j: int) -> str:
        """Return covariance SQL that yields exactly 0 for a constant feature's variance or a constant target."""
        covar_expr = f"covar_pop(v{i}, v{j})"
        return (
            f"if({varies(f'v{j}')}, {covar_expr}, 0D)"
            if j in (i, target_idx)
            else covar_expr
        )

    moments = {f"mean{i}": f"avg(v{i})" for i in range(target_idx + 1)}
    moments |= {
        f"c0_{i}_{j}": covariance_sql(i, j) for i, j in upper_triangle_indices(0)
    }
    model_df = values_df.groupBy(*group_cols).agg(
        *named_columns(n="count(v0)", **moments)
    )

    # c{k}_{i}_{j} is the partial covariance of variables i and j, controlling for the first k features.
    for k in range(target_idx):
        pivot = f"if(c{k}_{k}_{k} > {_COLLINEARITY_TOLERANCE} * c0_{k}_{k}, c{k}_{k}_{k}, NULL)"
        partial_covariances = {
            f"c{k + 1}_{i}_{j}": f"c{k}_{i}_{j} - c{k}_{k}_{i} * c{k}_{k}_{j} / {pivot}"
            for i, j in upper_triangle_indices(k + 1)
        }
        model_df = model_df.select("*", *named_columns(**partial_covariances))
    residual_var = f"c{target_idx}_{target_idx}_{target_idx}"
    for k in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - c{k}_{k}_{j} * {features[j]}" for j in range(k + 1, target_idx)
        )
        slope = f"if({residual_var} IS NULL, NULL, try_divide(c{k}_{k}_{target_idx}{solved_terms}, c{k}_{k}_{k}))"
        model_df = model_df.selectExpr("*", f"{slope} AS {features[k]}")

    mean_terms = "".join(f" - {name} * mean{i}" for i, name in enumerate(features))
    return model_df.selectExpr(
        *group_cols,
        "n",
        f"mean{target_idx} AS target_mean",
        f"mean{target_idx}{mean_terms} AS intercept",
        *features,
        f"1 - try_divide({residual_var}, c0_{target_idx}_{target_idx}) AS r_squared",
    )


def factor_exposures(
    panel: DataFrame, factors: Mapping[str, str], min_periods: int = 24
) -> DataFrame:
    """Regress each non-factor symbol on `factors`, a mapping from coefficient name to factor symbol."""
    assets_df = with_series(panel, factors).filter(
        ~F.col("symbol").isin(list(factors.values()))
    )
    models_df = fit_least_squares(
        assets_df, ["symbol"], "ret", list(factors)
    ).withColumnRenamed("intercept", "alpha")
    estimate_exprs = [
        f"if(n >= {min_periods}, {name}, NULL) AS {name}"
        for name in ("alpha", *factors, "r_squared")
    ]
    return models_df.selectExpr("symbol", "n", *estimate_exprs)


def build_lagged_examples(panel: DataFrame, lookback: int = 12) -> DataFrame:
    """Build examples with the label `actual_ret` and `HISTORY_FEATURES` over the previous `lookback` returns.

    Rows with an incomplete lookback window are dropped. All returns are clipped to [-1, 1] so that
    a bad price cannot dominate a fit.
    """
    window = f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
    clipped_df = panel.selectExpr(
        "symbol", "trade_date", f"{clip('ret')} AS actual_ret"
    )
    examples_df = clipped_df.selectExpr(
        "*",
        f"count(actual_ret) {window} AS n_past",
        f"last(actual_ret) {window} AS last_ret",
        f"avg(actual_ret) {window} AS mean_ret",
        f"stddev_samp(actual_ret) {window} AS stdev_ret",
    )
    return examples_df.filter(f"n_past = {lookback} AND actual_ret IS NOT NULL").drop(
        "n_past"
    )


def with_prediction(
    examples: DataFrame, model: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `predicted_ret` from an ungrouped `fit_least_squares` model, and its training mean as `baseline_ret`."""
    terms = "".join(f" + model.{name} * {name}" for name in features)
    return examples.withColumn(
        "model", model.selectExpr("struct(*)").scalar()
    ).selectExpr(
        *examples.columns,
        f"model.intercept{terms} AS predicted_ret",
        "model.target_mean AS baseline_ret",
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the training mean."""
    return predictions.selectExpr(
        "count(*) AS n_examples",
        "sqrt(avg(pow(actual_ret - predicted_ret, 2))) AS model_rmse",
        "sqrt(avg(pow(actual_ret - baseline_ret, 2))) AS baseline_rmse",
    )
