"""Jobs that fit models, store the model artifacts, and return the estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models import (
    anomalies,
    garch,
    huber,
    min_variance,
    principal_components,
    regression,
    risk_profiles,
    sectors,
)
from tickerloom.models.regression import HISTORY_FEATURES
from tickerloom.operators import watchlists
from tickerloom.operators.panel import BENCHMARK
from tickerloom.operators.panel_views import usable_vectors
from tickerloom.plans.market import Market
from tickerloom.sources.tables import store
from tickerloom.workspace import checkpoint, new_scratch_path

_FACTOR_INDICES = {
    "beta_market": BENCHMARK,
    "beta_small": "XSMALLTR",
    "beta_value": "XVALUETR",
    "beta_bond": "XBONDTR",
}


def multi_index_exposures(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Regress each symbol's returns jointly on the market, small-cap, value and bond indices."""
    return regression.factor_exposures(
        Market(spark, source, database).reusable_returns(), _FACTOR_INDICES
    )


def robust_beta(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Estimate each symbol's alpha and beta with Huber regression to limit the influence of outlier months."""
    return huber.fit_huber_regressions(
        Market(spark, source, database).benchmarked_returns(benchmark)
    )


def min_variance_weights(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for each watchlist from monthly returns."""
    market = Market(spark, source, database)
    return min_variance.optimize_weights(
        watchlists.members(
            market.raw("watchlists"), usable_vectors(market.monthly_returns())
        )
    )


def return_principal_components(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    n_components: int = 3,
    database: str | None = None,
    max_periods: int = principal_components.MAX_PERIODS,
) -> DataFrame:
    """Run PCA on all complete return series, store each symbol's loadings, and return the component scores.

    `max_periods` bounds driver memory, since the driver holds eight bytes for each pair of periods.
    """
    returns_df = Market(spark, source, database).monthly_returns()
    components = principal_components.fit_pca(returns_df, n_components, max_periods)
    store(components.loadings, target or new_scratch_path(spark), "component_loadings")
    return components.scores


def risk_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    benchmark: str = BENCHMARK,
    k: int = 8,
    database: str | None = None,
) -> DataFrame:
    """Cluster symbols into `k` risk profiles by return, volatility and beta, and store the centres and scaling."""
    profiles = risk_profiles.cluster_symbols(
        Market(spark, source, database).benchmarked_returns(benchmark), k
    )
    target = target or new_scratch_path(spark)
    store(profiles.centres, target, "risk_cluster_centres")
    store(profiles.scaling, target, "risk_cluster_scaling")
    return profiles.members


def sector_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Predict each listing's sector with a model trained on the names, market caps and returns of labelled listings.

    Stores the model, its predictions, and its holdout accuracy against a majority-class baseline.
    """
    market = Market(spark, source, database)
    examples_df = checkpoint(
        sectors.build_features(
            sectors.with_split(market.companies()), market.monthly_returns()
        )
    )
    target = target or new_scratch_path(spark)
    model = store(sectors.fit(examples_df), target, "sector_model")
    predictions_df = store(
        sectors.predict(examples_df, model), target, "sector_predictions"
    )
    store(
        sectors.holdout_accuracy(predictions_df, model), target, "sector_model_accuracy"
    )
    return predictions_df


def next_month_return_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: date = date(2017, 1, 1),
    database: str | None = None,
) -> DataFrame:
    """Fit a pooled regression for next month's return and evaluate it on the months from `test_from` onward.

    Stores the coefficients and the test error against a baseline that predicts the training mean.
    """
    examples_df = checkpoint(
        regression.build_lagged_examples(
            Market(spark, source, database).monthly_returns()
        )
    )
    target = target or new_scratch_path(spark)
    is_test = F.col("trade_date") >= test_from
    model = regression.fit_least_squares(
        examples_df.filter(~is_test), [], "actual_ret", HISTORY_FEATURES
    )
    model = store(model, target, "next_month_coefficients")
    predictions_df = regression.with_prediction(
        examples_df.filter(is_test), model, HISTORY_FEATURES
    )
    store(regression.prediction_errors(predictions_df), target, "next_month_errors")
    return predictions_df.select("symbol", "trade_date", "actual_ret", "predicted_ret")


def volatility_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every daily return series and forecast the next day's volatility."""
    return garch.forecast_volatility(Market(spark, source).daily_returns())


def quote_anomaly_scores(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    benchmark: str = BENCHMARK,
    threshold: float = 8.0,
) -> DataFrame:
    """Score each quote against its ticker's typical daily move to distinguish bad ticks from real price jumps."""
    market = Market(spark, source, database)
    benchmark_levels = anomalies.get_benchmark_log_levels(
        market.raw("eod_indices"), benchmark
    )
    return anomalies.score(
        market.quotes(),
        benchmark_levels,
        market.closed_days(),
        threshold,
        market.quote_keys().count(),
    )
