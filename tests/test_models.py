"""Tests that validate models against brute-force results, optimality conditions, and holdout accuracy."""

import math
import zlib
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import markets
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    create_return_panel,
    collect_sorted_rows,
    wide_returns,
)
from tickerloom.models import (
    garch,
    huber,
    min_variance,
    principal_components,
    regression,
    risk_profiles,
)
from tickerloom.operators.panel_views import with_benchmark
from tickerloom.plans import market_sql, modelling, performance_sql, returns_sql
from tickerloom.plans.explore import read_table

FACTORS = ["SP500TR", "XSMALLTR", "XVALUETR", "XBONDTR"]


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def test_index_exposures_match_numpy_least_squares(spark, market):
    returns_pdf = wide_returns(market)
    expected = []
    for symbol in returns_pdf.columns.difference(FACTORS):
        complete_pdf = returns_pdf[[symbol, *FACTORS]].dropna()
        x = with_intercept(complete_pdf[FACTORS])
        y = complete_pdf[symbol].to_numpy()
        if len(complete_pdf) < 24:
            expected.append((symbol, len(complete_pdf), *[None] * 6))
            continue
        coefs = np.linalg.lstsq(x, y)[0]
        expected.append(
            (
                symbol,
                len(complete_pdf),
                *coefs,
                1 - np.var(y - x @ coefs) / np.var(y) if np.ptp(y) else None,
            )
        )
    assert_same_rows(modelling.multi_index_exposures(spark, market), expected)


@pytest.mark.parametrize("redundant", ["0.1 * x + 0.7 * y + 3", "0.3D"])
def test_rank_deficient_fit_returns_nulls(spark, redundant):
    df = spark.range(50).selectExpr(
        "sin(id) AS x", "cos(id) AS y", "double(id) AS t", f"{redundant} AS z"
    )
    fit_df = regression.fit_least_squares(df, [], "t", ["x", "z", "y"]).select(
        "n", "intercept", "x", "y", "z", "r_squared"
    )
    assert collect_sorted_rows(fit_df) == [(50, *[None] * 5)]


def test_next_month_model_matches_numpy_least_squares(spark, market, target):
    clipped_pdf = wide_returns(market).clip(-1, 1)
    examples = [
        (
            symbol,
            clipped_pdf.index[t],
            r[t],
            r[t - 1],
            r[t - 12 : t].mean(),
            r[t - 12 : t].std(ddof=1),
        )
        for symbol, r in zip(clipped_pdf, clipped_pdf.to_numpy().T)
        for t in range(12, len(r))
        if not np.isnan(r[t - 12 : t + 1]).any()
    ]
    train = np.array(
        [example[2:] for example in examples if example[1] < date(2017, 1, 1)]
    ).reshape(-1, 4)
    coefs = np.linalg.lstsq(with_intercept(train[:, 1:]), train[:, 0])[0]
    expected = [
        (*example[:3], coefs @ (1, *example[3:]))
        for example in examples
        if example[1] >= date(2017, 1, 1)
    ]
    assert_same_rows(modelling.next_month_return_model(spark, market, target), expected)
    if expected:
        coefs_df = read_table(spark, target, "next_month_coefficients").select(
            "intercept", *regression.HISTORY_FEATURES
        )
        assert_same_rows(coefs_df, [coefs])
        actual, predicted = np.array([row[2:] for row in expected]).T
        rmses = [
            math.sqrt(np.mean((actual - forecast) ** 2))
            for forecast in (predicted, train[:, 0].mean())
        ]
        assert_same_rows(
            read_table(spark, target, "next_month_errors"), [(len(expected), *rmses)]
        )


def assert_huber_optimal(row, asset: np.ndarray, benchmark: np.ndarray) -> None:
    x = with_intercept(benchmark)
    cutoff = 1.345 / 0.6745 * np.median(abs(asset - x @ np.linalg.lstsq(x, asset)[0]))
    assert (row.n, row.cutoff) == pytest.approx(
        (len(asset), cutoff), rel=1e-9, abs=1e-12
    )
    residuals = asset - x @ (row.alpha, row.beta)
    assert row.loss == pytest.approx(
        np.where(
            abs(residuals) <= cutoff,
            residuals**2 / 2,
            cutoff * (abs(residuals) - cutoff / 2),
        ).sum()
    )
    # Huber loss is convex, so a zero gradient implies a global minimum.
    assert np.clip(residuals, -cutoff, cutoff) @ x == pytest.approx(
        [0, 0], abs=1e-7 * max(1, row.loss)
    )


def test_robust_beta_minimizes_huber_loss(spark, market):
    returns_pdf = wide_returns(market)
    pairs = {
        symbol: pd.DataFrame(
            {"a": returns_pdf[symbol], "b": returns_pdf["SP500TR"]}
        ).dropna()
        for symbol in returns_pdf
    }
    rows = modelling.robust_beta(spark, market).collect()
    assert sorted(row.symbol for row in rows) == sorted(
        symbol for symbol, pair_pdf in pairs.items() if len(pair_pdf) >= 24
    )
    for row in rows:
        assert_huber_optimal(row, *pairs[row.symbol].to_numpy().T)


def test_huber_regression_handles_heavy_tails_and_exact_fits(spark):
    rng = np.random.default_rng(2)
    benchmark = rng.standard_cauchy(40) / 50
    series = {
        f"W{i}": 2 * benchmark + rng.standard_cauchy(40) ** 3 / 100 for i in range(200)
    }
    series |= {"M": benchmark, "EXACT": 3 * benchmark + 1}
    fits = {
        row.symbol: row
        for row in huber.fit_huber_regressions(
            with_benchmark(create_return_panel(spark, **series), "M")
        ).collect()
    }
    assert fits["EXACT"][2:] == pytest.approx((0, 1, 3, 0))
    for symbol, asset in series.items():
        assert_huber_optimal(fits[symbol], asset, benchmark)


def assert_min_variance(portfolio_pdf: pd.DataFrame, returns: np.ndarray) -> None:
    weights = portfolio_pdf.weight.to_numpy()
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    stdev = (weights @ returns).std(ddof=1)
    assert portfolio_pdf.portfolio_stdev.to_numpy() == pytest.approx(stdev, abs=1e-12)
    # The smallest marginal risk of any asset is a lower bound on the volatility of every long-only portfolio.
    lower_bound = (
        max(0, (np.atleast_2d(np.cov(returns)) @ weights).min() / stdev)
        if stdev > 1e-9
        else 0
    )
    assert stdev - lower_bound < 1e-7


def test_min_variance_weights_are_optimal_on_market_data(spark, market):
    returns_pdf = wide_returns(market, market_sql.COMPLETE_PANEL_SQL)
    weights_df = modelling.min_variance_weights(spark, market)
    members_sql = f"""
    SELECT DISTINCT watchlist_id, symbol FROM watchlists SEMI JOIN ({market_sql.COMPLETE_PANEL_SQL}) USING (symbol)
    """
    assert_same_rows(
        weights_df.select("watchlist_id", "symbol"), query_duckdb(market, members_sql)
    )
    for _, portfolio_pdf in weights_df.toPandas().groupby("watchlist_id"):
        assert_min_variance(
            portfolio_pdf, returns_pdf[portfolio_pdf.symbol].to_numpy().T
        )


def test_min_variance_weights_are_optimal_when_watchlist_exceeds_batch_size(spark):
    rng = np.random.default_rng(4)
    noise = rng.normal(0, 0.05, (400, 24))
    watchlists = {
        1: noise + rng.normal(0, 0.06, 24),
        2: noise,
        3: noise[:5] * [[1], [1e4], [1], [1e-3], [1]],
        4: noise[[0] * 60],
    }
    rows = [
        (watchlist_id, f"{i:03d}", series.tolist())
        for watchlist_id in watchlists
        for i, series in enumerate(watchlists[watchlist_id])
    ]
    members_df = create_df(
        spark,
        {"watchlist_id": "bigint", "symbol": "string", "returns": "array<double>"},
        rows,
    )
    weights_pdf = (
        min_variance.optimize_weights(members_df, batch_size=50)
        .toPandas()
        .sort_values("symbol")
    )
    for watchlist_id, returns in watchlists.items():
        assert_min_variance(
            weights_pdf[weights_pdf.watchlist_id == watchlist_id], returns
        )


def test_principal_components_match_numpy_svd(spark, market, target):
    returns_pdf = wide_returns(market, market_sql.COMPLETE_PANEL_SQL)
    z = ((returns_pdf - returns_pdf.mean()) / returns_pdf.std()).to_numpy(float).T
    _, singular_values, directions = np.linalg.svd(z, full_matrices=False)
    basis = [
        direction * np.sign(direction[abs(direction).argmax()])
        for direction in directions[:3]
    ]
    scores = [
        (i + 1, day, score, singular_values[i] ** 2 / (z**2).sum(), len(z))
        for i, direction in enumerate(basis)
        for day, score in zip(returns_pdf.index, direction)
    ]
    assert_same_rows(
        modelling.return_principal_components(spark, market, target), scores
    )
    loadings = [
        (symbol, i + 1, row @ direction)
        for i, direction in enumerate(basis)
        for symbol, row in zip(returns_pdf, z)
    ]
    assert_same_rows(read_table(spark, target, "component_loadings"), loadings)


def test_pca_drops_components_with_zero_explained_variance(spark):
    scores_df = principal_components.fit_pca(
        create_return_panel(spark, A=[0.1, 0.3], B=[0.4, 0.2]), 3
    ).scores
    expected = [
        (1, day, sign / math.sqrt(2), 1.0, 2)
        for day, sign in zip(markets.MONTH_ENDS[1:], (1, -1))
    ]
    assert_same_rows(scores_df, expected)


def test_risk_clusters_converge_with_low_inertia(spark, market, target):
    features_sql = f"""
    SELECT symbol, (COLUMNS('_|beta') - avg(COLUMNS('_|beta')) OVER ()) / stddev_pop(COLUMNS('_|beta')) OVER ()
    FROM (SELECT symbol, annualized_return, annualized_stdev, beta FROM ({performance_sql.PERFORMANCE_REPORT}))
    WHERE beta IS NOT NULL AND symbol IN (
        SELECT symbol FROM ({market_sql.RETURN_PANEL_SQL}) GROUP BY symbol
        HAVING count(ret) >= 24 AND min(ret) > -1 AND max(ret) <= 1)
    """
    result_df = modelling.risk_clusters(spark, market, target)
    assert_same_rows(
        result_df.select("symbol", *risk_profiles.COORDINATES),
        query_duckdb(market, features_sql),
    )
    members_pdf = result_df.toPandas()
    if len(members_pdf):
        points = members_pdf[list(risk_profiles.COORDINATES)]
        centroids = points.groupby(members_pdf.cluster_id).mean()
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(centroids.index) == list(range(8))
        assert members_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
        assert (members_pdf.distance**2).sum() <= 0.45 * (points**2).sum().sum()
        assert_same_rows(
            read_table(spark, target, "risk_cluster_centres").drop("n_symbols"),
            centroids.itertuples(),
        )
        assert read_table(spark, target, "risk_cluster_scaling").count() == 1


def test_clustering_converges_when_outlier_dominates_feature_scaling(spark):
    rng = np.random.default_rng(6)
    low_volatility_series = {f"C{i}": rng.normal(0, 1e-6, 24) for i in range(1000)}
    panel_df = create_return_panel(
        spark, M=rng.normal(0.2, 0.2, 24), **low_volatility_series
    )
    members_pdf = risk_profiles.cluster_symbols(
        with_benchmark(panel_df, "M"), 8
    ).members.toPandas()
    points = members_pdf[list(risk_profiles.COORDINATES)]
    centroids = points.groupby(members_pdf.cluster_id).mean().to_numpy()
    nearest_cluster_ids = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert len(centroids) == 8 and (nearest_cluster_ids == members_pdf.cluster_id).all()


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    returns = np.sin(np.arange(30)) / 20
    panel_df = create_return_panel(
        spark, M=returns, COPY=returns, LEVERED=2 * returns, FLAT=0 * returns
    )
    members = {
        row.symbol: row
        for row in risk_profiles.cluster_symbols(
            with_benchmark(panel_df, "M"), 8
        ).members.collect()
    }
    assert {row.cluster_id for row in members.values()} == {0, 1, 2}
    assert members["M"].cluster_id == members["COPY"].cluster_id
    assert max(row.distance for row in members.values()) < 1e-12


def reference_garch(residuals: np.ndarray, alpha, beta) -> tuple:
    long_run_variance = np.mean(residuals**2)
    h, log_likelihood = long_run_variance, 0
    for residual in residuals:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * np.pi * h) + residual**2 / h
        )
        h = long_run_variance * (1 - alpha - beta) + alpha * residual**2 + beta * h
    return log_likelihood, np.sqrt(h)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(spark, market):
    returns_pdf = wide_returns(market, returns_sql.DAILY_RETURNS)
    series = {
        symbol: returns.dropna().to_numpy() for symbol, returns in returns_pdf.items()
    }
    rows = modelling.volatility_forecast(spark, market).collect()
    assert sorted(row.symbol for row in rows) == sorted(
        s for s, r in series.items() if len(r) >= 250 and np.ptp(r)
    )
    grid = np.array([(a, b) for a in range(50) for b in range(50 - a)]).T * 0.02
    for row in rows:
        residuals = series[row.symbol] - series[row.symbol].mean()
        assert (row.n, row.long_run_variance) == pytest.approx(
            (len(residuals), np.mean(residuals**2))
        )
        assert (
            min(row.shock_weight, row.memory_weight) >= 0
            and row.shock_weight + row.memory_weight <= 0.999
        )
        expected = reference_garch(residuals, row.shock_weight, row.memory_weight)
        assert (row.log_likelihood, row.next_day_stdev) == pytest.approx(
            expected, rel=1e-10
        )
        assert row.log_likelihood >= reference_garch(residuals, *grid)[0].max() - 1e-8


def test_every_listing_gets_predicted_sector_from_training_labels(spark, market):
    predictions_df = modelling.sector_prediction(spark, market)
    listings = query_duckdb(
        market,
        f"SELECT symbol, stock_mkt_name, sector FROM ({market_sql.COMPANIES_SQL})",
    )
    assert_same_rows(
        predictions_df.select("symbol", "stock_mkt_name", "sector"), listings
    )
    rows = predictions_df.collect()
    for row in rows:
        split = "holdout" if zlib.crc32(row.symbol.encode()) % 5 == 0 else "train"
        assert row.data_split == (
            "unlabelled" if (row.sector or "").lower() in ("", "n/a") else split
        )
        assert 0 < row.confidence <= 1
    assert {row.predicted_sector for row in rows} <= {
        row.sector for row in rows if row.data_split == "train"
    }


def test_sector_predictions_beat_majority_class_baseline_on_holdout(
    spark, large_market, target
):
    predictions_pdf = modelling.sector_prediction(
        spark, large_market, target
    ).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.data_split == "holdout"]
    accuracy = (holdout_pdf.predicted_sector == holdout_pdf.sector).mean()
    baseline = (
        holdout_pdf.sector
        == predictions_pdf[predictions_pdf.data_split == "train"].sector.mode()[0]
    ).mean()
    assert accuracy > baseline + 0.3
    assert holdout_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.1)
    assert_same_rows(
        read_table(spark, target, "sector_model_accuracy"),
        [(len(holdout_pdf), accuracy, baseline)],
    )


def test_sector_prediction_supports_many_classes(spark, tmp_path):
    sectors = [first + second for first in "abcdefghij" for second in "abcdefghijklmno"]
    companies = [
        (f"{sector}{i}", "NYSE", sector, None, sector, None)
        for sector in sectors
        for i in range(9)
    ]
    listings = markets.listing_rows(*companies)
    source = markets.write(
        tmp_path, company_staging=listings, stock_mkt=[{"stock_mkt_name": "NYSE"}]
    )
    predictions_df = (
        modelling.sector_prediction(spark, source)
        .select("sector", "predicted_sector")
        .distinct()
    )
    assert collect_sorted_rows(predictions_df) == [
        (sector, sector) for sector in sectors
    ]


@pytest.mark.parametrize(
    ("job", "module", "limit"),
    [
        (modelling.robust_beta, huber, "_MAX_STEPS"),
        (modelling.volatility_forecast, garch, "_MAX_REFINEMENTS"),
        (modelling.risk_clusters, risk_profiles, "_MAX_ITERATIONS"),
    ],
)
def test_fit_raises_when_not_converged_within_iteration_limit(
    spark, sample_market, monkeypatch, job, module, limit
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(Exception, match="did not settle"):
        job(spark, sample_market).collect()


def test_industries_and_holdout_labels_do_not_leak_into_model(
    spark, awkward_market, tmp_path
):
    tables = markets.edge_case_market()
    for listing in tables["company_staging"]:
        listing["industry"] = listing["industry"] and listing["industry"].swapcase()
        if zlib.crc32((listing["symbol"] or "").encode()) % 5 == 0:
            listing["sector"] = "Leaked"
    columns = ["symbol", "stock_mkt_name", "predicted_sector", "confidence"]
    perturbed_df = modelling.sector_prediction(spark, markets.write(tmp_path, **tables))
    assert_same_rows(
        perturbed_df.select(columns),
        modelling.sector_prediction(spark, awkward_market).select(columns),
    )


def test_sector_prediction_is_null_without_training_rows(spark, tmp_path):
    listings = markets.listing_rows(("A", "NYSE", None, None, None, None))
    source = markets.write(
        tmp_path, company_staging=listings, stock_mkt=[{"stock_mkt_name": "NYSE"}]
    )
    assert collect_sorted_rows(modelling.sector_prediction(spark, source)) == [
        ("A", "NYSE", "unlabelled", None, None, None)
    ]
