"""Tests that return measures match worked examples and published statistical tables."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, create_return_panel
from tickerloom.functions.student_t import correlation_p_value, critical_value
from tickerloom.functions.values import market_cap_usd
from tickerloom.operators import performance, series
from tickerloom.operators.panel_views import with_benchmark

ASSET_RETURNS = [0.02, -0.01, 0.03, 0.05, -0.04, 0.01, -0.02, 0.10]
MARKET_RETURNS = [0.01, -0.02, 0.02, 0.03, -0.03, 0.00, -0.01, 0.04]


@pytest.fixture
def paired(spark):
    return with_benchmark(
        create_return_panel(spark, A=ASSET_RETURNS, M=MARKET_RETURNS), "M"
    ).filter("symbol = 'A'")


def test_measures_match_worked_example(paired):
    expected = {
        "q1": -0.0125,
        "median": 0.015,
        "q3": 0.035,
        "geometric_mean": 0.016680,
        "lcl_mean": -0.019282,
        "ucl_mean": 0.054282,
        "stdev": 0.043997,
        "skewness": 0.598491,
        "excess_kurtosis": -0.344304,
        "sample_skewness": 0.911986,
        "sample_excess_kurtosis": 0.676962,
        "annualized_return": 0.219579,
        "annualized_sharpe": 1.440719,
        "cumulative_return": 0.141493,
        "alpha": 0.008929,
        "beta": 1.714286,
        "beta_bull": 2.6,
        "beta_bear": 1.0,
        "r_squared": 0.910912,
        "correlation_p_value": 0.000229,
        "tracking_error": 0.075782,
        "information_ratio": 2.127276,
        "treynor_ratio": 0.128088,
    }
    assert performance.compute_measures(paired).select(
        *expected
    ).first().asDict() == pytest.approx(expected, abs=1e-6)


def test_risk_free_rate_and_frequency_are_configurable(paired):
    row = performance.compute_measures(
        paired, performance.Conventions(periods_per_year=4, risk_free=0.005)
    ).first()
    asset = np.array(ASSET_RETURNS)
    benchmark = np.array(MARKET_RETURNS)
    beta, alpha = np.polyfit(benchmark - 0.005, asset - 0.005, 1)
    excess_return = np.prod(1 + asset - 0.005) ** 0.5 - 1
    assert (row.alpha, row.beta) == pytest.approx((alpha, beta))
    assert row.beta_bear == pytest.approx(
        np.polyfit(benchmark[benchmark < 0.005], asset[benchmark < 0.005], 1)[0]
    )
    assert row.annualized_sharpe == pytest.approx(
        excess_return / (2 * asset.std(ddof=1))
    )
    assert row.treynor_ratio == pytest.approx(excess_return / beta)
    assert row.active_premium == pytest.approx(
        np.prod(1 + asset) ** 0.5 - np.prod(1 + benchmark) ** 0.5
    )


def test_rolling_measures_are_annualized_for_custom_window_width(paired):
    last_row = (
        series.rolling_measures(paired, width=6).orderBy("trade_date").collect()[-1]
    )
    assert last_row.rolling_return == pytest.approx(
        np.prod(1 + np.array(ASSET_RETURNS[-6:])) ** 2 - 1
    )
    assert last_row.rolling_beta == pytest.approx(
        np.polyfit(MARKET_RETURNS[-6:], ASSET_RETURNS[-6:], 1)[0]
    )


def test_initial_loss_counts_as_drawdown(spark):
    drawdowns_df = series.with_drawdown(
        create_return_panel(spark, A=[None, -0.5, None, 1.0])
    ).orderBy("trade_date")
    assert [row.drawdown for row in drawdowns_df.collect()] == [None, -0.5, -0.5, 0.0]


@pytest.mark.parametrize(
    ("confidence", "table"),
    [
        (
            0.95,
            {
                0: None,
                1: 12.706205,
                2: 4.302653,
                3: 3.182446,
                7: 2.364624,
                30: 2.042272,
                1000: 1.962339,
            },
        ),
        (0.999, {1: 636.619249, 2: 31.599055, 5: 6.868827, 120: 3.373454}),
        (0.5, {1: 1.0, 10: 0.699812}),
    ],
)
def test_student_t_critical_values_match_published_tables(spark, confidence, table):
    dof_df = create_df(spark, {"dof": "bigint"}, [(dof,) for dof in table])
    assert_same_rows(
        dof_df.selectExpr("dof", critical_value(confidence, "dof")),
        table.items(),
        tolerance=1e-6,
    )


def test_correlation_p_values(spark):
    critical_r = 2.364624 / math.hypot(2.364624, math.sqrt(7))
    cases = [(-critical_r, 9, 0.05), (0.0, 30, 1.0), (0.5, 3, 2 / 3)]
    cases += [(1.0, 3, 0.0), (1.0, 2, None), (None, 9, None)]
    df = create_df(spark, {"r": "double", "n": "bigint"}, [case[:2] for case in cases])
    assert_same_rows(
        df.selectExpr("*", correlation_p_value("r", "n")), cases, tolerance=1e-6
    )


def test_market_cap_parsing(spark):
    expected = {"$1.5B": 1.5e9, "$250M": 2.5e8, "12.5M": 2.5e6, "€1e1M": 1e7}
    expected |= dict.fromkeys(
        ["$950000", "$1.5b", "$xM", "B", "", "$1fM", "$1\nM", "$1e308B", None]
    )
    df = create_df(spark, {"text": "string"}, [(text,) for text in expected])
    assert_same_rows(df.selectExpr("text", market_cap_usd("text")), expected.items())
