"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import assert_same_rows, get_query_plan
from tickerloom.operators.panel import PanelSettings
from tickerloom.plans import performance, quotes, returns
from tickerloom.plans.market import Market

pytestmark = pytest.mark.usefixtures("unmerged")


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_panel_uses_one_pruned_quote_scan_and_three_shuffles(spark, sample_market):
    panel_df = Market(spark, sample_market).monthly_returns()
    assert get_query_plan(panel_df).count("eod_quotes.parquet") == 1
    assert "struct<ticker:string,trade_date:date,adj_close:float>" in get_query_plan(
        panel_df
    )
    assert (
        "GreaterThanOrEqual(trade_date,2011-12-30), LessThanOrEqual(trade_date,2017-12-31)"
        in get_query_plan(panel_df)
    )
    assert get_plan_operators(panel_df).count("Exchange") == 3


def test_quotes_are_partially_deduplicated_before_shuffle(spark, sample_market):
    operators = get_plan_operators(Market(spark, sample_market).quotes())
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_null_sector_quotes_are_filtered_by_broadcast_join_before_sort(
    spark, sample_market
):
    operators = get_plan_operators(Market(spark, sample_market).null_sector_quotes())
    assert operators.index("BroadcastHashJoin") < operators.index("Sort")


def test_filters_are_pushed_down(spark, sample_market):
    assert "GreaterThanOrEqual(trade_date,2017-01-01)" in get_query_plan(
        quotes.yearly_price_summary(spark, sample_market)
    )
    assert "StringStartsWith(ticker,SP500TR)" in get_query_plan(
        returns.benchmark_series_lookup(spark, sample_market)
    )


@pytest.mark.parametrize(
    "job", [performance.drawdown_series, performance.boxplot_summary]
)
def test_symbol_filter_is_pushed_down(spark, awkward_market, job):
    assert "In(ticker, [FLAT,TWIN.A])" in get_query_plan(
        job(spark, awkward_market, symbols=("FLAT", "TWIN.A"))
    )


@pytest.mark.parametrize(
    "job", [performance.capm, performance.cumulative_return_series]
)
def test_symbol_filter_preserves_metrics_and_benchmark(spark, awkward_market, job):
    expected_df = job(spark, awkward_market).filter("symbol IN ('TWIN.A', 'SP500TR')")
    assert_same_rows(job(spark, awkward_market, symbols=("TWIN.A",)), expected_df)


def test_calendar_basis_pushes_down_month_end_filter(spark, sample_market):
    panel_df = Market(spark, sample_market).build_monthly_returns(
        PanelSettings(completeness_basis="calendar")
    )
    assert get_query_plan(panel_df).count("In(trade_date, [2011-12-30,2012-01-31,") == 2


def test_listing_report_is_sorted_by_first_date(spark, sample_market):
    dates = [
        row.first_date
        for row in quotes.null_sector_listing_report(spark, sample_market).collect()
    ]
    assert dates == sorted(dates)
