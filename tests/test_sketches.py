"""Tests that sketch estimates stay within their documented error bounds."""

from datetime import date

import numpy as np
import pytest

from tests.support import query_duckdb, collect_sorted_rows
from tickerloom.operators import sketches
from tickerloom.plans import quotes, returns, returns_sql

EXACT_TICKERS = """
SELECT period_label, count(*), count(DISTINCT ticker)
FROM eod_quotes, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) labels(period_label)
GROUP BY ALL
"""
EXACT_WINTER_TICKERS = """
SELECT count(*), count(DISTINCT ticker) FROM eod_quotes WHERE trade_date BETWEEN '2012-11-01' AND '2013-02-28'
"""
POOLED_RETURNS = f"""
SELECT date_trunc('month', trade_date)::DATE, list(ret)
FROM ({returns_sql.DAILY_RETURNS}) WHERE ret IS NOT NULL GROUP BY ALL
"""
EXACT_YEAR_COUNTS = """
SELECT year(trade_date) AS y, ticker, count(*), (sum(count(*)) OVER (PARTITION BY y))::BIGINT
FROM eod_quotes GROUP BY y, ticker
"""


def test_active_ticker_estimates_are_within_error_bounds(spark, market, target):
    estimates = collect_sorted_rows(quotes.approx_active_tickers(spark, market, target))
    exact_counts = collect_sorted_rows(query_duckdb(market, EXACT_TICKERS))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact_counts], rel=0.05, abs=2
    )

    winter_df = quotes.active_tickers_between(
        spark, target, date(2012, 11, 15), date(2013, 2, 1)
    )
    assert collect_sorted_rows(winter_df)[0] == pytest.approx(
        collect_sorted_rows(query_duckdb(market, EXACT_WINTER_TICKERS))[0], rel=0.05
    )


@pytest.mark.parametrize("n_tickers", [2_000, 200_000])
def test_ticker_estimates_ignore_duplicates_and_row_order(spark, n_tickers):
    def estimate_distinct(df) -> int:
        quotes_df = df.selectExpr(
            "concat('T', id) AS ticker", "DATE '2017-01-03' AS trade_date"
        )
        return (
            sketches.active_tickers(sketches.monthly_ticker_sketches(quotes_df))
            .first()
            .approx_tickers
        )

    ids_df = spark.range(n_tickers, numPartitions=1)
    assert estimate_distinct(ids_df) == pytest.approx(n_tickers, rel=0.03)
    assert (
        estimate_distinct(ids_df)
        == estimate_distinct(ids_df.union(ids_df).repartition(7))
        == estimate_distinct(ids_df.sort(-ids_df.id).coalesce(1))
    )


def test_return_quantiles_are_observed_values_within_rank_error(spark, market):
    returns_by_month = {
        month: np.array(values)
        for month, values in collect_sorted_rows(query_duckdb(market, POOLED_RETURNS))
    }
    rows = collect_sorted_rows(returns.approx_return_quantiles(spark, market))
    assert [row[:2] for row in rows] == [
        (month, pct) for month in returns_by_month for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for month, pct, n, value in rows:
        assert (
            n == len(returns_by_month[month])
            and abs(returns_by_month[month] - value).min() <= 1e-12
        )
        assert (returns_by_month[month] < value - 1e-12).sum() <= (
            pct / 100 + 0.001
        ) * n + 1
        assert (returns_by_month[month] <= value + 1e-12).sum() >= (
            pct / 100 - 0.001
        ) * n - 1


def assert_within_bounds(estimates_df, exact_counts: list[tuple]) -> None:
    estimates = {
        (year, ticker): (total, count)
        for year, ticker, total, count in collect_sorted_rows(estimates_df)
    }
    for year, ticker, count, total in exact_counts:
        if (year, ticker) in estimates:
            reported_total, estimate = estimates.pop((year, ticker))
            assert (
                reported_total == total
                and count >= 0.0008 * total
                and abs(estimate - count) <= 0.0002 * total
            )
        else:
            assert count * 1000 < total
    assert not estimates


def test_frequent_ticker_estimates_are_within_error_bounds(spark, market):
    assert_within_bounds(
        quotes.approx_frequent_tickers(spark, market),
        collect_sorted_rows(query_duckdb(market, EXACT_YEAR_COUNTS)),
    )


def test_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = """CASE
        WHEN id % 4 = 0 THEN concat('AT', id % 1000)
        WHEN id % 4 = 1 THEN concat('UNDER', id % 1280)
        ELSE concat('RARE', id)
    END AS ticker"""
    quotes_df = spark.range(400_000).selectExpr(
        ticker_expr, "DATE '2017-01-03' AS trade_date"
    )
    exact_df = (
        quotes_df.groupBy("ticker")
        .count()
        .selectExpr("2017", "ticker", "count", "400000")
    )
    assert_within_bounds(
        sketches.frequent_tickers(quotes_df, 0.001, 0.0002),
        collect_sorted_rows(exact_df),
    )
