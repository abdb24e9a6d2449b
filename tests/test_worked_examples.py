"""Tests for reports on small inputs with hand-calculated expected values."""

import math

from tests import markets
from tests.markets import MONTH_ENDS
from tests.support import assert_same_rows, create_df, create_return_panel
from tickerloom.operators import cross_section, diagnostics, risk, series, watchlists
from tickerloom.operators.panel_views import with_benchmark
from tickerloom.plans import audits, comparisons, quotes
from tickerloom.plans.explore import read_table
from tickerloom.schemas import SOURCE_SCHEMAS


def join_market_benchmark(spark, asset_returns: list, market_returns: list):
    return with_benchmark(
        create_return_panel(spark, A=asset_returns, M=market_returns), "M"
    ).filter("symbol = 'A'")


def test_boxplot(spark):
    stats_df = risk.boxplot_stats(
        create_return_panel(spark, A=[0.5, 0.01, None, 0.02, 0.03, 0.04, 0.06])
    )
    assert_same_rows(stats_df, [("A", 6, 0.01, 0.02, 0.035, 0.06, 0.06, 0.11, 1)])


def test_downside_risk(spark):
    metrics_df = risk.downside_measures(
        create_return_panel(spark, A=[0.5, -0.3, -0.4, 0.4])
    )
    assert_same_rows(metrics_df, [("A", 4, 0.25, 0.2, -0.385, -0.4, -0.58)])


def test_drawdown_episodes(spark):
    episodes_df = series.drawdown_episodes(
        create_return_panel(spark, A=[0.25, -0.2, -0.5, 1.0, 0.25, -0.1])
    )
    recovered_dates = (MONTH_ENDS[2], MONTH_ENDS[3], MONTH_ENDS[5])
    ongoing_dates = (MONTH_ENDS[6], MONTH_ENDS[6], None)
    assert_same_rows(
        episodes_df, [("A", *recovered_dates, 3, -0.6), ("A", *ongoing_dates, 1, -0.1)]
    )


def test_calendar_year_returns(spark):
    yearly_df = series.returns_by_calendar_year(
        join_market_benchmark(
            spark, [0.1, 0.2, *[None] * 10, -0.5], [0.1] * 12 + [None]
        )
    )
    assert_same_rows(
        yearly_df, [("A", 2012, 2, 0.32, 0.21, 0.11), ("A", 2013, 1, -0.5, None, None)]
    )


def test_momentum_deciles(spark):
    panel_df = create_return_panel(
        spark,
        A=[0.1, 0.1, 0.03],
        B=[-0.5, 0.2, 0.01],
        C=[0.0, 0.0, 0.02],
        D=[None, 0.9, 0.9],
    )
    expected = [(1, 1, -0.4, 0.01), (4, 1, 0.0, 0.02), (7, 1, 0.21, 0.03)]
    assert_same_rows(
        cross_section.momentum_deciles(panel_df, 2),
        [(MONTH_ENDS[3], *row) for row in expected],
    )


def test_capture_ratios(spark):
    paired_df = join_market_benchmark(
        spark, [0.3, 0.15, -0.05, 0.7], [0.1, 0.2, -0.2, 0.0]
    )
    assert_same_rows(
        diagnostics.capture_ratios(paired_df), [("A", 2, 1.5, 0.5, 1, 0.25, 1.0)]
    )


def test_risk_decomposition(spark):
    paired_df = join_market_benchmark(
        spark, [0.07, -0.01, 0.01, -0.07], [0.01, 0.01, -0.01, -0.01]
    )
    assert_same_rows(
        diagnostics.risk_decomposition(paired_df), [("A", 4, 0.2, 0.12, 0.16)]
    )


def test_trailing_returns(spark):
    trailing_df = diagnostics.trailing_returns(
        create_return_panel(spark, A=[None, 0.5, -0.5]), [2, 3], periods_per_year=2
    )
    assert_same_rows(trailing_df, [("A", 2, -0.25, 1.0)])


def test_autocorrelations(spark):
    rhos = (-7 / 8, 6 / 8, -5 / 8, 4 / 8, -3 / 8, 2 / 8)
    p_value = math.exp(-16.875) * (1 + 16.875 + 16.875**2 / 2)
    alternating_df = create_return_panel(spark, A=[0.1, -0.1] * 4)
    assert_same_rows(
        diagnostics.autocorrelations(alternating_df), [("A", 8, *rhos, 33.75, p_value)]
    )


def test_chart_series_use_only_overlapping_months(spark):
    watchlists_df = create_df(
        spark,
        SOURCE_SCHEMAS["watchlists"],
        [(1, "A", "M"), (1, "A", "M"), (2, "A", "UNKNOWN")],
    )
    paired_df = watchlists.paired_returns(
        watchlists_df,
        create_return_panel(spark, A=[-0.5, 0.9, 1.5], M=[0.2, None, -0.25]),
    )
    expected = [
        ("A", "M", MONTH_ENDS[1], -0.5, 0.2, -0.5, 0.0),
        ("A", "M", MONTH_ENDS[3], 0.25, -0.1, 0.0, -0.25),
    ]
    assert_same_rows(watchlists.chart_series(paired_df), expected)


def test_watchlist_charts_write_tables_for_selected_symbols(
    spark, awkward_market, target
):
    comparisons.watchlist_charts(
        spark, awkward_market, target, symbols=("TWIN.B",), benchmark="TWIN.A"
    )
    capm_df = read_table(spark, target, "watchlist_capm").select(
        "watchlist_id", *watchlists.PAIR_KEY, "beta"
    )
    assert_same_rows(capm_df, [(0, "TWIN.B", "TWIN.A", 1.0)])
    assert_same_rows(
        read_table(spark, target, "watchlist_boxplots").select("symbol"),
        [("TWIN.A",), ("TWIN.B",)],
    )


def test_dates_per_ticker(spark, tmp_path):
    day1, day2, day3 = markets.DAYS[:3]
    bars = [
        markets.make_bar(*key, 1.0)
        for key in [("A", day1), ("A", day3), ("A", day3), ("B", day2)]
    ]
    date_ranges_df = quotes.dates_per_ticker(
        spark, markets.write(tmp_path, eod_quotes=bars)
    )
    assert_same_rows(
        date_ranges_df,
        [("A", day1, day3, 2, True, False, 2), ("B", day2, day2, 1, False, True, 2)],
    )


def test_restatements_report_delay_to_first_price_change(spark, tmp_path):
    day = markets.DAYS[0]
    versions_by_ticker = {
        "REVERTED": [(10.0, 0), (99.0, 2), (10.0, 5)],
        "THEN_VOLUME": [(10.0, 0), (15.0, 1), (15.0, 400)],
        "ONLY_VOLUME": [(10.0, 0), (10.0, 3)],
        "FILLED_IN": [(None, 0), (markets.NAN, 1), (4.0, 6)],
    }
    bars = [
        markets.make_bar(ticker, day, *version, volume=version[1])
        for ticker, versions in versions_by_ticker.items()
        for version in versions
    ]
    assert_same_rows(
        audits.quote_restatements(spark, markets.write(tmp_path, eod_quotes=bars * 2)),
        [
            ("REVERTED", day, 10.0, 99.0, 10.0, 2, 8.9, 2),
            ("THEN_VOLUME", day, 10.0, 15.0, 15.0, 2, 0.5, 1),
            ("FILLED_IN", day, None, 4.0, 4.0, 2, None, 6),
        ],
    )


def test_unmatched_symbols_when_exchange_count_exceeds_block_size(spark, tmp_path):
    source = markets.write(
        tmp_path,
        stock_mkt=[{"stock_mkt_name": f"X{i}"} for i in range(10_001)],
        company_staging=markets.listing_rows(
            ("A", "X0", *[None] * 4), (None, "X1", *[None] * 4)
        ),
        eod_quotes=[markets.make_bar("A", markets.DAYS[0], 1.0)],
    )
    expected = [("X1", "A", None), *((f"X{i}", "A", True) for i in range(2, 10_001))]
    assert_same_rows(audits.unmatched_symbols_null_aware(spark, source), expected)
