"""Tests for return panel settings and incremental refresh."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import markets
from tests.markets import MONTH_ENDS
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    stop_before_publishing,
)
from tickerloom import catalog
from tickerloom.operators import panel, skew
from tickerloom.operators.calendar import MAX_PERIODS, Periods
from tickerloom.operators.panel import MONTHLY, ManualPrice, PanelSettings
from tickerloom.plans import (
    market_sql,
    performance,
    performance_sql,
    returns,
    returns_sql,
)
from tickerloom.plans.explore import chosen_returns, read_table
from tickerloom.plans.market import IncompatibleTableError
from tickerloom.schemas import PRICE_SCHEMA, SOURCE_SCHEMAS


def build_aligned_panel(spark, prices: list, **settings):
    periods = Periods(tuple(MONTH_ENDS[: len(prices)]))
    prices_df = create_df(
        spark,
        PRICE_SCHEMA,
        [("A", day, price) for day, price in zip(MONTH_ENDS, prices)],
    )
    return panel.align_to_calendar(
        panel.aggregate_period_cells(prices_df, periods),
        periods,
        PanelSettings(**settings),
    )


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("trade_date").collect()]


def test_forward_fill_skips_gaps_longer_than_max_gap(spark):
    filled_df = build_aligned_panel(
        spark, [None, 1.0, None, None, 4.0, None, None, None, 8.0, None], max_gap=2
    )
    assert column(filled_df, "price") == [None, 1, 1, 1, 4, None, None, None, 8, 8]
    assert column(filled_df, "gap_length") == [1, 0, 2, 2, 0, 3, 3, 3, 0, 1]
    assert column(
        build_aligned_panel(spark, column(filled_df, "price"), max_gap=2), "price"
    ) == column(filled_df, "price")


def test_return_is_null_for_missing_price_or_zero_previous_price(spark):
    prices_df = build_aligned_panel(
        spark, [100.0, 125.0, None, 80.0, 0.0, 10.0], max_gap=0
    )
    assert column(panel.simple_returns(prices_df), "ret") == [
        0.25,
        None,
        None,
        -1,
        None,
    ]


def test_single_date_calendar_produces_empty_panel(spark):
    assert build_aligned_panel(spark, [1.0]).isEmpty()


def test_calendar_basis_counts_only_month_end_prices(spark, awkward_market):
    returns_df = returns.monthly_returns(
        spark, awkward_market, settings=PanelSettings(completeness_basis="calendar")
    )
    passing_df = (
        returns.completeness_screen(spark, awkward_market)
        .filter("passes_calendar")
        .select("symbol")
    )
    assert_same_rows(returns_df.select("symbol").distinct(), passing_df)
    assert ("OFFDAYS",) not in collect_sorted_rows(passing_df)


def test_date_range_threshold_and_manual_prices_are_configurable(spark, tmp_path):
    bars = [
        markets.make_bar("A", day, price)
        for day, price in zip(MONTH_ENDS, (99.0, 10.0, 20.0, 99.0))
    ]
    source = markets.write(
        tmp_path, eod_quotes=bars, custom_calendar=markets.calendar()
    )
    settings = PanelSettings(
        MONTH_ENDS[1],
        MONTH_ENDS[2],
        (ManualPrice("A", MONTH_ENDS[0], 8.0),),
        3 / 72,
        max_gap=1,
    )
    assert (
        column(returns.monthly_returns(spark, source, settings=settings), "ret")
        == [0.25, 1.0] + [None] * 70
    )
    assert returns.monthly_returns(
        spark, source, settings=replace(settings, added_prices=())
    ).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_prescreening_does_not_change_panel(
    spark, market, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("tickerloom.plans.market.PRESCREEN_FROM_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    assert_matches_sql(
        returns.month_end_price_panel(spark, market),
        market,
        market_sql.MONTH_END_PRICES_SQL,
    )


def test_prescreening_is_exact_at_completeness_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerloom.plans.market.PRESCREEN_FROM_BYTES", 0)
    days_by_ticker = {f"N{n}": markets.DAYS[:n] for n in range(60, 100)} | {
        "SP500TR": markets.DAYS[:71]
    }
    bars = [
        markets.make_bar(ticker, day, price)
        for ticker in days_by_ticker
        for day in days_by_ticker[ticker]
        for price in (0.0, -0.0)
    ]
    source = markets.write(
        tmp_path, eod_quotes=bars, custom_calendar=markets.calendar()
    )
    symbols_df = returns.monthly_returns(spark, source).select("symbol").distinct()
    assert collect_sorted_rows(symbols_df) == [(f"N{n}",) for n in range(72, 100)] + [
        ("SP500TR",)
    ]


def test_extreme_return_screen_matches_max_return_setting(
    spark, awkward_market, target
):
    returns.extreme_return_screen(spark, awkward_market, target)
    assert_matches_sql(
        read_table(spark, target, "screened_monthly_returns"),
        awkward_market,
        market_sql.SCREENED_PANEL_SQL,
    )
    screened_df = returns.monthly_returns(
        spark, awkward_market, settings=PanelSettings(max_return=1.0)
    )
    assert_matches_sql(screened_df, awkward_market, market_sql.SCREENED_PANEL_SQL)


def test_reports_run_from_stored_panel_without_source(spark, awkward_market, target):
    returns.monthly_returns(spark, awkward_market, target)
    report_df = performance.performance_report(
        spark, "no source", target, database=target
    )
    assert_matches_sql(report_df, awkward_market, performance_sql.PERFORMANCE_REPORT)
    for table in ("return_stats", "return_distribution", "annualized_returns", "capm"):
        assert_matches_sql(
            read_table(spark, target, table),
            awkward_market,
            getattr(performance_sql, table.upper()),
        )

    selected_df = performance.performance_report(
        spark, "no source", None, "TWIN.A", ("TWIN.B",), database=target
    )
    assert_same_rows(
        selected_df.select("symbol", "is_benchmark", "beta"),
        [("TWIN.A", True, 1.0), ("TWIN.B", False, 1.0)],
    )
    wide_df = chosen_returns(
        spark, "no source", ("FLAT", "DOUBLING", "NO.SUCH"), target
    )
    assert [tuple(row) for row in wide_df.collect()] == [
        (day, 0.0, 1.0, None) for day in MONTH_ENDS[1:]
    ]


def write_flat_market(path, **tables) -> str:
    bars = markets.monthly_bars("FLAT", [5.0] * 73) + markets.monthly_bars(
        "TRIPLED", [1.0] * 9 + [3.0] * 64
    )
    return markets.write(
        path, eod_quotes=bars, custom_calendar=markets.calendar(), **tables
    )


def test_reports_raise_or_log_on_screened_or_stale_panel(
    spark, tmp_path, target, caplog
):
    source = write_flat_market(tmp_path / "source")
    returns.monthly_returns(spark, source, target, PanelSettings(max_return=1.0))
    assert performance.performance_report(spark, source, target).count() == 2
    with pytest.raises(IncompatibleTableError, match="lacks series"):
        performance.performance_report(spark, source, database=target)
    assert performance.boxplot_summary(spark, source, target).count() == 1
    assert "max_return=1.0" in caplog.text
    markets.append_source_rows(
        source, "eod_quotes", [markets.make_bar("FLAT", MONTH_ENDS[3], 6.0)]
    )
    with pytest.raises(IncompatibleTableError, match="has changed"):
        performance.boxplot_summary(spark, source, target)


def test_month_end_correction_in_quote_file_updates_reported_returns(
    spark, tmp_path, target
):
    source = write_flat_market(tmp_path / "source")
    returns.loaded_quote_returns(spark, source, target)
    correction = markets.quote_line("FLAT", str(MONTH_ENDS[3]), rest="10")
    markets.append_source_rows(
        source, "quote_lines", markets.csv_line_rows(1, "header", correction)
    )
    changed_df = returns.loaded_quote_returns(spark, source, target).filter(
        "symbol = 'FLAT' AND ret <> 0"
    )
    assert collect_sorted_rows(changed_df) == [
        ("FLAT", MONTH_ENDS[3], 10.0, 1.0),
        ("FLAT", MONTH_ENDS[4], 5.0, -0.5),
    ]
    assert collect_sorted_rows(
        performance.drawdown_episodes(spark, source, target).select("symbol", "depth")
    ) == [("FLAT", -0.5)]


def test_refresh_ingests_new_files_regardless_of_timestamps(spark, tmp_path, target):
    source = write_flat_market(tmp_path / "source")
    markets.append_source_rows(
        source,
        "eod_quotes",
        [markets.make_bar("TRIPLED", MONTH_ENDS[0], 1.0, late_days=99_999)],
    )
    returns.monthly_returns_refresh(spark, source, target)
    markets.append_source_rows(
        source,
        "eod_quotes",
        [markets.make_bar("FLAT", MONTH_ENDS[72], 10.0, late_days=-900)],
    )
    assert collect_sorted_rows(
        returns.monthly_returns_refresh(spark, source, target)
    ) == [("FLAT", MONTH_ENDS[72], "updated", 0.0, 0.5)]
    pq.write_table(
        markets.arrow_table(SOURCE_SCHEMAS["eod_quotes"], []),
        f"{source}/eod_quotes.parquet/delivery-0002.parquet",
    )
    assert returns.monthly_returns_refresh(spark, source, target).count() == 1
    assert_matches_sql(
        read_table(spark, target, "monthly_returns"),
        source,
        market_sql.RETURN_PANEL_SQL,
    )


def test_interrupted_refresh_preserves_cutoff_and_resumes(spark, tmp_path, target):
    source = markets.write(tmp_path / "source", **markets.edge_case_market())
    with stop_before_publishing("monthly_returns", version=2), pytest.raises(Stopped):
        returns.monthly_returns_refresh(spark, source, target)
    assert (
        catalog.MONTHLY_RETURNS.at(spark, target).properties["cutoff"]
        == "2017-12-01T00:00:00"
    )

    changes_df = returns.monthly_returns_refresh(spark, source, target)
    assert_matches_sql(changes_df, source, returns_sql.MONTHLY_RETURNS_REFRESH)
    assert returns.monthly_returns_refresh(spark, source, target).isEmpty()

    markets.append_source_rows(
        source,
        "eod_quotes",
        [markets.make_bar("FLAT", MONTH_ENDS[72], 7.0, late_days=400)],
    )
    changes_df = returns.monthly_returns_refresh(spark, source, target)
    assert_same_rows(changes_df, [("FLAT", MONTH_ENDS[72], "updated", 0.0, 0.2)])
    assert_matches_sql(
        read_table(spark, target, "monthly_returns"),
        source,
        market_sql.RETURN_PANEL_SQL,
    )


def test_refresh_applies_new_index_levels_and_settings(spark, tmp_path, target):
    source = markets.write(tmp_path / "source", **markets.edge_case_market())
    returns.monthly_returns(spark, source, target)
    assert returns.monthly_returns_refresh(spark, source, target).isEmpty()

    markets.append_source_rows(
        source,
        "eod_indices",
        [{"symbol": "XBONDTR", "trade_date": MONTH_ENDS[72], "adj_close": 1.0}],
    )
    assert collect_sorted_rows(
        returns.monthly_returns_refresh(spark, source, target).select("symbol")
    ) == [("XBONDTR",)]

    changes_df = returns.monthly_returns_refresh(
        spark, source, target, replace(MONTHLY, max_return=1.0)
    )
    assert collect_sorted_rows(changes_df.select("outcome").distinct()) == [
        ("removed",)
    ]
    assert_matches_sql(
        read_table(spark, target, "monthly_returns"),
        source,
        market_sql.SCREENED_PANEL_SQL,
    )


@pytest.mark.parametrize(
    "fields",
    [{"start": date(2020, 1, 1)}, {"max_gap": -1}, {"completeness_basis": "days"}],
)
def test_rejects_invalid_settings(fields):
    with pytest.raises(ValueError):
        PanelSettings(**fields)


def test_rejects_calendar_too_large_to_broadcast():
    with pytest.raises(ValueError):
        Periods(tuple(map(date.fromordinal, range(1, MAX_PERIODS + 2))))
