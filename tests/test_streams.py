"""Tests that streams converge to the batch result regardless of arrival order, batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import markets
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_rows_read,
    stop_before_publishing,
)
from tickerloom import catalog
from tickerloom.jobs import JOBS
from tickerloom.operators.panel import PanelSettings
from tickerloom.plans import imports_sql
from tickerloom.plans.explore import read_table
from tickerloom.sources import tables
from tickerloom.streaming import live_quotes, live_returns, results_sql
from tickerloom.streaming.runner import TriggerConfig

# Maps each streaming job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_quote_file_ingest": ("quote_lines", "live_file_ledger"),
    "stream_arrival_monitor": ("eod_quotes", "live_arrivals"),
    "stream_latest_quotes": ("eod_quotes", "live_quote_board"),
    "stream_null_sector_quotes": ("eod_quotes", "live_null_sector_quotes"),
    "stream_extreme_return_alerts": ("eod_quotes", "live_alerts"),
    "stream_monthly_returns": ("eod_quotes", "live_monthly_returns"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_failures_and_replays(
    spark, tmp_path, target, monkeypatch, name
):
    monkeypatch.setattr(tables, "MAX_PIECES", 3)
    input_table, last_output_table = STREAMS[name]
    source_tables = markets.edge_case_market()
    rows = source_tables.pop(input_table)
    random.Random(1).shuffle(rows)
    source = markets.write(
        tmp_path / "source", **source_tables, **{input_table: rows[0::4]}
    )

    def run_stream():
        return JOBS[name](spark, source, target, TriggerConfig(files_per_batch=1))

    markets.append_source_rows(source, input_table, rows[1::4])
    assert_matches_sql(run_stream(), source, getattr(results_sql, name.upper()))

    markets.append_source_rows(source, input_table, rows[2::4])
    for fail_after_commit in (False, True):
        injected_failure = stop_before_publishing(
            last_output_table, or_just_after=fail_after_commit
        )
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()

    markets.append_source_rows(source, input_table, [])
    markets.append_source_rows(source, input_table, rows[3::4])
    assert_matches_sql(run_stream(), source, getattr(results_sql, name.upper()))
    if input_table == "quote_lines":
        assert_matches_sql(
            read_table(spark, target, "live_imported_quotes"),
            source,
            imports_sql.QUOTE_CSV_IMPORT,
        )
        n_quarantined = read_table(
            spark, target, "live_imported_quotes_quarantine"
        ).count()
        assert run_stream().selectExpr("sum(n_quarantined)").first()[0] == n_quarantined


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, target, name):
    input_table, _ = STREAMS[name]
    source_tables = markets.edge_case_market()
    rows = source_tables.pop(input_table)
    source = tmp_path / "source"
    for table, table_rows in source_tables.items():
        markets.append_source_rows(source, table, table_rows)
    (source / f"{input_table}.parquet").mkdir()
    empty_input_source = markets.write(tmp_path / "without_feed", **source_tables)
    assert_matches_sql(
        JOBS[name](spark, str(source), target),
        empty_input_source,
        getattr(results_sql, name.upper()),
    )
    markets.append_source_rows(source, input_table, rows)
    assert_matches_sql(
        JOBS[name](spark, str(source), target),
        str(source),
        getattr(results_sql, name.upper()),
    )


def test_alert_is_raised_updated_and_retracted(spark, tmp_path, target):
    monday, tuesday, wednesday = markets.TRADING_DAYS[1:4]
    source = markets.write(tmp_path / "source")

    def ingest_and_get_alerts(*bars: dict) -> list[tuple]:
        markets.append_source_rows(source, "eod_quotes", list(bars))
        return collect_sorted_rows(
            live_quotes.stream_extreme_return_alerts(spark, source, target)
        )

    assert ingest_and_get_alerts(markets.make_bar("A", monday, 1.0)) == []
    assert ingest_and_get_alerts(markets.make_bar("A", wednesday, 8.0)) == [
        ("A", wednesday, monday, 7.0)
    ]
    assert ingest_and_get_alerts(markets.make_bar("A", tuesday, 2.0, late_days=9)) == [
        ("A", wednesday, tuesday, 3.0)
    ]
    assert (
        ingest_and_get_alerts(markets.make_bar("A", wednesday, 4.0, late_days=9)) == []
    )
    assert (
        ingest_and_get_alerts(markets.make_bar("A", wednesday, 80.0, late_days=1)) == []
    )


def test_alert_lookback_skips_months_without_valid_close(spark, tmp_path, target):
    january, march, july = (markets.MONTH_ENDS[month] for month in (1, 3, 7))
    source = markets.write(
        tmp_path / "source",
        eod_quotes=[
            markets.make_bar("A", march, 5.0),
            markets.make_bar("A", july, 6.0),
        ],
    )
    assert live_quotes.stream_extreme_return_alerts(spark, source, target).isEmpty()
    markets.append_source_rows(
        source,
        "eod_quotes",
        [
            markets.make_bar("A", january, 2.0),
            markets.make_bar("A", march, None, late_days=1),
        ],
    )
    assert collect_sorted_rows(
        live_quotes.stream_extreme_return_alerts(spark, source, target)
    ) == [("A", july, january, 2.0)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_null_sector_quotes",
        "stream_extreme_return_alerts",
        "stream_monthly_returns",
        "monthly_returns_refresh",
    ],
)
def test_incremental_read_cost_does_not_scale_with_history(spark, tmp_path, name):
    def measure_rows_read(n_tickers: int, n_days: int) -> int:
        tickers = [f"T{i}" for i in range(n_tickers)]
        days = markets.TRADING_DAYS[1 : n_days + 1]
        source = markets.write(
            tmp_path / f"source{n_days}",
            eod_quotes=[
                markets.make_bar(ticker, day, 1.0) for ticker in tickers for day in days
            ],
            custom_calendar=markets.calendar(),
            stock_mkt=[{"stock_mkt_name": "NASDAQ"}],
            company_staging=markets.listing_rows(
                *((ticker, "NASDAQ", None, None, None, None) for ticker in tickers)
            ),
        )
        run_job = partial(JOBS[name], spark, source, str(tmp_path / f"target{n_days}"))
        run_job()
        markets.append_source_rows(
            source,
            "eod_quotes",
            [markets.make_bar("T0", markets.MONTH_ENDS[2], 3.0, late_days=5)],
        )
        return count_rows_read(spark, run_job)

    small_history_reads = measure_rows_read(120, 80)
    large_history_reads = measure_rows_read(240, 400)
    assert 0 < large_history_reads < 1.5 * small_history_reads < 120 * 80


def test_streaming_panel_rejects_changed_settings_on_restart(spark, tmp_path, target):
    source = markets.write(tmp_path / "source", custom_calendar=markets.calendar())
    live_returns.stream_monthly_returns(spark, source, target)
    markets.append_source_rows(
        source, "eod_quotes", [markets.make_bar("A", markets.DAYS[0], 1.0)]
    )
    with pytest.raises(StreamingQueryException, match="other settings"):
        live_returns.stream_monthly_returns(
            spark, source, target, settings=PanelSettings(max_gap=1)
        )


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path, target):
    source = markets.write(tmp_path / "source")
    markets.append_source_rows(
        tmp_path / "outbox", "eod_quotes", [markets.make_bar("A", markets.DAYS[0], 1.0)]
    )

    def wait_for_batches(n_batches: int) -> None:
        deadline = time.monotonic() + 120
        while catalog.LIVE_BOARD.at(spark, target).version < n_batches:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_quotes.stream_latest_quotes,
            spark,
            source,
            target,
            TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_batches(1)
            (staged_file,) = (tmp_path / "outbox" / "eod_quotes.parquet").iterdir()
            staged_file.rename(f"{source}/eod_quotes.parquet/later.parquet")
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().select("ticker", "adj_close")) == [
        ("A", 1.0)
    ]
