"""Tests for load jobs: persisted tables, quarantined rows, and recovery after an interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import markets
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    count_rows_read,
    stop_before_publishing,
)
from tickerloom import catalog
from tickerloom.plans import audits, database, database_sql, market_sql, quotes
from tickerloom.plans.explore import read_table, run_sql, unused_folders
from tickerloom.schemas import QUOTE_SCHEMA, SOURCE_SCHEMAS


def count_by_reason(spark, target: str, table: str) -> dict[str, int]:
    return dict(read_table(spark, target, table).groupBy("reason").count().collect())


def test_every_staged_listing_is_loaded_or_quarantined_with_reason(
    spark, awkward_market, target
):
    loaded_df = database.company_list_load(spark, awkward_market, target)
    quarantine_counts = count_by_reason(spark, target, "company_list_quarantine")
    assert quarantine_counts == {
        "superseded": 1,
        "symbol_null": 3,
        "symbol_too_long": 1,
        "stock_mkt_name_too_long": 1,
        "company_name_too_long": 1,
        "unknown_exchange": 1,
    }
    assert loaded_df.count() + sum(quarantine_counts.values()) == len(
        query_duckdb(awkward_market, "FROM company_staging")
    )
    assert_same_rows(spark.table("v_company_list"), loaded_df)


def test_quotes_with_too_long_ticker_are_quarantined_without_duplicates(
    spark, tmp_path, target
):
    first_bar, second_bar = (
        markets.make_bar("L" * 17, markets.DAYS[0], price) for price in (1.0, 2.0)
    )
    source = markets.write(
        tmp_path / "source", eod_quotes=[first_bar, first_bar, second_bar]
    )
    assert database.quote_table_load(spark, source, target).isEmpty()
    assert count_by_reason(spark, target, "eod_quotes_quarantine") == {
        "ticker_too_long": 2
    }


def test_null_sector_table_requires_explicit_overwrite(spark, awkward_market, target):
    initial_df = database.null_sector_quotes(spark, awkward_market, target)
    with pytest.raises(FileExistsError):
        database.null_sector_quotes(spark, awkward_market, target)
    assert_same_rows(
        database.null_sector_quotes(spark, awkward_market, target, overwrite=True),
        initial_df,
    )


@pytest.mark.parametrize(
    "stop_at",
    ["company_list", "restore_points", "eod_quotes", "eod_quotes_nasdaq_null_sector"],
)
def test_interrupted_build_resumes_and_skips_completed_stages(
    spark, awkward_market, target, stop_at
):
    with stop_before_publishing(stop_at), pytest.raises(Stopped):
        database.market_database_build(spark, awkward_market, target)
    counts_df = database.market_database_build(spark, awkward_market, target)
    assert_matches_sql(counts_df, awkward_market, database_sql.MARKET_DATABASE_BUILD)
    stored_df = catalog.NULL_SECTOR_QUOTES.at(spark, target).read()
    assert_matches_sql(stored_df, awkward_market, database_sql.NULL_SECTOR_QUOTES)
    assert catalog.QUOTES.at(spark, target).version == 1


def test_rebuild_refreshes_only_tables_downstream_of_changed_sources(
    spark, tmp_path, target
):
    source = markets.write(tmp_path / "source", **markets.edge_case_market())
    tables = (catalog.COMPANY_LIST, catalog.QUOTES, catalog.NULL_SECTOR_QUOTES)
    for _ in range(2):
        database.market_database_build(spark, source, target)
    assert [table.at(spark, target).version for table in tables] == [1, 1, 1]

    markets.append_source_rows(
        source, "eod_quotes", [markets.make_bar("FLAT", markets.DAYS[1], 6.0)]
    )
    counts_df = database.market_database_build(spark, source, target)
    assert_matches_sql(counts_df, source, database_sql.MARKET_DATABASE_BUILD)
    assert [table.at(spark, target).version for table in tables] == [1, 2, 2]


def test_reports_include_upserts_until_rollback_to_restore_point(
    spark, awkward_market, target
):
    build_counts = collect_sorted_rows(
        database.market_database_build(spark, awkward_market, target)
    )
    database.quote_upsert(spark, awkward_market, target)
    assert (
        quotes.dates_per_ticker(spark, awkward_market, target)
        .filter("ticker = 'HEADLESS'")
        .count()
        == 1
    )
    restored_df = database.market_database_restore(spark, target, "null_sector")
    assert (
        collect_sorted_rows(restored_df.select("table_name", "n_rows")) == build_counts
    )
    assert_matches_sql(
        read_table(spark, target, "eod_quotes"), awkward_market, market_sql.QUOTES_SQL
    )
    with pytest.raises(ValueError, match="no restore point"):
        database.market_database_restore(spark, target, "unheard_of")


def write_small_market(folder, sector: str = "n/a", **tables) -> str:
    """Write source data with one NASDAQ company, one bar, and a quote file containing a second bar."""
    return markets.write(
        folder,
        stock_mkt=[{"stock_mkt_name": "NASDAQ"}],
        company_staging=markets.listing_rows(
            ("S0", "NASDAQ", "Firm", "$1M", sector, None)
        ),
        eod_quotes=[markets.make_bar("S0", markets.DAYS[0], 1.0)],
        quote_lines=markets.csv_line_rows(5, "header", markets.quote_line()),
        **tables,
    )


def read_adj_closes(
    spark, target: str, table: str = "eod_quotes_nasdaq_null_sector"
) -> list[float]:
    return [
        close
        for (close,) in collect_sorted_rows(
            read_table(spark, target, table).select("adj_close")
        )
    ]


def test_rebuild_preserves_upserted_bars_and_refreshes_null_sector_table(
    spark, tmp_path, target
):
    source = write_small_market(tmp_path / "source")
    database.market_database_build(spark, source, target)
    database.quote_upsert(spark, source, target)
    assert quotes.quote_date_parts(spark, source, target).count() == 2
    database.market_database_build(spark, source, target)
    assert read_adj_closes(spark, target) == [1.0, 2.0]
    markets.append_source_rows(
        source, "eod_quotes", [markets.make_bar("S0", markets.DAYS[4], 3.0)]
    )
    database.market_database_build(spark, source, target)
    assert (
        read_adj_closes(spark, target)
        == read_adj_closes(spark, target, "eod_quotes")
        == [1.0, 2.0, 3.0]
    )


def test_rebuild_detects_modified_file_with_same_size(spark, tmp_path, target):
    source = write_small_market(tmp_path / "source")
    (file,) = Path(source, "company_staging.parquet").iterdir()
    original_size = file.stat().st_size
    database.market_database_build(spark, source, target)
    updated_listings = markets.listing_rows(
        ("S0", "NASDAQ", "Firm", "$1M", "Oil", None)
    )
    pq.write_table(
        markets.arrow_table(SOURCE_SCHEMAS["company_staging"], updated_listings), file
    )
    assert file.stat().st_size == original_size
    database.market_database_build(spark, source, target)
    assert read_adj_closes(spark, target) == []


def test_interrupted_update_resumes_and_rebuild_preserves_its_listings(
    spark, tmp_path, target
):
    lines = markets.csv_line_rows(
        1, "header", "S0,Renamed,,$1M,,,,,", stock_mkt_name="NASDAQ"
    )
    source = write_small_market(tmp_path / "source", "Oil", listing_lines=lines)
    with stop_before_publishing(
        "eod_quotes_nasdaq_null_sector", version=2
    ), pytest.raises(Stopped):
        database.market_database_update(spark, source, target)
    report_df = database.market_database_update(spark, source, target).select(
        "company_name", "adj_close", "outcome"
    )
    assert collect_sorted_rows(report_df) == [
        ("Renamed", 1.0, "added"),
        ("Renamed", 2.0, "added"),
    ]
    markets.append_source_rows(source, "company_staging", [])
    database.market_database_build(spark, source, target)
    assert collect_sorted_rows(
        spark.table("v_company_list").select("company_name", "sector")
    ) == [("Renamed", None)]


def test_interrupted_restore_resumes_and_drops_tables_created_after_restore_point(
    spark, tmp_path, target
):
    source = write_small_market(tmp_path / "source")
    database.market_database_build(spark, source, target)
    with stop_before_publishing("eod_quotes"), pytest.raises(Stopped):
        database.market_database_restore(spark, target, "company_list")
    assert collect_sorted_rows(
        database.market_database_restore(spark, target, "company_list")
    ) == [
        ("company_list", True, 1, 0, 0, 0),
        ("eod_quotes", False, 0, 1, 0, 0),
        ("eod_quotes_nasdaq_null_sector", False, 0, 1, 0, 0),
        ("stock_mkt", True, 1, 0, 0, 0),
        ("v_company_list", True, 1, 0, 0, 0),
    ]
    database.market_database_build(spark, source, target)
    assert read_adj_closes(spark, target) == [1.0]


def test_merge_is_incremental_unless_files_arrive_out_of_order(spark, tmp_path, target):
    source = write_small_market(tmp_path / "source")
    bulk_lines = [markets.quote_line(rest="4")] * 3_000
    markets.append_source_rows(
        source, "quote_lines", markets.csv_line_rows(6, "header", *bulk_lines, "bad")
    )
    database.quote_upsert(spark, source, target)
    markets.append_source_rows(
        source,
        "quote_lines",
        markets.csv_line_rows(7, "header", markets.quote_line(rest="7"), "worse"),
    )
    assert (
        count_rows_read(
            spark, lambda: database.merge_quote_files(spark, source, target)
        )
        < 100
    )
    markets.append_source_rows(
        source,
        "quote_lines",
        markets.csv_line_rows(1, "header", markets.quote_line(rest="9")),
    )
    database.merge_quote_files(spark, source, target)
    assert read_adj_closes(spark, target, "eod_quotes") == [1.0, 7.0]
    assert count_by_reason(spark, target, "imported_quotes_quarantine") == {
        "wrong_field_count": 2
    }


def test_split_and_dividend_back_adjust_all_earlier_bars(spark, tmp_path):
    corporate_actions = [{}, {"split_ratio": 2.0}, {"ex_dividend": 2.0}]
    bars = [
        markets.make_bar("A", day, 8.0, adj_close=-1.0, **action)
        for day, action in zip(markets.DAYS, corporate_actions)
    ]
    adjusted_df = database.adjusted_price_rebuild(
        spark, markets.write(tmp_path, eod_quotes=bars)
    )
    assert_same_rows(
        adjusted_df.select("adj_close", "adj_volume"),
        [(3.2, 200.0), (6.4, 100.0), (8.0, 100.0)],
    )


def test_interrupted_reload_resumes_and_is_idempotent(spark, awkward_market, target):
    database.company_list_load(spark, awkward_market, target)
    with stop_before_publishing("company_list"), pytest.raises(Stopped):
        database.company_list_reload(spark, awkward_market, target)
    report_df = database.company_list_reload(spark, awkward_market, target)
    assert_matches_sql(report_df, awkward_market, database_sql.COMPANY_LIST_RELOAD)
    assert "superseded" in count_by_reason(spark, target, "company_reload_quarantine")

    rerun_df = database.company_list_reload(spark, awkward_market, target)
    assert rerun_df.filter("outcome <> 'unchanged'").isEmpty()
    assert_same_rows(
        spark.table("v_company_list"),
        report_df.filter("outcome <> 'removed'").drop("outcome"),
    )


def test_listing_files_are_loaded_after_their_exchange_is_added(
    spark, tmp_path, target
):
    lines = markets.csv_line_rows(
        1, "header", "NEW,New Firm,,$1M,,,,,", stock_mkt_name="FRESH"
    )
    source = markets.write(tmp_path / "source", listing_lines=lines)
    assert database.company_list_reload(spark, source, target).isEmpty()
    for _ in range(2):
        assert collect_sorted_rows(
            database.add_exchanges(spark, target, ("FRESH", " FRESH"))
        ) == [("FRESH",)]
    report_df = database.company_list_reload(spark, source, target)
    assert collect_sorted_rows(report_df.select("symbol", "outcome")) == [
        ("NEW", "added")
    ]


def test_interrupted_upsert_resumes_and_is_idempotent(spark, awkward_market, target):
    database.quote_table_load(spark, awkward_market, target)
    with stop_before_publishing("eod_quotes"), pytest.raises(Stopped):
        database.quote_upsert(spark, awkward_market, target)
    report_df = database.quote_upsert(spark, awkward_market, target)
    assert_matches_sql(report_df, awkward_market, database_sql.QUOTE_UPSERT)
    assert (
        database.quote_upsert(spark, awkward_market, target)
        .filter("outcome <> 'unchanged'")
        .isEmpty()
    )
    assert_same_rows(
        read_table(spark, target, "eod_quotes").select(*QUOTE_SCHEMA),
        report_df.drop("outcome"),
    )


def test_incremental_upserts_match_single_batch_upsert(spark, tmp_path, target):
    tables = markets.edge_case_market()
    lines = tables.pop("quote_lines")
    source = markets.write(tmp_path / "source", **tables)
    for file_id in (1, 2):
        file_lines = [line for line in lines if line["file_id"] == file_id]
        single_file_source = markets.write(
            tmp_path / f"file{file_id}", **tables, quote_lines=file_lines
        )
        database.quote_upsert(spark, single_file_source, target)
    markets.append_source_rows(
        source, "quote_lines", [line for line in lines if line["file_id"] <= 2]
    )
    expected_sql = f"SELECT * EXCLUDE (outcome) FROM ({database_sql.QUOTE_UPSERT})"
    assert_matches_sql(
        read_table(spark, target, "eod_quotes").select(*QUOTE_SCHEMA),
        source,
        expected_sql,
    )


def test_sql_on_stored_tables_matches_reports(spark, sample_market, target):
    database.market_database_build(spark, sample_market, target)
    reconciliation_df = audits.ticker_reconciliation(spark, "no source", target)
    date_ranges_df = quotes.null_sector_listing_report(spark, "no source", target)
    ctes = """
    WITH nasdaq AS (SELECT symbol AS ticker FROM v_company_list WHERE stock_mkt_name = 'NASDAQ'),
        quoted AS (SELECT ticker FROM eod_quotes GROUP BY ALL),
        starts AS (SELECT ticker, min(trade_date) AS day FROM eod_quotes_nasdaq_null_sector GROUP BY ALL)
    """
    expected_by_query = {
        "FROM nasdaq SELECT * WHERE ticker NOT IN (TABLE quoted)": reconciliation_df.filter(
            "finding = 'nasdaq_without_quotes'"
        ),
        "SELECT * FROM quoted ANTI JOIN nasdaq USING (ticker)": reconciliation_df.filter(
            "finding = 'quoted_not_on_nasdaq'"
        ),
        "TABLE quoted UNION SELECT symbol FROM company_list": reconciliation_df,
        "SELECT ticker FROM starts WHERE day = (SELECT min(day) FROM starts)": date_ranges_df.filter(
            "listed_first"
        ),
        "SELECT ticker FROM starts WHERE day = (SELECT max(day) FROM starts)": date_ranges_df.filter(
            "listed_last"
        ),
    }
    for query, expected_df in expected_by_query.items():
        assert_same_rows(
            run_sql(spark, target, ctes + query), expected_df.select("ticker")
        )


def test_only_unreferenced_folders_are_listed_as_unused(spark, awkward_market, target):
    database.market_database_build(spark, awkward_market, target)
    assert unused_folders(spark, target).isEmpty()
    superseded_df = database.quote_table_load(spark, awkward_market, target)
    database.quote_table_load(spark, awkward_market, target)
    ((folder,),) = collect_sorted_rows(unused_folders(spark, target))
    assert all(folder in file for file in superseded_df.inputFiles())
