"""Tests that stored tables commit atomically, retain version history and never delete data files."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import create_df, get_query_plan, collect_sorted_rows
from tickerloom.operators import skew
from tickerloom.operators.integrity import IntegrityError, require_key
from tickerloom.plans.explore import compact_table
from tickerloom.sources import tables
from tickerloom.sources.tables import TableSpec, open_table, list_tables

PRICES = TableSpec("prices", {"ticker": "string", "price": "double"}, key=("ticker",))


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(spark, PRICES.schema, rows)


@pytest.fixture
def table(spark, target, prices):
    table = PRICES.at(spark, target)
    table.replace(prices(("A", 1.0), ("B", 2.0)), cutoff="first")
    return table


def test_missing_table_reads_as_empty_with_declared_schema(spark, target):
    table = PRICES.at(spark, target)
    assert not table.exists
    assert dict(table.read().dtypes) == PRICES.schema
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        open_table(spark, target, "prices")


def test_upserts_apply_inserts_updates_and_deletes_in_order(
    spark, target, table, prices
):
    table.upsert(prices(("B", None), ("C", 3.0)))
    table.upsert(prices(("A", -1.0), ("C", -1.0), ("D", 4.0)), delete_where="price < 0")
    table.upsert(prices(("C", 5.0)), cutoff="second")
    reopened = open_table(spark, target, "prices")
    assert collect_sorted_rows(reopened.read()) == [("B", None), ("C", 5.0), ("D", 4.0)]
    assert reopened.properties == {"cutoff": "second"}


def test_null_delete_condition_keeps_row(table, prices):
    table.upsert(prices(("B", None)), delete_where="price < 0")
    assert collect_sorted_rows(table.read()) == [("A", 1.0), ("B", None)]


def test_upsert_writes_only_incoming_rows(table, prices):
    files_before = set(table.read().inputFiles())
    table.upsert(prices(("B", 9.0)))
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read_last_write()) == [("B", 9.0)]


@pytest.mark.parametrize(
    ("module", "limit"), [(tables, "MAX_PIECES"), (skew, "MAX_BROADCAST_BYTES")]
)
def test_upsert_compaction_rewrites_only_affected_partitions(
    spark, target, prices, monkeypatch, module, limit
):
    table = replace(PRICES, partition="ascii(ticker)").at(spark, target)
    table.replace(prices(("A", 1.0), ("AA", 1.5), ("B", 2.0)))
    partition_a_files, partition_b_files = (
        set(table.read_near(prices((ticker, None))).inputFiles()) for ticker in "AB"
    )
    table.upsert(prices(("A", -1.0), ("AB", 3.0)), delete_where="price < 0")
    monkeypatch.setattr(module, limit, 2)
    table.upsert(prices(("AB", 4.0)))
    assert (
        set(table.read().inputFiles()) & (partition_a_files | partition_b_files)
        == partition_b_files
    )
    assert "Join" not in get_query_plan(table.read())
    assert collect_sorted_rows(table.read()) == [("AA", 1.5), ("AB", 4.0), ("B", 2.0)]
    assert collect_sorted_rows(table.read_last_write()) == [("AB", 4.0)]


def test_finds_latest_version_without_directory_listing(spark, target):
    for version in range(12):
        assert PRICES.at(spark, target).version == version
        PRICES.at(spark, target).truncate()


def test_compaction_merges_appended_files(spark, target, table, prices):
    table.append(prices(("C", 3.0)))
    compacted_df = compact_table(spark, target, "prices")
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(table.read())


def test_row_appended_after_key_deletion_is_visible(table, prices):
    table.upsert(prices(("B", None)), delete_where="true")
    table.append(prices(("B", 7.0)))
    assert collect_sorted_rows(table.read()) == [("A", 1.0), ("B", 7.0)]


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("ticker", "price * 10 AS price"))
    assert collect_sorted_rows(table.read()) == [("A", 10.0), ("B", 20.0)]
    assert collect_sorted_rows(snapshot_df) == [("A", 1.0), ("B", 2.0)]


@pytest.mark.parametrize("bad_rows", [[("X", 1.0), ("X", 2.0)], [(None, 1.0)]])
def test_failed_audit_leaves_table_unchanged(spark, target, table, prices, bad_rows):
    with pytest.raises(IntegrityError):
        table.replace(
            prices(*bad_rows),
            audit=lambda staged_df: require_key(staged_df, ["ticker"]),
        )
    assert collect_sorted_rows(PRICES.at(spark, target).read()) == [
        ("A", 1.0),
        ("B", 2.0),
    ]


def test_truncate_retains_files_and_can_be_rolled_back(target, table):
    files_before = set(Path(target).rglob("*.parquet"))
    table.truncate()
    assert table.read().isEmpty() and table.properties == {}
    assert files_before == set(Path(target).rglob("*.parquet"))
    table.restore(1)
    assert collect_sorted_rows(table.read()) == [("A", 1.0), ("B", 2.0)]
    assert table.properties == {"cutoff": "first"}


def test_rejects_commit_from_stale_writer(spark, target, table, prices):
    PRICES.at(spark, target).append(prices(("C", 3.0)))
    with pytest.raises(FileExistsError):
        table.append(prices(("D", 4.0)))


def test_list_tables_ignores_non_table_directories(spark, target, table):
    Path(target, "notes").mkdir()
    assert list_tables(spark, target) == ["prices"]
