"""Tests that every job with a reference SQL query matches it on typical, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_same_rows, get_query_plan
from tickerloom.jobs import JOBS
from tickerloom.operators import skew
from tickerloom.plans import (
    audits_sql,
    companies_sql,
    comparisons_sql,
    database_sql,
    imports_sql,
    performance_sql,
    quotes_sql,
    returns_sql,
)
from tickerloom.streaming import results_sql

SQL_MODULES = (
    audits_sql,
    companies_sql,
    comparisons_sql,
    database_sql,
    imports_sql,
    performance_sql,
    quotes_sql,
    results_sql,
    returns_sql,
)
STATEMENTS = {
    name: sql
    for module in SQL_MODULES
    for name in JOBS
    if (sql := getattr(module, name.upper(), None))
}
DOCUMENTED_RESULTS = (Path(__file__).parents[1] / "docs" / "results.md").read_text(
    encoding="utf-8"
)
SIZE_CHECKED = (
    "null_sector_quotes",
    "quote_upsert",
    "monthly_returns_export",
    "quote_head_and_tail",
    "export_reconciliation",
    "monthly_returns_refresh",
    "stream_null_sector_quotes",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, market, name):
    result_df = JOBS[name](spark, market)
    assert f"| `{name}` | {', '.join(result_df.columns)} |" in DOCUMENTED_RESULTS
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
    assert_matches_sql(result_df, market, STATEMENTS[name])


@pytest.mark.usefixtures("unmerged")
@pytest.mark.parametrize("name", SIZE_CHECKED)
def test_job_matches_reference_sql_with_zero_broadcast_threshold(
    spark, awkward_market, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, awkward_market), awkward_market, STATEMENTS[name]
    )


@pytest.mark.usefixtures("unmerged")
@pytest.mark.parametrize(
    "name", ["momentum_deciles", "issuer_groups", "watchlist_report"]
)
def test_job_matches_reference_sql_after_shuffle_output_loss(
    spark, awkward_market, name
):
    result_df = JOBS[name](spark, awkward_market)
    result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, awkward_market, STATEMENTS[name])


@pytest.mark.parametrize(
    "other", [[("a", 1.001)], [("a", None)], [("b", 1.0)], [("a", 1.0)] * 2, []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
