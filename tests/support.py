"""Test helpers for comparing Spark results with DuckDB results and with each other."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.markets import MONTH_ENDS, arrow_table
from tickerloom import schemas
from tickerloom.plans.market_sql import RETURN_PANEL_SQL
from tickerloom.sources.folders import VersionedFolder


def data_folder(scale_factor: str) -> str:
    """Return the path to the test dataset for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def query_duckdb(source: str, sql: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the tables in the `source` directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in (*schemas.SOURCE_SCHEMAS, *extra_tables):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def wide_returns(source: str, sql: str = RETURN_PANEL_SQL) -> pd.DataFrame:
    """Compute a return panel in DuckDB and pivot it to one row per date and one column per symbol."""
    return (
        query_duckdb(source, sql)
        .to_pandas()
        .pivot(index="trade_date", columns="symbol", values="ret")
        .sort_index()
    )


def create_df(spark, schema: schemas.Schema, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(schema, row, strict=True)) for row in rows])
    )


def create_return_panel(spark, **series: Sequence[float | None]) -> DataFrame:
    """Create a return panel with every series starting at the second month end."""
    rows = [
        (symbol, day, ret)
        for symbol, returns in series.items()
        for day, ret in zip(MONTH_ENDS[1:], returns)
    ]
    return create_df(spark, schemas.RETURN_SCHEMA, rows)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float columns first and float columns last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*result.to_pydict().values())
    rows = list(map(tuple, result))
    sort_columns = sorted(
        range(len(rows[0]) if rows else 0),
        key=lambda i: any(isinstance(row[i], float) for row in rows),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, source: str, sql: str, *extra_tables: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = query_duckdb(source, sql, *extra_tables)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} are not {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} are not {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its Spark tasks read from files."""
    return sum(get_stage_metrics(spark, action, "inputRecords"))


def get_stage_metrics(spark, action: Callable[[], object], metric: str) -> list[int]:
    """Run `action` and return the given Spark metric for each stage, summed over the stage's tasks."""
    sc = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()

    def get_metric_by_stage() -> dict[int, int]:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .take(400)
            .toVector()
        )
        return {
            stage.stageId(): getattr(stage, metric)()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_metric_by_stage(), default=-1)
    action()
    return [
        value
        for stage_id, value in get_metric_by_stage().items()
        if stage_id > last_stage_id
    ]


@contextmanager
def configured(spark, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, resetting them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(
    name: str, version: int | None = None, or_just_after: bool = False
) -> Iterator[None]:
    """Simulate a job failure between writing and publishing a table, or right after publishing if `or_just_after` is set."""
    original_publish = VersionedFolder.publish

    def publish_with_failure(folder: VersionedFolder, manifest: dict) -> None:
        should_fail = folder.name == name and version in (None, folder.version + 1)
        if or_just_after or not should_fail:
            original_publish(folder, manifest)
        if should_fail:
            raise Stopped

    with mock.patch.object(VersionedFolder, "publish", publish_with_failure):
        yield


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
