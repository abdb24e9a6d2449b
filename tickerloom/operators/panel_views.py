"""Views of a (symbol, trade_date, ret) panel: joined to a benchmark, pivoted wide or collected into vectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import varies
from tickerloom.operators.ordering import top_k
from tickerloom.operators.panel import BENCHMARK
from tickerloom.operators.stacking import union_with_label
from tickerloom.sources.inputs import create_literal_df


def select_symbols(panel_df: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Filter the panel to the given symbols, matched exactly."""
    return panel_df.filter(F.col("symbol").isin(list(symbols)))


def pivot_wide(panel_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot a few series to one row per date and one column per series. `columns` maps column name to symbol."""
    pivot_exprs = [
        F.max(F.when(F.col("symbol") == symbol, F.col("ret"))).alias(name)
        for name, symbol in columns.items()
    ]
    return (
        select_symbols(panel_df, list(columns.values()))
        .groupBy("trade_date")
        .agg(*pivot_exprs)
    )


def with_series(panel_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Join the returns of a few series to every row by date. `columns` maps column name to symbol.

    The broadcast side has one row per date, so its size is bounded by the calendar.
    """
    return panel_df.join(
        F.broadcast(pivot_wide(panel_df, columns)), "trade_date", "left"
    ).select(*panel_df.columns, *columns)


def with_benchmark(panel_df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Add `benchmark_ret`, the benchmark's return on the same date, or null if it is missing."""
    benchmark_df = panel_df.filter(F.col("symbol") == benchmark).selectExpr(
        "trade_date", "ret AS benchmark_ret"
    )
    return panel_df.join(F.broadcast(benchmark_df), "trade_date", "left").select(
        *panel_df.columns, "benchmark_ret"
    )


def to_vectors(panel_df: DataFrame) -> DataFrame:
    """Collect each symbol's `dates` and `returns` into arrays sorted by date, preserving nulls.

    `n` counts the non-null returns, and `varies` indicates whether they are non-constant.
    """
    cells_expr = "sort_array(collect_list(struct(trade_date, ret)))"
    series_df = panel_df.groupBy("symbol").agg(
        *named_columns(cells=cells_expr, n="count(ret)", varies=varies("ret"))
    )
    return series_df.selectExpr(
        "symbol", "cells.trade_date AS dates", "cells.ret AS returns", "n", "varies"
    )


def usable_vectors(panel_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return (symbol, returns) for each non-constant series that has no nulls."""
    return (
        to_vectors(panel_df)
        .filter("varies AND n = size(returns)")
        .select("symbol", "returns", *extra_cols)
    )


def preview_panel(panel_df: DataFrame, n_series: int, n_periods: int) -> DataFrame:
    """Return the first `n_periods` of the first `n_series` symbols, with 1-based `series_no` and `period_no`."""
    numbered_df = panel_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS period_no"
    )
    preview_df = top_k(
        numbered_df.filter(f"period_no <= {n_periods}"),
        ["period_no"],
        "symbol",
        n_series,
    )
    return preview_df.selectExpr(
        "symbol", "trade_date", "place AS series_no", "period_no", "ret"
    )


def summarize_shapes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the symbols, dates, cells and missing values in each named (symbol, trade_date, value) panel."""
    cells_df = union_with_label(stages, "stage")
    count_exprs = named_columns(
        n_symbols="count(DISTINCT symbol)",
        n_dates="count(DISTINCT trade_date)",
        n_cells="count(*)",
        n_missing="count_if(value IS NULL)",
    )
    stage_names_df = create_literal_df(
        cells_df.sparkSession, zip(stages), {"stage": "string"}
    )
    return stage_names_df.join(
        cells_df.groupBy("stage").agg(*count_exprs), "stage", "left"
    ).fillna(0)
