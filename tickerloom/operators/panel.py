"""Build a screened, calendar-aligned, forward-filled return panel from daily prices.

Panels use long format, one row per symbol and date, so more symbols add rows without widening the query plan.
Prices are deduplicated and reduced by partial aggregation to one cell (an aggregate row) per symbol
and period before any window function runs. However many versions were delivered, a symbol's window
holds at most one row per period plus one for all off-calendar dates.
"""

from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators.calendar import Periods
from tickerloom.schemas import PRICE_SCHEMA
from tickerloom.sources.inputs import create_literal_df

BENCHMARK = "SP500TR"
MAX_PLAUSIBLE_RETURN = 1.0
OFF_CALENDAR = -1


class ManualPrice(NamedTuple):
    """A manually supplied price that is missing from the source data."""

    symbol: str
    trade_date: date
    adj_close: float


@dataclass(frozen=True)
class PanelSettings:
    """Settings for building a panel.

    Attributes:
        start: First price date to include.
        end: Last price date to include.
        added_prices: Manual prices to append. Defaults to the benchmark's level on the base date.
        min_completeness: Minimum ratio of price rows to return periods required of a symbol.
        completeness_basis: Whether to count price rows on all dates ("rows") or calendar dates only ("calendar").
        max_gap: Longest gap, in periods, that is forward-filled.
        max_return: If set, symbols with a greater return in any period are excluded.
    """

    start: date = date(2011, 12, 30)
    end: date = date(2017, 12, 31)
    added_prices: tuple[ManualPrice, ...] = (
        ManualPrice(BENCHMARK, date(2011, 12, 30), 2158.94),
    )
    min_completeness: float = 0.99
    completeness_basis: Literal["rows", "calendar"] = "rows"
    max_gap: int = 5
    max_return: float | None = None

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError("start must not be after end")
        if self.completeness_basis not in ("rows", "calendar"):
            raise ValueError('completeness_basis must be "rows" or "calendar"')
        if self.max_gap < 0:
            raise ValueError("max_gap must not be negative")


MONTHLY = PanelSettings()
DAILY = PanelSettings(max_gap=3)


def select_prices(df: DataFrame, settings: PanelSettings) -> DataFrame:
    """The (symbol, trade_date, adj_close) of quotes or index levels in the period, non-finite prices null."""
    in_range_df = df.filter(F.col("trade_date").between(settings.start, settings.end))
    renamed_df = in_range_df.withColumnRenamed("ticker", "symbol")
    return renamed_df.selectExpr(
        "symbol", "trade_date", f"double({finite('adj_close')}) AS adj_close"
    )


def union_prices(
    quotes_df: DataFrame, indices_df: DataFrame, settings: PanelSettings
) -> DataFrame:
    """Union stock and index prices, keeping duplicates."""
    return select_prices(quotes_df, settings).union(select_prices(indices_df, settings))


def distinct_prices(
    quotes_df: DataFrame, indices_df: DataFrame, settings: PanelSettings
) -> DataFrame:
    """Union stock and index prices and drop exact duplicates. Conflicting prices for a date are all kept."""
    return union_prices(quotes_df, indices_df, settings).distinct()


def with_manual_prices(prices_df: DataFrame, settings: PanelSettings) -> DataFrame:
    """Append the manual prices, even if a source already has the same symbol and date."""
    return prices_df.union(
        create_literal_df(prices_df.sparkSession, settings.added_prices, PRICE_SCHEMA)
    )


def aggregate_daily_cells(prices_df: DataFrame) -> DataFrame:
    """Aggregate prices by symbol and date into a count (`n_rows`), non-null count (`n_priced`) and sum (`total`)."""
    return _sum_cells(_as_cells(prices_df), "trade_date")


def aggregate_period_cells(prices_df: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate prices or daily cells by symbol and period, grouping off-calendar dates under `OFF_CALENDAR`."""
    return _sum_cells(
        periods.number(_as_cells(prices_df), "left").fillna({"period": OFF_CALENDAR}),
        "period",
    )


def merge_cells(cells_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Merge the period cells of two disjoint sets of prices."""
    return _sum_cells(cells_df.unionByName(other_df), "period")


def daily_prices(cells_df: DataFrame) -> DataFrame:
    """Compute each daily cell's `price` as the mean of its `n_rows` prices, or null if any is null."""
    return cells_df.selectExpr(
        "symbol",
        "trade_date",
        "n_rows",
        "if(n_priced = n_rows, total / n_rows, NULL) AS price",
    )


def completeness(
    prices_df: DataFrame, periods: Periods, settings: PanelSettings
) -> DataFrame:
    """Compute each symbol's ratio of price rows to return periods, for all dates and for calendar dates only."""
    counts = periods.number(prices_df, "left").groupBy("symbol")
    counts = counts.agg(
        *named_columns(n_rows="count(*)", n_month_end_rows="count(period)")
    )
    return counts.selectExpr(
        "*",
        f"{_rows_per_period_sql('n_rows', periods)} AS row_ratio",
        f"{_rows_per_period_sql('n_month_end_rows', periods)} AS calendar_ratio",
        f"{is_complete_sql('n_rows', periods, settings)} AS passes_rows",
        f"{is_complete_sql('n_month_end_rows', periods, settings)} AS passes_calendar",
    )


def is_complete_sql(n_rows: str, periods: Periods, settings: PanelSettings) -> str:
    """Build a SQL predicate for whether a symbol with `n_rows` price rows passes the completeness screen."""
    return f"coalesce({_rows_per_period_sql(n_rows, periods)} >= {settings.min_completeness}D, false)"


def align_to_calendar(
    cells_df: DataFrame, periods: Periods, settings: PanelSettings
) -> DataFrame:
    """Return one price per period, with its `origin`, for each symbol that passes the completeness screen.

    Gaps of up to `max_gap` periods are forward-filled from the last 'observed' price and marked
    'filled'. Longer or leading gaps are entirely 'missing'. Each observed cell is exploded into the
    periods up to the next one, which avoids a cross join between symbols and the calendar.
    """
    row_count_expr = (
        "n_rows"
        if settings.completeness_basis == "rows"
        else f"if(period = {OFF_CALENDAR}, 0, n_rows)"
    )
    # Cells without a usable price sort first, as if observed just before period 0.
    observations_df = cells_df.selectExpr(
        "symbol",
        f"{row_count_expr} AS counted",
        f"if(n_priced = n_rows, period, {OFF_CALENDAR}) AS observed",
        "total / n_rows AS mean",
    )
    window_spec = "PARTITION BY symbol ORDER BY observed"
    intervals_df = observations_df.selectExpr(
        "*",
        f"sum(counted) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_rows",
        f"if(row_number() OVER ({window_spec}) = 1, 0, greatest(observed, 0)) AS since",
        f"lead(observed, 1, {len(periods)}) OVER ({window_spec}) AS until",
    ).filter(f"since < until AND {is_complete_sql('n_rows', periods, settings)}")
    has_price = (
        f"observed >= 0 AND period >= observed AND gap_length <= {settings.max_gap}"
    )
    return (
        intervals_df.selectExpr(
            "symbol",
            "mean",
            "observed",
            "until",
            "explode(sequence(since, until - 1)) AS period",
        )
        .selectExpr(
            "*",
            """bigint(CASE
                WHEN period < observed THEN observed WHEN period = observed THEN 0 ELSE until - observed - 1
            END) AS gap_length""",
        )
        .selectExpr(
            "symbol",
            f"{periods.date_of('period')} AS trade_date",
            f"if({has_price}, mean, NULL) AS price",
            f"CASE WHEN period = observed THEN 'observed' WHEN {has_price} THEN 'filled' ELSE 'missing' END AS origin",
            f"if({has_price}, {periods.date_of('observed')}, NULL) AS price_date",
            "gap_length",
        )
    )


def simple_returns(aligned_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute simple returns for every period except the first. The return after a zero price is null."""
    over_clause = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    return_expr = f"try_divide(price, lag(price) {over_clause}) - 1 AS ret"
    returns_df = aligned_df.selectExpr(
        "symbol",
        "trade_date",
        *extra_cols,
        return_expr,
        f"row_number() {over_clause} AS step",
    )
    return returns_df.filter("step > 1").drop("step")


def build_return_panel(
    cells_df: DataFrame, periods: Periods, settings: PanelSettings, *extra_cols: str
) -> DataFrame:
    """Build the (symbol, trade_date, ret) panel for every complete symbol and every period except the first."""
    panel_df = simple_returns(
        align_to_calendar(cells_df, periods, settings), *extra_cols
    )
    return (
        panel_df
        if settings.max_return is None
        else drop_extreme_series(panel_df, settings.max_return)
    )


def max_return_per_symbol(
    panel_df: DataFrame, max_return: float = MAX_PLAUSIBLE_RETURN
) -> DataFrame:
    """Compute each symbol's `max_ret` and flag it as `kept` if it is at most `max_return` or there are no returns."""
    max_returns_df = panel_df.groupBy("symbol").agg(*named_columns(max_ret="max(ret)"))
    return max_returns_df.selectExpr(
        "*", f"{_is_plausible_sql('max_ret', max_return)} AS kept"
    )


def drop_extreme_series(
    panel_df: DataFrame, max_return: float = MAX_PLAUSIBLE_RETURN
) -> DataFrame:
    """Drop symbols with any return above `max_return`, using the same rule as `max_return_per_symbol`."""
    with_max_df = panel_df.selectExpr(
        "*", "max(ret) OVER (PARTITION BY symbol) AS max_ret"
    )
    return with_max_df.filter(_is_plausible_sql("max_ret", max_return)).drop("max_ret")


def changed_returns(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two panels, with their `outcome`, `old_ret` and `new_ret`."""
    old_df = before_df.selectExpr(
        "symbol", "trade_date", "ret AS old_ret", "true AS was_there"
    )
    new_df = after_df.selectExpr(
        "symbol", "trade_date", "ret AS new_ret", "true AS is_there"
    )
    outcome_expr = """CASE
        WHEN was_there IS NULL THEN 'inserted'
        WHEN is_there IS NULL THEN 'removed'
        WHEN old_ret IS DISTINCT FROM new_ret THEN 'updated'
    END AS outcome"""
    joined_df = old_df.join(new_df, ["symbol", "trade_date"], "full")
    return joined_df.selectExpr(
        "symbol", "trade_date", outcome_expr, "old_ret", "new_ret"
    ).filter("outcome IS NOT NULL")


def _as_cells(df: DataFrame) -> DataFrame:
    if "adj_close" not in df.columns:
        return df
    return df.selectExpr(
        "*",
        "1 AS n_rows",
        "int(adj_close IS NOT NULL) AS n_priced",
        "adj_close AS total",
    )


def _sum_cells(cells_df: DataFrame, group_col: str) -> DataFrame:
    return cells_df.groupBy("symbol", group_col).agg(
        *named_columns(
            n_rows="sum(n_rows)", n_priced="sum(n_priced)", total="sum(total)"
        )
    )


def _rows_per_period_sql(n_rows: str, periods: Periods) -> str:
    return f"try_divide({n_rows}, {max(len(periods) - 1, 0)})"


def _is_plausible_sql(max_ret_col: str, max_return: float) -> str:
    return f"coalesce({max_ret_col} <= {max_return}D, true)"
