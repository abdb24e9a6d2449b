"""Evaluate the completeness screen without shuffling the daily prices.

A monthly panel uses one price in twenty. The rest matter only to the screen, which counts distinct
rows, and deduplicating them dominates the job's cost. One extra scan bounds each symbol's distinct
count: the row count is an upper bound, and the number of bits set in a small hash bitmap is a lower
bound, since duplicates hash to the same bit. The bounds are conclusive for nearly every symbol, so only
borderline symbols need an exact count of their off-calendar rows. The resulting panel is unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.operators import panel
from tickerloom.operators.calendar import Periods
from tickerloom.operators.panel import PanelSettings
from tickerloom.operators.skew import fits_broadcast
from tickerloom.workspace import checkpoint

# With 512 bits, the lower bound reaches 72 at about 80 distinct rows.
_BITMAP_WORDS = 8


def prescreen_period_cells(
    prices_df: DataFrame, periods: Periods, settings: PanelSettings
) -> DataFrame:
    """Build cells for `panel.align_to_calendar` from prices that may contain duplicates.

    Row counts are exact only where the completeness screen depends on them.
    """
    bounds_df = checkpoint(_distinct_row_bounds(prices_df))
    definitely_passes = panel.is_complete_sql("at_least", periods, settings)
    may_pass = panel.is_complete_sql(
        f"at_most + {len(settings.added_prices)}", periods, settings
    )
    borderline_df = bounds_df.filter(
        f"{may_pass} AND NOT {definitely_passes}"
    ).selectExpr("symbol", "true AS is_doubtful")
    if fits_broadcast(borderline_df):
        flagged_df = prices_df.join(F.broadcast(borderline_df), "symbol", "left")
        prices_df = flagged_df.filter(
            f"is_doubtful OR {periods.contain('trade_date')}"
        ).drop("is_doubtful")
    passing_counts_df = bounds_df.filter(definitely_passes).selectExpr(
        "symbol", f"{panel.OFF_CALENDAR} AS period", "at_least AS n_rows"
    )
    cells_df = panel.aggregate_period_cells(
        panel.with_manual_prices(prices_df.distinct(), settings), periods
    )
    return cells_df.unionByName(passing_counts_df, allowMissingColumns=True)


def _distinct_row_bounds(prices_df: DataFrame) -> DataFrame:
    hashed_df = prices_df.selectExpr(
        "symbol", f"pmod(hash(trade_date, adj_close), {64 * _BITMAP_WORDS}) AS slot"
    )
    bit_counts = [
        f"bit_count(bit_or(if(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0L)))"
        for word in range(_BITMAP_WORDS)
    ]
    return hashed_df.groupBy("symbol").agg(
        *named_columns(at_most="count(*)", at_least=" + ".join(bit_counts))
    )
