"""Approximate aggregations using Spark's mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with m slots over n rows overcounts by at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Frequent-items sketches are large, so pre-merge them in this many buckets per year rather than in one task.
_FAN_IN = 256

# Merging a sketch with itself makes the estimate depend on the set of tickers only, not on their order.
_TICKER_COUNT = (
    "hll_sketch_estimate(hll_union(hll_union_agg(tickers), hll_union_agg(tickers)))"
)


def monthly_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of distinct tickers per calendar month."""
    # Hash the tickers first because the sketch ignores empty strings.
    return quotes.groupBy(*named_columns(month_start="trunc(trade_date, 'month')")).agg(
        *named_columns(
            n_rows="count(*)",
            tickers=f"hll_sketch_agg(xxhash64(ticker), {_HLL_LOG_REGISTERS})",
        )
    )


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into row counts and approximate distinct ticker counts per month, per year and overall."""
    labels = "explode(array(left(string(month_start), 7), left(string(month_start), 4), 'all')) AS period_label"
    labelled = sketches.selectExpr(labels, "n_rows", "tickers")
    return labelled.groupBy("period_label").agg(
        *named_columns(n_rows="sum(n_rows)", approx_tickers=_TICKER_COUNT)
    )


def active_tickers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one row with the row count and approximate distinct ticker count for an inclusive range of months."""
    in_range = sketches.filter(
        F.col("month_start").between(first_month.replace(day=1), last_month)
    )
    return in_range.agg(
        *named_columns(n_rows="coalesce(sum(n_rows), 0)", approx_tickers=_TICKER_COUNT)
    )


def monthly_return_quantiles(panel: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate return quantiles across all symbols for each calendar month."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    monthly_quantiles = (
        panel.filter("ret IS NOT NULL")
        .groupBy(*named_columns(month_start="trunc(trade_date, 'month')"))
        .agg(
            *named_columns(
                n="count(*)",
                quantiles=f"percentile_approx(ret, array({fractions}), {_QUANTILE_ACCURACY})",
            )
        )
    )
    pairs = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), quantiles)) AS (pct, approx_ret)"
    return monthly_quantiles.selectExpr("month_start", "n", pairs).select(
        "month_start", "pct", "n", "approx_ret"
    )


def frequent_tickers(
    quotes: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Find tickers that account for at least `min_share` of a year's rows.

    Counts are never underestimated, and are overestimated by at most `max_error` of the year's rows,
    so there are no false negatives and no ticker far below the threshold is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    slots = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    k = min(slots, math.ceil(1 / (min_share - max_error)))
    bucketed = quotes.selectExpr(
        "*",
        "year(trade_date) AS calendar_year",
        f"spark_partition_id() % {_FAN_IN} AS lane",
    )
    partial_sketches = bucketed.groupBy("calendar_year", "lane").agg(
        *named_columns(
            n_rows="count(*)", sketch=f"approx_top_k_accumulate(ticker, {slots})"
        )
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {slots}), {k})"
    yearly_top_k = partial_sketches.groupBy("calendar_year").agg(
        *named_columns(year_rows="sum(n_rows)", leaders=top_k)
    )
    counts = yearly_top_k.selectExpr(
        "calendar_year", "year_rows", "inline(leaders) AS (ticker, approx_rows)"
    )
    frequent = counts.filter(f"approx_rows / year_rows >= {min_share}D")
    return frequent.select("calendar_year", "ticker", "year_rows", "approx_rows")
