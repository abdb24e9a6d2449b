"""Data quality checks to run on quotes before computing returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators.calendar import Periods
from tickerloom.operators.ordering import top_k
from tickerloom.operators.quotes import BY_TICKER_AND_DATE
from tickerloom.sources.inputs import create_literal_df

_VALUE_CHECKS = {
    "missing_close": "adj_close IS NULL",
    "not_positive": "least(open_price, high_price, low_price, close_price, adj_close) <= 0",
    "outside_range": "greatest(open_price, close_price, low_price) > high_price"
    " OR least(open_price, close_price) < low_price",
    "negative_volume": "least(volume, adj_volume) < 0",
    "closed_day": "period IS NOT NULL",
}


def profile_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in one scan: row, missing and exact distinct counts, minimum and maximum.

    NaN and infinities are treated as missing, and all missing values count as one distinct value.
    """
    value_exprs = ", ".join(finite(f"double({column})") for column in columns)
    # Group by value first: an aggregation that spills sorts by its first key, which is fast only with few ties.
    counts_df = (
        df.selectExpr(f"posexplode(array({value_exprs})) AS (index, value)")
        .groupBy("value", "index")
        .count()
    )
    profile_df = counts_df.groupBy("index").agg(
        *named_columns(
            n_rows="sum(count)",
            n_missing="sum(count) FILTER (WHERE value IS NULL)",
            n_distinct="count(*)",
            minimum="min(value)",
            maximum="max(value)",
        )
    )
    column_names_df = create_literal_df(
        df.sparkSession, enumerate(columns), {"index": "int", "column_name": "string"}
    )
    return (
        column_names_df.join(profile_df, "index", "left")
        .drop("index")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
    )


def find_invalid_values(quotes_df: DataFrame, closed_days: Periods) -> DataFrame:
    """Check deduplicated quotes for missing, invalid or off-calendar values, returning one row per failed check."""
    problem_exprs = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in _VALUE_CHECKS.items()
    )
    flagged_df = closed_days.number(quotes_df, "left")
    invalid_df = flagged_df.filter(" OR ".join(_VALUE_CHECKS.values()))
    return invalid_df.selectExpr(
        "ticker", "trade_date", f"explode(array({problem_exprs})) AS problem"
    ).filter("problem IS NOT NULL")


def find_adjustment_mismatches(
    quotes_df: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find consecutive deduplicated quotes whose adjusted growth does not reconcile with the close, dividend and split."""
    lagged_df = quotes_df.selectExpr(
        "*",
        f"lag(trade_date) {BY_TICKER_AND_DATE} AS previous_date",
        f"lag(close_price) {BY_TICKER_AND_DATE} AS previous_close",
        f"lag(adj_close) {BY_TICKER_AND_DATE} AS previous_adjusted",
    )
    valid_df = lagged_df.filter(
        "close_price > 0 AND adj_close > 0 AND previous_close > 0 AND previous_adjusted > 0"
    )
    holding_value = "(double(close_price) + coalesce(double(ex_dividend), 0)) * coalesce(double(split_ratio), 1)"
    growth_df = valid_df.selectExpr(
        "ticker",
        "trade_date",
        "previous_date",
        f"try_divide({holding_value}, double(previous_close)) AS traded_growth",
        "try_divide(double(adj_close), double(previous_adjusted)) AS adjusted_growth",
    )
    return growth_df.filter(
        f"abs(try_divide(traded_growth, adjusted_growth) - 1) > {tolerance}D"
    )


def find_restatements(deliveries_df: DataFrame) -> DataFrame:
    """Find bars delivered with more than one distinct adjusted close, even if the change was later reverted.

    `revised_adj_close` is the first close that differs from `first_adj_close`; `revision` and
    `days_to_revise` give the size and delay of that change. `adj_close` is the latest close.
    """
    bar_key = ["trade_date", "ticker"]
    delivery_order = "struct(received_at, quote_id)"
    prices = deliveries_df.groupBy(*bar_key, *named_columns(price=finite("adj_close")))
    prices = prices.agg(
        *named_columns(
            earliest=f"min({delivery_order})", latest=f"max({delivery_order})"
        )
    )
    agg_exprs = named_columns(
        original="min(struct(earliest, price))",
        adj_close="max_by(price, latest)",
        n_prices="count(*)",
    )
    first_revision_df = top_k(prices, bar_key, "earliest, latest", 2).filter(
        "place = 2"
    )
    return first_revision_df.join(
        prices.groupBy(bar_key).agg(*agg_exprs).filter("n_prices > 1"), bar_key
    ).selectExpr(
        "ticker",
        "trade_date",
        "original.price AS first_adj_close",
        "price AS revised_adj_close",
        "adj_close",
        "n_prices",
        "try_divide(double(price), double(original.price)) - 1 AS revision",
        "datediff(date(earliest.received_at), date(original.earliest.received_at)) AS days_to_revise",
    )
