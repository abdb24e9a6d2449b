"""Deduplicate raw quote deliveries into the quote table, and query that table.

Deliveries may contain any number of versions of a bar. Deduplicated quotes have one row per ticker
and date, so a window partitioned by ticker is bounded by the number of dates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators.calendar import Periods
from tickerloom.operators.integrity import ColumnRule
from tickerloom.operators.ordering import latest_per_key
from tickerloom.operators.skew import fits_broadcast
from tickerloom.schemas import (
    ADJUSTED_OHLCV_SCHEMA,
    ARRIVAL_ORDER_SCHEMA,
    MAX_KEY_LENGTH,
    QUOTE_KEY_SCHEMA,
    QUOTE_NUMERIC_SCHEMA,
)
from tickerloom.workspace import checkpoint

TICKER_RULE = ColumnRule("ticker", MAX_KEY_LENGTH)
BY_TICKER_AND_DATE = "OVER (PARTITION BY ticker ORDER BY trade_date)"

# Deliveries arrive roughly in this order, and writing files in it enables Parquet data skipping by date.
_DATE_THEN_TICKER = ("trade_date", "ticker")


def with_finite_numbers(quotes: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    columns = [
        f"{finite(name)} AS {name}" if name in QUOTE_NUMERIC_SCHEMA else name
        for name in quotes.columns
    ]
    return quotes.selectExpr(columns)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ticker and date, breaking ties by highest id."""
    return with_finite_numbers(
        latest_per_key(deliveries, _DATE_THEN_TICKER, ARRIVAL_ORDER_SCHEMA)
    )


def filter_valid_tickers(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries whose ticker is within the quote table's maximum key length."""
    return deliveries.filter(f"length(ticker) <= {TICKER_RULE.max_length}")


def deduplicate_quotes(deliveries: DataFrame) -> DataFrame:
    """Build the quote table from the latest valid delivery for each ticker and date."""
    return get_latest_deliveries(filter_valid_tickers(deliveries))


def deduplicate_with_rejects(deliveries: DataFrame) -> DataFrame:
    """Return the `deduplicate_quotes` rows with a null `reason`, plus each distinct rejected delivery with its reason."""
    validated = deliveries.selectExpr(
        "*", f"concat('ticker_', {TICKER_RULE.problem}) AS reason"
    )
    key = [*_DATE_THEN_TICKER, "if(reason IS NULL, NULL, quote_id)"]
    return with_finite_numbers(latest_per_key(validated, key, ARRIVAL_ORDER_SCHEMA))


def upsert_quotes(quotes: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `quotes` and add each row's `outcome`. Both inputs must be deduplicated.

    If the changed keys are small enough to broadcast, unmatched quotes are not shuffled.
    """
    keys = changes.select(*QUOTE_KEY_SCHEMA)
    if not fits_broadcast(keys):
        return _apply_changes(quotes, changes)
    matched, unmatched = (
        quotes.join(F.broadcast(keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return _apply_changes(matched, changes).union(
        unmatched.selectExpr(*QUOTE_KEY_SCHEMA, *QUOTE_NUMERIC_SCHEMA, "'unchanged'")
    )


def _apply_changes(quotes: DataFrame, changes: DataFrame) -> DataFrame:
    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            *QUOTE_KEY_SCHEMA, f"struct({', '.join(QUOTE_NUMERIC_SCHEMA)}) AS {name}"
        )

    joined = pack_values(quotes, "old").join(
        pack_values(changes, "new"), list(QUOTE_KEY_SCHEMA), "full"
    )
    outcome = "CASE WHEN old IS NULL THEN 'inserted' WHEN old <> new THEN 'updated' ELSE 'unchanged' END AS outcome"
    return joined.selectExpr(
        *QUOTE_KEY_SCHEMA, "coalesce(new, old) AS bar", outcome
    ).select(*QUOTE_KEY_SCHEMA, "bar.*", "outcome")


def recompute_adjusted_bars(quotes: DataFrame) -> DataFrame:
    """Adjust each deduplicated bar's prices and volume for all subsequent splits and dividends of its ticker."""
    later_dates_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = "if(split_ratio > 0, double(split_ratio), 1D)"
    dividend_factor = "if(close_price > 0 AND ex_dividend > 0, (double(close_price) + ex_dividend) / close_price, 1D)"
    daily_factors = F.expr(split_factor), F.expr(f"{split_factor} * {dividend_factor}")
    cum_split, cum_adjustment = (
        F.coalesce(F.product(factor).over(later_dates_window), F.lit(1.0))
        for factor in daily_factors
    )
    factors = {
        "price_factor": F.try_divide(F.lit(1.0), cum_adjustment),
        "volume_factor": cum_split,
    }
    prices = (
        f"{field}_price * price_factor AS adj_{field}"
        for field in ("open", "high", "low", "close")
    )
    return quotes.withColumns(factors).selectExpr(
        *QUOTE_KEY_SCHEMA, *factors, *prices, "volume * volume_factor AS adj_volume"
    )


def select_null_sector_companies(companies: DataFrame, exchange: str) -> DataFrame:
    """Return the ticker, name and market cap of the exchange's companies with a null sector."""
    filtered = companies.filter(F.col("stock_mkt_name") == exchange).filter(
        "sector IS NULL"
    )
    return checkpoint(
        filtered.selectExpr("symbol AS ticker", "company_name", "mkt_cap_usd")
    )


def enrich_quotes(
    quotes: DataFrame, companies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join adjusted bars to the company names and market caps from `select_null_sector_companies`."""
    return quotes.join(companies, "ticker").select(
        *QUOTE_KEY_SCHEMA,
        "company_name",
        "mkt_cap_usd",
        *ADJUSTED_OHLCV_SCHEMA,
        *extra_columns,
    )


def with_date_parts(quotes: DataFrame) -> DataFrame:
    """Add the year `y`, month `m` and day `d` of the trade date."""
    return quotes.selectExpr(
        "*", "year(trade_date) AS y", "month(trade_date) AS m", "day(trade_date) AS d"
    )


def listing_ranges(quotes: DataFrame) -> DataFrame:
    """Return each ticker's date range and date count, flagging the earliest and latest start dates."""
    ranges = quotes.groupBy("ticker").agg(
        *named_columns(
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            n_dates="count(*)",
        )
    )
    ranges = checkpoint(ranges)
    overall = ranges.selectExpr(
        "struct(min(first_date) AS earliest, max(first_date) AS latest, count(*) AS n)"
    )
    return ranges.withColumn("overall", overall.scalar()).selectExpr(
        *ranges.columns,
        "first_date = overall.earliest AS listed_first",
        "first_date = overall.latest AS listed_last",
        "overall.n AS n_tickers",
    )


def year_summary(quotes: DataFrame, year: int) -> DataFrame:
    """Return each ticker's date count and min, mean and max adjusted close for the year."""
    year_quotes = quotes.filter(
        F.col("trade_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    return year_quotes.groupBy("ticker").agg(
        *named_columns(
            n_dates="count(*)",
            min_adj_close="double(min(adj_close))",
            avg_adj_close="avg(adj_close)",
            max_adj_close="double(max(adj_close))",
        )
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one adjusted OHLCV bar per ticker and calendar month."""
    return quotes.groupBy(
        "ticker", *named_columns(month_start="trunc(trade_date, 'month')")
    ).agg(
        *named_columns(
            n_days="count(*)",
            last_date="max(trade_date)",
            adj_open="min_by(adj_open, trade_date) FILTER (WHERE adj_open IS NOT NULL)",
            adj_high="max(adj_high)",
            adj_low="min(adj_low)",
            adj_close="max_by(adj_close, trade_date) FILTER (WHERE adj_close IS NOT NULL)",
            adj_volume="sum(adj_volume)",
        )
    )


def extreme_returns(quotes: DataFrame, max_return: float) -> DataFrame:
    """Find quotes whose return since the ticker's previous positive close exceeds `max_return`."""
    returns = quotes.filter("adj_close > 0").selectExpr(
        *QUOTE_KEY_SCHEMA,
        f"lag(trade_date) {BY_TICKER_AND_DATE} AS previous_date",
        f"double(adj_close) / double(lag(adj_close) {BY_TICKER_AND_DATE}) - 1 AS ret",
    )
    return returns.filter(f"ret > {max_return}D")


def find_price_gaps(quotes: DataFrame, days: Periods) -> DataFrame:
    """Find runs of consecutive `days` with no price between a ticker's first and last prices."""
    prices = days.number(quotes.filter("adj_close IS NOT NULL"))
    lagged = prices.selectExpr(
        "ticker", "period", f"lag(period) {BY_TICKER_AND_DATE} AS previous"
    )
    return lagged.filter("period - previous > 1").selectExpr(
        "ticker",
        f"{days.date_of('previous + 1')} AS first_missing",
        f"{days.date_of('period - 1')} AS last_missing",
        "bigint(period - previous - 1) AS n_days",
    )


def prices_as_of(quotes: DataFrame, periods: Periods) -> DataFrame:
    """Return each ticker's latest price on or before each period's date, with the price's age in days.

    Each period's last price is forward-filled until the next period with a price, which avoids a range join.
    """
    prices = periods.number_by_next_date(quotes.filter("adj_close IS NOT NULL"))
    latest_prices = prices.groupBy("ticker", "period").agg(
        *named_columns(
            price_date="max(trade_date)", adj_close="max_by(adj_close, trade_date)"
        )
    )
    intervals = latest_prices.selectExpr(
        "*",
        f"lead(period, 1, {len(periods)}) OVER (PARTITION BY ticker ORDER BY period) AS until",
    )
    forward_filled = intervals.selectExpr(
        "ticker",
        "price_date",
        "adj_close",
        "explode(sequence(period, until - 1)) AS period",
    )
    as_of_prices = forward_filled.selectExpr(
        "ticker",
        f"{periods.date_of('period')} AS trade_date",
        "price_date",
        "adj_close",
    )
    return as_of_prices.selectExpr("*", "datediff(trade_date, price_date) AS age_days")
