"""Reports on the quote table and the raw quote feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog
from tickerloom.operators import ordering, quotes, sketches
from tickerloom.plans.market import Market
from tickerloom.schemas import QUOTE_KEY_SCHEMA
from tickerloom.sources.tables import store
from tickerloom.workspace import checkpoint, new_scratch_path


def null_sector_listing_report(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return each null-sector NASDAQ ticker's date range, sorted by first date, flagging the first and last listed."""
    return quotes.listing_ranges(
        Market(spark, source, database).null_sector_quotes()
    ).orderBy("first_date", "ticker")


def dates_per_ticker(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return each quoted ticker's date range and date count, flagging the first and last listed."""
    return quotes.listing_ranges(
        Market(spark, source, database).quote_keys().distinct()
    )


def quote_date_parts(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return quotes for null-sector NASDAQ companies with year, month and day columns added."""
    return quotes.with_date_parts(Market(spark, source, database).null_sector_quotes())


def quote_head_and_tail(
    spark: SparkSession, source: str, database: str | None = None, n: int = 6
) -> DataFrame:
    """Preview the first and last `n` rows of the quote table, ordered by ticker and date, with row numbers."""
    market = Market(spark, source, database)
    join_keys = list(QUOTE_KEY_SCHEMA)
    head_tail_df = checkpoint(
        ordering.head_and_tail(market.quote_keys().distinct(), join_keys, n)
    )
    return (
        market.quotes(head_tail_df.select(join_keys))
        .join(head_tail_df, join_keys)
        .select("side", "row_no", *join_keys, "adj_close")
    )


def yearly_price_summary(
    spark: SparkSession, source: str, database: str | None = None, year: int = 2017
) -> DataFrame:
    """Compute each ticker's date count and minimum, mean and maximum adjusted close for `year`."""
    return quotes.year_summary(Market(spark, source, database).quotes(), year)


def monthly_bars(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate daily quotes into monthly adjusted bars and store the result."""
    bars_df = quotes.monthly_bars(Market(spark, source, target).quotes())
    return store(bars_df, target or new_scratch_path(spark), "monthly_bars")


def quote_gaps(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Find runs of consecutive trading days with no price between each ticker's first and last quote."""
    market = Market(spark, source, database)
    return quotes.find_price_gaps(market.quotes(), market.trading_days())


def month_end_asof_prices(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Return each ticker's latest price as of each month end, along with the staleness of that price."""
    market = Market(spark, source, database)
    return quotes.prices_as_of(market.quotes(), market.month_ends())


def approx_active_tickers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store monthly ticker sketches and estimate distinct ticker counts per month, per year and overall."""
    table = catalog.TICKER_SKETCHES.at(spark, target or new_scratch_path(spark))
    table.replace(
        sketches.monthly_ticker_sketches(Market(spark, source).raw("eod_quotes"))
    )
    return sketches.active_tickers(table.read())


def active_tickers_between(
    spark: SparkSession, database: str, first_month: date, last_month: date
) -> DataFrame:
    """Estimate the number of distinct tickers quoted in a range of months using only the stored sketches."""
    return sketches.active_tickers_between(
        catalog.TICKER_SKETCHES.at(spark, database).read(), first_month, last_month
    )


def approx_frequent_tickers(
    spark: SparkSession,
    source: str,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Estimate the feed's most frequent tickers (heavy hitters) per year without keeping a count for every ticker."""
    return sketches.frequent_tickers(
        Market(spark, source).raw("eod_quotes"), min_share, max_error
    )
