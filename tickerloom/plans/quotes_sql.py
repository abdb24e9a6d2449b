"""DuckDB SQL queries for the quote table reports."""

from tickerloom.plans.database_sql import NULL_SECTOR_QUOTES
from tickerloom.plans.market_sql import (
    MONTH_ENDS_SQL,
    QUOTES_SQL,
    TRADING_DAYS_SQL,
    with_ctes,
)

_LISTING_RANGES = """
SELECT *, rank() OVER (ORDER BY first_date) = 1 AS listed_first,
    rank() OVER (ORDER BY first_date DESC) = 1 AS listed_last, count(*) OVER () AS n_tickers
FROM (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT trade_date) AS n_dates
    FROM quotes GROUP BY ALL
)
"""

NULL_SECTOR_LISTING_REPORT = with_ctes(_LISTING_RANGES, quotes=NULL_SECTOR_QUOTES)

DATES_PER_TICKER = with_ctes(_LISTING_RANGES, quotes=QUOTES_SQL)

QUOTE_DATE_PARTS = f"""
SELECT *, year(trade_date)::INT AS y, month(trade_date)::INT AS m, day(trade_date)::INT AS d FROM ({NULL_SECTOR_QUOTES})
"""

QUOTE_HEAD_AND_TAIL = with_ctes(
    """
    SELECT 'head' AS side, * FROM numbered WHERE row_no <= 6
    UNION ALL SELECT 'tail', * FROM numbered WHERE row_no > (SELECT count(*) - 6 FROM numbered)
    """,
    numbered=f"""
    SELECT row_number() OVER (ORDER BY ticker, trade_date) AS row_no, ticker, trade_date, adj_close FROM ({QUOTES_SQL})
    """,
)

YEARLY_PRICE_SUMMARY = f"""
SELECT ticker, count(*) AS n_dates, min(adj_close::DOUBLE) AS min_adj_close, avg(adj_close::DOUBLE) AS avg_adj_close,
    max(adj_close::DOUBLE) AS max_adj_close
FROM ({QUOTES_SQL}) WHERE year(trade_date) = 2017 GROUP BY ALL
"""

MONTHLY_BARS = f"""
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_days, max(trade_date) AS last_date,
    any_value(adj_open ORDER BY trade_date) AS adj_open, max(adj_high) AS adj_high, min(adj_low) AS adj_low,
    any_value(adj_close ORDER BY trade_date DESC) AS adj_close, sum(adj_volume) AS adj_volume
FROM ({QUOTES_SQL}) GROUP BY ALL
"""

_PRICED = f"SELECT ticker, trade_date, adj_close FROM ({QUOTES_SQL}) WHERE adj_close IS NOT NULL"

QUOTE_GAPS = with_ctes(
    """
    SELECT ticker, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS n_days
    FROM (
        SELECT *, count(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS run,
            count(adj_close) OVER (PARTITION BY ticker) AS n_priced
        FROM grid LEFT JOIN priced USING (ticker, trade_date)
    )
    WHERE adj_close IS NULL AND run BETWEEN 1 AND n_priced - 1 GROUP BY ticker, run
    """,
    priced=_PRICED,
    grid=f"SELECT * FROM (SELECT DISTINCT ticker FROM priced), ({TRADING_DAYS_SQL})",
)

MONTH_END_ASOF_PRICES = with_ctes(
    """
    SELECT g.ticker, g.trade_date, p.trade_date AS price_date, adj_close, (g.trade_date - p.trade_date)::INT AS age_days
    FROM grid g ASOF JOIN priced p ON g.ticker = p.ticker AND g.trade_date >= p.trade_date
    """,
    priced=_PRICED,
    grid=f"SELECT * FROM (SELECT DISTINCT ticker FROM priced), ({MONTH_ENDS_SQL})",
)
