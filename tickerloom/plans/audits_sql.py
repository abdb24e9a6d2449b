"""DuckDB reference queries for the audit jobs."""

from tickerloom.plans.imports_sql import PRICE_EXPORT_IMPORT
from tickerloom.plans.market_sql import (
    CLEANED_LISTINGS,
    COMPANIES_SQL,
    EXCHANGES,
    QUOTES_SQL,
    with_ctes,
)
from tickerloom.schemas import QUOTE_NUMERIC_SCHEMA

PRIMARY_KEY_AUDIT = """
SELECT *, count(*) AS n_rows, if(key_1 IS NULL OR key_2 IS NULL, 'null_key', 'repeated_key') AS problem
FROM (
    SELECT 'eod_quotes' AS table_name, ticker AS key_1, trade_date::VARCHAR AS key_2 FROM eod_quotes
    UNION ALL SELECT 'eod_indices', symbol, trade_date::VARCHAR FROM eod_indices
    UNION ALL SELECT 'company_staging', symbol, stock_mkt_name FROM company_staging
)
GROUP BY table_name, key_1, key_2 HAVING n_rows > 1 OR problem = 'null_key'
"""

COLUMN_RULE_AUDIT = f"""
SELECT 'company_staging' AS table_name, staging_id AS row_id, column_name,
    if(cell IS NULL, 'null', 'too_long') AS problem, length(cell) AS n_chars
FROM ({CLEANED_LISTINGS}) UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (symbol, stock_mkt_name, company_name, market_cap, sector, industry))
WHERE if(column_name IN ('symbol', 'stock_mkt_name'), cell IS NULL OR length(cell) > 16, length(cell) > 100)
UNION SELECT 'eod_quotes', quote_id, 'ticker', 'too_long', length(ticker) FROM eod_quotes WHERE length(ticker) > 16
"""

FOREIGN_KEY_AUDIT = f"""
SELECT 'company_staging' AS child_table, stock_mkt_name AS missing_key, count(*) AS n_rows
FROM ({CLEANED_LISTINGS}) ANTI JOIN ({EXCHANGES}) USING (stock_mkt_name) WHERE stock_mkt_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'eod_quotes', ticker, count(*) FROM eod_quotes ANTI JOIN company_staging ON ticker = symbol GROUP BY ALL
"""

TICKER_RECONCILIATION = with_ctes(
    """
    SELECT *, CASE WHEN on_nasdaq > is_quoted THEN 'nasdaq_without_quotes'
        WHEN is_quoted > on_nasdaq THEN 'quoted_not_on_nasdaq' END AS finding
    FROM (
        SELECT ticker, ticker IN (SELECT symbol FROM companies) AS is_listed,
            ticker IN (SELECT symbol FROM companies WHERE stock_mkt_name = 'NASDAQ') AS on_nasdaq,
            ticker IN (SELECT ticker FROM quotes) AS is_quoted
        FROM (SELECT ticker FROM quotes UNION SELECT symbol FROM companies)
    )
    """,
    companies=COMPANIES_SQL,
    quotes=QUOTES_SQL,
)

UNMATCHED_SYMBOLS_NULL_AWARE = f"""
SELECT * FROM (
    SELECT stock_mkt_name, ticker,
        ticker NOT IN (SELECT symbol FROM ({CLEANED_LISTINGS}) l WHERE l.stock_mkt_name = e.stock_mkt_name) AS is_absent
    FROM ({EXCHANGES}) e, (SELECT ticker FROM eod_quotes GROUP BY ticker)
) WHERE is_absent IS NOT FALSE
"""

QUOTE_COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing,
        count(DISTINCT v) + (count(*) > count(v))::INT AS n_distinct, min(v) AS minimum, max(v) AS maximum
    FROM (SELECT CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS v FROM eod_quotes)
    """ for name in QUOTE_NUMERIC_SCHEMA)

QUOTE_VALUE_AUDIT = with_ctes(
    """
    SELECT ticker, trade_date, 'missing_close' AS problem FROM quotes WHERE adj_close IS NULL
    UNION ALL SELECT ticker, trade_date, 'not_positive' FROM quotes
    WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR adj_close <= 0
    UNION ALL SELECT ticker, trade_date, 'outside_range' FROM quotes
    WHERE high_price < low_price OR open_price > high_price OR open_price < low_price
        OR close_price > high_price OR close_price < low_price
    UNION ALL SELECT ticker, trade_date, 'negative_volume' FROM quotes WHERE volume < 0 OR adj_volume < 0
    UNION ALL SELECT ticker, trade_date, 'closed_day' FROM quotes JOIN custom_calendar USING (trade_date)
    WHERE trading = 0
    """,
    quotes=QUOTES_SQL,
)

ADJUSTMENT_AUDIT = with_ctes(
    """
    SELECT q.ticker, q.trade_date, p.trade_date AS previous_date,
        (q.close_price::DOUBLE + coalesce(q.ex_dividend, 0)::DOUBLE) * coalesce(q.split_ratio, 1)::DOUBLE
            / p.close_price::DOUBLE AS traded_growth,
        q.adj_close::DOUBLE / p.adj_close::DOUBLE AS adjusted_growth
    FROM quotes q ASOF JOIN quotes p ON q.ticker = p.ticker AND q.trade_date > p.trade_date
    WHERE CASE WHEN q.close_price > 0 AND q.adj_close > 0 AND p.close_price > 0 AND p.adj_close > 0
        THEN abs(traded_growth / adjusted_growth - 1) > 0.001 END
    """,
    quotes=QUOTES_SQL,
)

QUOTE_RESTATEMENTS = """
WITH bars AS (
    SELECT ticker, trade_date, list(received_at::DATE ORDER BY received_at) AS days,
        list(CASE WHEN isfinite(adj_close) THEN adj_close END ORDER BY received_at, quote_id) AS prices,
        count(DISTINCT [CASE WHEN isfinite(adj_close) THEN adj_close END]) AS n_prices
    FROM eod_quotes GROUP BY ALL
)
SELECT ticker, trade_date, prices[1] AS first_adj_close, prices[i] AS revised_adj_close, prices[-1] AS adj_close,
    n_prices, prices[i]::DOUBLE / nullif(prices[1]::DOUBLE, 0) - 1 AS revision,
    (days[i] - days[1])::INT AS days_to_revise
FROM (SELECT *, list_position([price IS DISTINCT FROM prices[1] FOR price IN prices], true) AS i FROM bars) WHERE i > 0
"""

EXPORT_RECONCILIATION = with_ctes(
    """
    SELECT symbol, trade_date,
        CASE WHEN t.symbol IS NULL THEN 'only_export' WHEN e.symbol IS NULL THEN 'only_table'
            WHEN (export_price IS NULL) <> (table_price IS NULL) THEN 'null_mismatch'
            WHEN abs(export_price - table_price) > 0.0001 * abs(table_price) THEN 'price_differs' END AS finding,
        export_price, table_price
    FROM exported e FULL JOIN tabled t USING (symbol, trade_date) WHERE finding IS NOT NULL
    """,
    exported=f"""
    SELECT symbol, trade_date,
        CASE WHEN bool_and(adj_close IS NOT NULL) THEN avg(DISTINCT adj_close) END AS export_price
    FROM ({PRICE_EXPORT_IMPORT}) GROUP BY ALL
    """,
    tabled=f"""
    SELECT symbol, trade_date, adj_close::DOUBLE AS table_price
    FROM ({QUOTES_SQL}) JOIN (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM exported GROUP BY ALL)
        ON ticker = symbol AND trade_date BETWEEN lo AND hi
    """,
)
