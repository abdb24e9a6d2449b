"""DuckDB queries for the base datasets shared by most jobs, written for clarity rather than speed."""

from tickerloom.schemas import QUOTE_NUMERIC_SCHEMA


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap `query` in a self-contained statement that defines each of `ctes` as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})"


CLEANED_LISTINGS = """
SELECT staging_id, nullif(symbol, 'n/a') AS symbol, trim(stock_mkt_name, ' ') AS stock_mkt_name,
    trim(nullif(company_name, 'n/a'), ' ') AS company_name, trim(nullif(market_cap, 'n/a'), ' ') AS market_cap,
    trim(nullif(sector, 'n/a'), ' ') AS sector, trim(nullif(industry, 'n/a'), ' ') AS industry
FROM company_staging
"""

EXCHANGES = "SELECT DISTINCT trim(stock_mkt_name, ' ') AS stock_mkt_name FROM stock_mkt"

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

COMPANIES_SQL = f"""
WITH kept AS (
    SELECT *, market_cap[2:-2] AS amount FROM ({CLEANED_LISTINGS})
    WHERE length(symbol) <= 16 AND length(stock_mkt_name) <= 16 AND stock_mkt_name IN ({EXCHANGES})
        AND greatest(0, length(company_name), length(market_cap), length(sector), length(industry)) <= 100
    QUALIFY staging_id = max(staging_id) OVER (PARTITION BY symbol, stock_mkt_name)
), valued AS (
    SELECT *, CASE WHEN regexp_full_match(amount, {DECIMAL_PATTERN}) THEN try_cast(amount AS DOUBLE) END
        * CASE market_cap[-1] WHEN 'B' THEN 1e9 WHEN 'M' THEN 1e6 END AS dollars
    FROM kept
)
SELECT symbol, stock_mkt_name, company_name, market_cap AS market_cap_text, sector, industry,
    CASE WHEN isfinite(dollars) THEN dollars END AS mkt_cap_usd
FROM valued
"""

LATEST_QUOTES_SQL = f"""
SELECT ticker, trade_date,
    {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in QUOTE_NUMERIC_SCHEMA)}, quote_id
FROM eod_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, quote_id DESC) = 1
"""

QUOTES_SQL = f"SELECT * FROM ({LATEST_QUOTES_SQL}) WHERE length(ticker) <= 16"

MONTH_ENDS_SQL = "SELECT trade_date FROM custom_calendar WHERE trading = 1 AND eom = 1"

TRADING_DAYS_SQL = "SELECT trade_date FROM custom_calendar WHERE trading = 1"

SOURCE_PRICES_SQL = """
SELECT DISTINCT symbol, trade_date, CASE WHEN isfinite(adj_close) THEN adj_close::DOUBLE END AS adj_close
FROM (SELECT symbol, trade_date, adj_close FROM eod_indices
    UNION ALL SELECT ticker, trade_date, adj_close FROM eod_quotes)
WHERE trade_date BETWEEN DATE '2011-12-30' AND DATE '2017-12-31'
"""

DAILY_PRICES_SQL = f"""
SELECT symbol, trade_date, count(*) AS n_rows,
    CASE WHEN bool_and(adj_close IS NOT NULL) THEN avg(adj_close) END AS price
FROM (({SOURCE_PRICES_SQL}) UNION ALL SELECT 'SP500TR', DATE '2011-12-30', 2158.94::DOUBLE)
GROUP BY ALL
"""


def build_aligned_prices_sql(periods_sql: str, max_gap: int) -> str:
    """Build a query that aligns sufficiently complete symbols to the `periods_sql` dates and forward-fills short gaps."""
    query = f"""
    WITH grid AS (
        SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i
        FROM periods, (SELECT symbol FROM cells GROUP BY symbol
            HAVING sum(n_rows) / (SELECT nullif(greatest(count(*) - 1, 0), 0) FROM periods) >= 0.99)
    ), runs AS (
        SELECT symbol, trade_date, price AS seen, count(price) OVER (PARTITION BY symbol ORDER BY i) AS run
        FROM grid LEFT JOIN cells USING (symbol, trade_date)
    ), measured AS (
        SELECT *, CASE WHEN seen IS NULL THEN count(*) OVER w - count(seen) OVER w ELSE 0 END AS gap_length,
            max(seen) OVER w AS run_price, min(trade_date) OVER w AS run_date
        FROM runs WINDOW w AS (PARTITION BY symbol, run)
    ), judged AS (
        SELECT *, CASE WHEN seen IS NOT NULL THEN 'observed'
            WHEN run > 0 AND gap_length <= {max_gap} THEN 'filled' ELSE 'missing' END AS origin
        FROM measured
    )
    SELECT symbol, trade_date, CASE WHEN origin <> 'missing' THEN run_price END AS price, origin,
        CASE WHEN origin <> 'missing' THEN run_date END AS price_date, gap_length
    FROM judged
    """
    return with_ctes(query, cells=DAILY_PRICES_SQL, periods=periods_sql)


def build_returns_sql(aligned_prices_sql: str) -> str:
    """Build a query that computes simple returns from aligned prices, excluding each symbol's first date."""
    return f"""
    SELECT symbol, trade_date, price / nullif(lag(price) OVER w, 0) - 1 AS ret
    FROM ({aligned_prices_sql}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY row_number() OVER w > 1
    """


MONTH_END_PRICES_SQL = build_aligned_prices_sql(MONTH_ENDS_SQL, 5)

RETURN_PANEL_SQL = build_returns_sql(MONTH_END_PRICES_SQL)

SCREENED_PANEL_SQL = f"SELECT * FROM ({RETURN_PANEL_SQL}) QUALIFY count(*) FILTER (ret > 1) OVER (PARTITION BY symbol) = 0"

COMPLETE_PANEL_SQL = f"""
SELECT * FROM ({RETURN_PANEL_SQL}) WINDOW w AS (PARTITION BY symbol)
QUALIFY count(ret) OVER w = count(*) OVER w AND min(ret) OVER w < max(ret) OVER w
"""

BENCHMARKED_PANEL_SQL = f"""
SELECT *, max(ret) FILTER (symbol = 'SP500TR') OVER (PARTITION BY trade_date) AS benchmark_ret FROM ({RETURN_PANEL_SQL})
"""
