"""DuckDB reference queries for the database jobs."""

from tickerloom.plans.imports_sql import LISTING_CSV_IMPORT, QUOTE_CSV_IMPORT
from tickerloom.plans.market_sql import COMPANIES_SQL, EXCHANGES, QUOTES_SQL, with_ctes
from tickerloom.schemas import QUOTE_SCHEMA

COMPANY_LIST_LOAD = COMPANIES_SQL

QUOTE_TABLE_LOAD = QUOTES_SQL

NULL_SECTOR_DELIVERIES = f"""
SELECT ticker, trade_date, company_name, mkt_cap_usd, COLUMNS('^adj_'), quote_id
FROM ({QUOTES_SQL}) JOIN (SELECT * FROM ({COMPANIES_SQL}) WHERE stock_mkt_name = 'NASDAQ' AND sector IS NULL) ON ticker = symbol
"""

NULL_SECTOR_QUOTES = f"SELECT * EXCLUDE (quote_id) FROM ({NULL_SECTOR_DELIVERIES})"

MARKET_DATABASE_BUILD = f"""
SELECT 'stock_mkt' AS table_name, count(*) AS n_rows FROM ({EXCHANGES})
UNION ALL SELECT unnest(['company_list', 'v_company_list']), count(*) FROM ({COMPANIES_SQL})
UNION ALL SELECT 'eod_quotes', count(*) FROM ({QUOTES_SQL})
UNION ALL SELECT 'eod_quotes_nasdaq_null_sector', count(*) FROM ({NULL_SECTOR_QUOTES})
"""

_NEW_LISTINGS = with_ctes(
    COMPANIES_SQL,
    company_staging=f"""
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS staging_id, * FROM ({LISTING_CSV_IMPORT})
    """,
)

COMPANY_LIST_RELOAD = with_ctes(
    """
    SELECT a.*, CASE WHEN b.symbol IS NULL THEN 'added' WHEN a IS DISTINCT FROM b THEN 'changed'
        ELSE 'unchanged' END AS outcome
    FROM reloaded a LEFT JOIN stored b USING (symbol, stock_mkt_name)
    UNION ALL SELECT *, 'removed' FROM stored ANTI JOIN reloaded USING (symbol, stock_mkt_name)
    """,
    stored=COMPANIES_SQL,
    fresh=_NEW_LISTINGS,
    reloaded="SELECT * FROM fresh UNION ALL SELECT * FROM stored ANTI JOIN fresh USING (stock_mkt_name)",
)

QUOTE_UPSERT = with_ctes(
    """
    SELECT c.*, CASE WHEN s.ticker IS NULL THEN 'inserted' WHEN c IS DISTINCT FROM s THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM changes c LEFT JOIN stored s USING (ticker, trade_date)
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (ticker, trade_date)
    """,
    stored=f"SELECT {', '.join(QUOTE_SCHEMA)} FROM ({QUOTES_SQL})",
    changes=f"""
    SELECT {", ".join(QUOTE_SCHEMA)} FROM ({QUOTE_CSV_IMPORT})
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_id DESC, line_no DESC) = 1
    """,
)

RELOADED_COMPANIES = f"SELECT * EXCLUDE (outcome) FROM ({COMPANY_LIST_RELOAD}) WHERE outcome <> 'removed'"

MERGED_QUOTES = f"SELECT * EXCLUDE (outcome) FROM ({QUOTE_UPSERT})"

MARKET_DATABASE_UPDATE = with_ctes(
    """
    SELECT a.*, CASE WHEN b.ticker IS NULL THEN 'added' WHEN a IS DISTINCT FROM b THEN 'changed'
        ELSE 'unchanged' END AS outcome
    FROM updated a LEFT JOIN built b USING (ticker, trade_date)
    UNION ALL SELECT *, 'removed' FROM built ANTI JOIN updated USING (ticker, trade_date)
    """,
    built=NULL_SECTOR_QUOTES,
    updated=f"""
    SELECT ticker, trade_date, company_name, mkt_cap_usd, COLUMNS('^adj_')
    FROM ({MERGED_QUOTES}) JOIN ({RELOADED_COMPANIES}) ON ticker = symbol
    WHERE stock_mkt_name = 'NASDAQ' AND sector IS NULL
    """,
)

ADJUSTED_PRICE_REBUILD = f"""
SELECT ticker, trade_date, 1 / coalesce(product(split * growth) OVER later, 1) AS price_factor,
    coalesce(product(split) OVER later, 1) AS volume_factor,
    open_price * price_factor AS adj_open, high_price * price_factor AS adj_high, low_price * price_factor AS adj_low,
    close_price * price_factor AS adj_close, volume * volume_factor AS adj_volume
FROM (
    SELECT *, if(split_ratio > 0, split_ratio::DOUBLE, 1) AS split,
        if(close_price > 0 AND ex_dividend > 0, 1 + ex_dividend::DOUBLE / close_price::DOUBLE, 1) AS growth
    FROM ({MERGED_QUOTES})
) WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

LISTING_APPEND_BY_POSITION = """
SELECT matched_by, staging_id, symbol, stock_mkt_name, company_name, market_cap AS market_cap_text,
    if(matched_by = 'name', s.sector, s.industry) AS sector, if(matched_by = 'name', s.industry, s.sector) AS industry
FROM company_staging s, (VALUES ('position'), ('name')) modes(matched_by)
"""
