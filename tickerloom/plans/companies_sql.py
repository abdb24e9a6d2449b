"""DuckDB reference queries for the company list reports."""

from tickerloom.plans.market_sql import COMPANIES_SQL, with_ctes

COMPANY_NAME_SEARCH = with_ctes(
    """
    SELECT 'contains_tech' AS search_name, company_name FROM companies WHERE contains(company_name, 'Tech')
    UNION SELECT 'ends_inc', company_name FROM companies WHERE ends_with(company_name, 'Inc.')
    """,
    companies=COMPANIES_SQL,
)

MARKET_CAP_ROLLUP = f"""
SELECT CASE grouping(stock_mkt_name, sector, industry)
        WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' WHEN 3 THEN 'exchange' ELSE 'all' END AS grain,
    stock_mkt_name, sector, industry, count(*) AS n_listings, count(mkt_cap_usd) AS n_with_cap,
    sum(mkt_cap_usd) AS total_cap_usd, median(mkt_cap_usd) AS median_cap_usd
FROM ({COMPANIES_SQL}) GROUP BY ROLLUP (stock_mkt_name, sector, industry) HAVING count(*) > 0
"""

# Connected components: label each symbol with the smallest symbol reachable from it.
# `links` must contain self-loops and both directions of every edge.
LEAST_REACHABLE = """
WITH RECURSIVE reach(symbol, other) AS (
    SELECT a, b FROM links UNION SELECT symbol, b FROM reach JOIN links ON other = a
)
SELECT symbol, min(other) AS root FROM reach GROUP BY symbol
"""

ISSUER_GROUPS = with_ctes(
    """
    SELECT symbol, stock_mkt_name, root AS issuer_symbol, count(*) OVER (PARTITION BY root) AS n_listings,
        count(DISTINCT symbol) OVER (PARTITION BY root) AS n_symbols
    FROM companies JOIN roots USING (symbol)
    """,
    companies=COMPANIES_SQL,
    links="""
    SELECT symbol AS a, symbol AS b FROM companies
    UNION SELECT x.symbol, y.symbol FROM companies x JOIN companies y USING (company_name)
    WHERE company_name NOT IN ('', 'n/a')
    """,
    roots=LEAST_REACHABLE,
)
