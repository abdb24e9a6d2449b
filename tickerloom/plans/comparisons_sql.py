"""DuckDB reference queries for the symbol comparison reports."""

from tickerloom.plans.companies_sql import LEAST_REACHABLE
from tickerloom.plans.market_sql import (
    COMPANIES_SQL,
    COMPLETE_PANEL_SQL,
    RETURN_PANEL_SQL,
    SCREENED_PANEL_SQL,
    with_ctes,
)
from tickerloom.plans.performance_sql import (
    ANNUALIZED_RETURNS,
    NUMBERED_MONTHS,
    build_annualized_return_sql,
    build_slope_sql,
)

SECTOR_RETURNS = f"""
SELECT stock_mkt_name, sector, trade_date, count(*) AS n_symbols, avg(ret) AS equal_weighted_ret,
    sum(ret * mkt_cap_usd) FILTER (mkt_cap_usd > 0) / sum(mkt_cap_usd) FILTER (mkt_cap_usd > 0) AS cap_weighted_ret
FROM ({COMPANIES_SQL}) JOIN ({SCREENED_PANEL_SQL}) USING (symbol) WHERE ret IS NOT NULL GROUP BY ALL
"""

SECTOR_LEADERS = f"""
SELECT sector, row_number() OVER (PARTITION BY sector ORDER BY round(annualized_sharpe, 9) DESC, symbol)::INT AS place,
    symbol, annualized_sharpe, annualized_return
FROM (SELECT DISTINCT sector, symbol FROM ({COMPANIES_SQL})) JOIN ({ANNUALIZED_RETURNS}) USING (symbol)
WHERE sector IS NOT NULL AND annualized_sharpe IS NOT NULL AND symbol IN (SELECT symbol FROM ({SCREENED_PANEL_SQL}))
QUALIFY place <= 10
"""

MOMENTUM_DECILES = with_ctes(
    """
    SELECT trade_date, (10 * (k - 1) // n + 1)::INT AS decile, count(*) AS n_symbols, avg(past) AS mean_past_return,
        avg(ret) AS mean_ret
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY round(past, 9), symbol) AS k,
            count(*) OVER (PARTITION BY trade_date) AS n
        FROM entrants
    ) GROUP BY ALL
    """,
    months=NUMBERED_MONTHS,
    entrants="""
    SELECT t.symbol, t.trade_date, t.ret, product(1 + m.ret) - 1 AS past
    FROM months t JOIN months m ON m.symbol = t.symbol AND m.i BETWEEN t.i - 12 AND t.i - 1
    WHERE t.ret IS NOT NULL GROUP BY ALL HAVING count(m.ret) = 12
    """,
)

_INDUSTRY_CORRELATIONS = with_ctes(
    """
    SELECT a, b, corr(x.ret, y.ret) AS correlation
    FROM (SELECT DISTINCT p.symbol AS a, q.symbol AS b FROM companies p JOIN companies q USING (industry))
    JOIN panel x ON x.symbol = a JOIN panel y ON y.symbol = b AND y.trade_date = x.trade_date GROUP BY ALL
    """,
    companies=COMPANIES_SQL,
    panel=COMPLETE_PANEL_SQL,
)

INDUSTRY_PEERS = f"""
SELECT a AS symbol, row_number() OVER (PARTITION BY a ORDER BY round(correlation, 9) DESC, b)::INT AS place,
    b AS peer_symbol, correlation
FROM ({_INDUSTRY_CORRELATIONS}) WHERE a <> b QUALIFY place <= 5
"""

COMOVEMENT_GROUPS = with_ctes(
    "SELECT symbol, root AS group_symbol, count(*) OVER (PARTITION BY root) AS group_size FROM roots",
    links=f"SELECT a, b FROM ({_INDUSTRY_CORRELATIONS}) WHERE correlation >= 0.9",
    roots=LEAST_REACHABLE,
)

WATCHLIST_REPORT = with_ctes(
    f"""
    SELECT watchlist_id, symbol, benchmark_symbol, outcome, count(a) AS n, product(1 + a) - 1 AS cumulative_return,
        {build_annualized_return_sql("a")} AS annualized_return, {build_annualized_return_sql("b")} AS benchmark_annualized_return,
        sqrt(12) * stddev_samp(a) AS annualized_stdev, avg(a) - {build_slope_sql()} * avg(b) AS alpha, {build_slope_sql()} AS beta
    FROM choices LEFT JOIN shared USING (symbol, benchmark_symbol)
    GROUP BY watchlist_id, symbol, benchmark_symbol, outcome
    """,
    panel=RETURN_PANEL_SQL,
    choices="""
    SELECT DISTINCT *, CASE WHEN symbol NOT IN (SELECT symbol FROM panel) THEN 'no_asset'
        WHEN benchmark_symbol NOT IN (SELECT symbol FROM panel) THEN 'no_benchmark' ELSE 'ok' END AS outcome
    FROM watchlists WHERE symbol IS NOT NULL AND benchmark_symbol IS NOT NULL
    """,
    shared="""
    SELECT x.symbol, benchmark_symbol, x.ret AS a, y.ret AS b
    FROM (SELECT DISTINCT symbol, benchmark_symbol FROM choices) JOIN panel x USING (symbol)
    JOIN panel y ON y.symbol = benchmark_symbol AND y.trade_date = x.trade_date WHERE a + b IS NOT NULL
    """,
)

_HOLDINGS = f"SELECT * FROM (SELECT DISTINCT watchlist_id, symbol FROM watchlists) JOIN ({RETURN_PANEL_SQL}) USING (symbol)"

WATCHLIST_PORTFOLIO_RETURNS = f"""
SELECT *, product(1 + ret) OVER (PARTITION BY watchlist_id ORDER BY trade_date) - 1 AS cumulative_return
FROM (
    SELECT watchlist_id, trade_date, count(ret) AS n_members, avg(ret) AS ret
    FROM ({_HOLDINGS}) GROUP BY ALL HAVING n_members > 0
)
"""

WATCHLIST_CORRELATIONS = with_ctes(
    """
    SELECT x.watchlist_id, x.symbol AS symbol_a, y.symbol AS symbol_b, count(x.ret + y.ret) AS n,
        covar_samp(x.ret, y.ret) AS covariance,
        CASE WHEN regr_sxx(x.ret, y.ret) > 0 AND regr_syy(x.ret, y.ret) > 0 THEN corr(x.ret, y.ret) END AS correlation
    FROM holdings x JOIN holdings y USING (watchlist_id, trade_date) WHERE x.symbol < y.symbol GROUP BY ALL
    """,
    holdings=_HOLDINGS,
)

WATCHLIST_CHARTS = with_ctes(
    """
    SELECT watchlist_id, symbol, benchmark_symbol, trade_date,
        own - 1 AS cumulative_return, other - 1 AS benchmark_cumulative_return,
        own / max(greatest(own, 1)) OVER w - 1 AS drawdown,
        other / max(greatest(other, 1)) OVER w - 1 AS benchmark_drawdown
    FROM wealth WINDOW w AS (PARTITION BY watchlist_id, symbol, benchmark_symbol ORDER BY trade_date)
    """,
    panel=f"SELECT * FROM ({RETURN_PANEL_SQL}) WHERE ret IS NOT NULL",
    wealth="""
    SELECT c.*, a.trade_date, product(1 + a.ret) OVER w AS own, product(1 + b.ret) OVER w AS other
    FROM (SELECT DISTINCT watchlist_id, symbol, benchmark_symbol FROM watchlists) c
        JOIN panel a ON a.symbol = c.symbol
        JOIN panel b ON b.symbol = c.benchmark_symbol AND b.trade_date = a.trade_date
    WINDOW w AS (PARTITION BY c.watchlist_id, c.symbol, c.benchmark_symbol ORDER BY a.trade_date)
    """,
)
