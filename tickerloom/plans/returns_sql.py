"""DuckDB SQL queries that reproduce the output of the return panel jobs."""

from tickerloom.plans import market_sql
from tickerloom.plans.database_sql import MERGED_QUOTES
from tickerloom.plans.market_sql import (
    DAILY_PRICES_SQL,
    MONTH_END_PRICES_SQL,
    MONTH_ENDS_SQL,
    RETURN_PANEL_SQL,
    SCREENED_PANEL_SQL,
    with_ctes,
)

MONTHLY_RETURNS = RETURN_PANEL_SQL

DAILY_RETURNS = market_sql.build_returns_sql(
    market_sql.build_aligned_prices_sql(market_sql.TRADING_DAYS_SQL, 3)
)

DAILY_PRICE_PANEL = DAILY_PRICES_SQL

MONTH_END_PRICE_PANEL = MONTH_END_PRICES_SQL

LOADED_QUOTE_RETURNS = with_ctes(
    f"""
    SELECT symbol, trade_date, price, ret
    FROM aligned JOIN ({market_sql.build_returns_sql("FROM aligned")}) USING (symbol, trade_date)
    """,
    merged=MERGED_QUOTES,
    aligned=with_ctes(MONTH_END_PRICES_SQL, eod_quotes="SELECT * FROM merged"),
)

MONTHLY_RETURNS_REFRESH = with_ctes(
    """
    SELECT symbol, trade_date, if(o.symbol IS NULL, 'inserted', 'updated') AS outcome,
        o.ret AS old_ret, n.ret AS new_ret
    FROM refreshed n LEFT JOIN earlier o USING (symbol, trade_date)
    WHERE o.symbol IS NULL OR (o.ret IS NULL) <> (n.ret IS NULL) OR abs(o.ret - n.ret) > 1e-12
    """,
    early_quotes="SELECT * FROM eod_quotes WHERE received_at < TIMESTAMP '2017-12-01'",
    earlier=with_ctes(RETURN_PANEL_SQL, eod_quotes="SELECT * FROM early_quotes"),
    refreshed=RETURN_PANEL_SQL,
)

_NUMBERED_PANEL = f"""
SELECT symbol, trade_date, dense_rank() OVER (ORDER BY symbol) AS nth_symbol,
    dense_rank() OVER (ORDER BY trade_date) AS nth_date, ret
FROM ({RETURN_PANEL_SQL})
"""

MONTHLY_RETURNS_EXPORT = f"""
SELECT symbol, trade_date, nth_date + 1 AS line_no, nth_symbol + 1 AS column_no, ret FROM ({_NUMBERED_PANEL})
"""

RETURN_PANEL_CORNER = f"""
SELECT symbol, trade_date, nth_symbol::INT AS series_no, nth_date::INT AS period_no, ret
FROM ({_NUMBERED_PANEL}) WHERE nth_symbol <= 4 AND nth_date <= 10
"""

BENCHMARK_SERIES_LOOKUP = f"""
SELECT *, symbol = 'SP500TR' AS is_exact FROM ({market_sql.SOURCE_PRICES_SQL}) WHERE starts_with(symbol, 'SP500TR')
"""

COMPLETENESS_SCREEN = f"""
SELECT symbol, n_rows, n_month_end_rows, n_rows / p AS row_ratio, n_month_end_rows / p AS calendar_ratio,
    (row_ratio >= 0.99) IS TRUE AS passes_rows, (calendar_ratio >= 0.99) IS TRUE AS passes_calendar
FROM (
    SELECT symbol, sum(n_rows)::BIGINT AS n_rows,
        sum(if(trade_date IN ({MONTH_ENDS_SQL}), n_rows, 0))::BIGINT AS n_month_end_rows
    FROM ({DAILY_PRICES_SQL}) GROUP BY symbol
), (SELECT CASE WHEN count(*) > 1 THEN count(*) - 1 END AS p FROM ({MONTH_ENDS_SQL}))
"""

EXTREME_RETURN_SCREEN = f"""
SELECT symbol, max(ret) AS max_ret, (max(ret) > 1) IS NOT TRUE AS kept FROM ({RETURN_PANEL_SQL}) GROUP BY ALL
"""

_STAGES = {
    "daily": ("daily", "price"),
    "complete": ("daily SEMI JOIN panel USING (symbol)", "price"),
    "aligned": ("filled", "CASE WHEN origin = 'observed' THEN price END"),
    "filled": ("filled", "price"),
    "returns": ("panel", "ret"),
    "screened": ("screened", "ret"),
}

PANEL_SHAPE_BY_STAGE = with_ctes(
    "UNION ALL".join(f"""
        SELECT '{stage}' AS stage, count(DISTINCT symbol) AS n_symbols, count(DISTINCT trade_date) AS n_dates,
            count(*) AS n_cells, count(*) - count({value_expr}) AS n_missing
        FROM {relation}
        """ for stage, (relation, value_expr) in _STAGES.items()),
    daily=DAILY_PRICES_SQL,
    filled=MONTH_END_PRICES_SQL,
    panel=RETURN_PANEL_SQL,
    screened=SCREENED_PANEL_SQL,
)
