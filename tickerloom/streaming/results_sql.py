"""DuckDB reference queries for the expected contents of the streaming tables after all files are processed."""

from tickerloom.plans.database_sql import NULL_SECTOR_DELIVERIES
from tickerloom.plans.imports_sql import QUOTE_CSV_IMPORT
from tickerloom.plans.market_sql import LATEST_QUOTES_SQL, RETURN_PANEL_SQL, with_ctes

STREAM_QUOTE_FILE_INGEST = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (line_no = 1 OR coalesce(line_text, '') = '') AS n_skipped,
    count(ticker) AS n_accepted, n_lines - n_skipped - n_accepted AS n_quarantined,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM quote_lines LEFT JOIN ({QUOTE_CSV_IMPORT}) USING (file_id, line_no) GROUP BY file_id
"""

STREAM_ARRIVAL_MONITOR = """
SELECT received_at::DATE AS received_date, count(DISTINCT quote_id) AS n_deliveries,
    count(*) - n_deliveries AS n_resent,
    count(DISTINCT quote_id) FILTER (received_at::DATE - trade_date > 1) AS n_late,
    max(received_at::DATE - trade_date)::INT AS max_delay_days,
    count(DISTINCT quote_id) FILTER (isfinite(adj_close) IS NOT TRUE) AS n_unpriced
FROM eod_quotes GROUP BY received_date
"""

STREAM_LATEST_QUOTES = f"""
SELECT ticker, min(trade_date) OVER (PARTITION BY ticker) AS first_date, trade_date AS last_date, quote_id, adj_close
FROM ({LATEST_QUOTES_SQL}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""

STREAM_NULL_SECTOR_QUOTES = NULL_SECTOR_DELIVERIES

STREAM_EXTREME_RETURN_ALERTS = with_ctes(
    """
    SELECT q.ticker, q.trade_date, p.trade_date AS previous_date, q.adj_close::DOUBLE / p.adj_close::DOUBLE - 1 AS ret
    FROM usable q ASOF JOIN usable p ON q.ticker = p.ticker AND q.trade_date > p.trade_date WHERE ret > 1
    """,
    usable=f"SELECT * FROM ({LATEST_QUOTES_SQL}) WHERE adj_close > 0",
)

STREAM_MONTHLY_RETURNS = RETURN_PANEL_SQL
