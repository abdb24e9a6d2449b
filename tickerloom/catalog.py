"""Specs for the tables that jobs write to a database directory and that other jobs read or update."""

from collections.abc import Iterable
from dataclasses import replace

from tickerloom import schemas
from tickerloom.schemas import (
    LINE_SCHEMA,
    LINE_KEY_SCHEMA,
    LISTING_SCHEMA,
    LISTING_KEY_SCHEMA,
    PANEL_KEY_SCHEMA,
    QUOTE_SCHEMA,
    QUOTE_KEY_SCHEMA,
    REASON_SCHEMA,
    Schema,
    build_uniform_schema,
)
from tickerloom.sources.tables import TableSpec

_EXCHANGE = {"stock_mkt_name": "string"}
_ENRICHED_QUOTE = (
    QUOTE_KEY_SCHEMA
    | {"company_name": "string", "mkt_cap_usd": "double"}
    | schemas.ADJUSTED_OHLCV_SCHEMA
)

_SYMBOL_BUCKETS = 16
_FILES_PER_PARTITION = 1_000


def _month_partitioned_spec(
    name: str, schema: Schema, key: Iterable[str] = (), day: str = "trade_date"
) -> TableSpec:
    """Build a spec for daily data, partitioned by month so a batch reads only the affected months."""
    return TableSpec(
        name, schema, tuple(key), f"100 * year({day}) + month({day})", is_clustered=True
    )


def _symbol_partitioned_spec(
    name: str, schema: Schema, key: Iterable[str]
) -> TableSpec:
    """Build a spec hash-partitioned for per-batch symbol lookups, for tables with few rows per symbol and month."""
    key = tuple(key)
    return TableSpec(
        name,
        schema,
        key,
        f"pmod(xxhash64({key[0]}), {_SYMBOL_BUCKETS})",
        is_clustered=True,
    )


def _file_partitioned_spec(name: str, schema: Schema) -> TableSpec:
    return TableSpec(name, schema, partition=f"file_id div {_FILES_PER_PARTITION}")


EXCHANGES = TableSpec("stock_mkt", _EXCHANGE, key=tuple(_EXCHANGE))
COMPANY_LIST = TableSpec("company_list", LISTING_SCHEMA, key=tuple(LISTING_KEY_SCHEMA))
COMPANY_VIEW = "v_company_list"
COMPANY_QUARANTINE = TableSpec(
    "company_list_quarantine", {"staging_id": "bigint"} | LISTING_SCHEMA | REASON_SCHEMA
)
RELOAD_QUARANTINE = TableSpec(
    "company_reload_quarantine", LINE_KEY_SCHEMA | LISTING_SCHEMA | REASON_SCHEMA
)
RELOADED_EXCHANGES = TableSpec("reloaded_exchanges", _EXCHANGE)

# `quote_id` is null for bars merged from a quote file.
QUOTES = TableSpec(
    "eod_quotes",
    QUOTE_SCHEMA | {"quote_id": "bigint"},
    tuple(QUOTE_KEY_SCHEMA),
    partition="year(trade_date)",
)
QUOTE_QUARANTINE = TableSpec("eod_quotes_quarantine", QUOTES.schema | REASON_SCHEMA)
NULL_SECTOR_QUOTES = TableSpec(
    "eod_quotes_nasdaq_null_sector", _ENRICHED_QUOTE, key=tuple(QUOTE_KEY_SCHEMA)
)
RESTORE_POINTS = "restore_points"

IMPORTED_LISTINGS = TableSpec(
    "imported_listings", LINE_KEY_SCHEMA | _EXCHANGE | schemas.LISTING_FILE_SCHEMA
)
LISTING_LINE_QUARANTINE = TableSpec(
    "imported_listings_quarantine", LINE_SCHEMA | _EXCHANGE | REASON_SCHEMA
)
IMPORTED_QUOTES = TableSpec("imported_quotes", LINE_KEY_SCHEMA | QUOTE_SCHEMA)
QUOTE_LINE_QUARANTINE = TableSpec(
    "imported_quotes_quarantine",
    LINE_SCHEMA | REASON_SCHEMA,
    key=tuple(LINE_KEY_SCHEMA),
)
IMPORTED_PRICES = TableSpec("imported_prices", LINE_KEY_SCHEMA | schemas.PRICE_SCHEMA)
PRICE_LINE_QUARANTINE = TableSpec(
    "imported_prices_quarantine", LINE_SCHEMA | REASON_SCHEMA
)

MONTHLY_RETURNS = TableSpec(
    "monthly_returns",
    schemas.RETURN_SCHEMA,
    key=tuple(PANEL_KEY_SCHEMA),
    is_clustered=True,
)
PANEL_PRICES = _month_partitioned_spec("panel_prices", schemas.PRICE_SCHEMA)
PANEL_PRICE_CELLS = _symbol_partitioned_spec(
    "panel_price_cells",
    {
        "symbol": "string",
        "period": "int",
        **build_uniform_schema("bigint", "n_rows", "n_priced"),
        "total": "double",
    },
    key=("symbol", "period"),
)
TICKER_SKETCHES = TableSpec(
    "monthly_ticker_sketches",
    {"month_start": "date", "n_rows": "bigint", "tickers": "binary"},
)

# Tables maintained by streaming jobs. Each has a distinct name because tables do not support concurrent writers.
LIVE_IMPORTED_QUOTES = _file_partitioned_spec(
    "live_imported_quotes", IMPORTED_QUOTES.schema
)
LIVE_LINE_QUARANTINE = _file_partitioned_spec(
    "live_imported_quotes_quarantine", QUOTE_LINE_QUARANTINE.schema
)
LIVE_FILE_LEDGER = TableSpec(
    "live_file_ledger",
    build_uniform_schema(
        "bigint", "file_id", "n_lines", "n_skipped", "n_accepted", "n_quarantined"
    )
    | build_uniform_schema("date", "first_date", "last_date"),
    key=("file_id",),
)
LIVE_BOARD = TableSpec(
    "live_quote_board",
    {
        "ticker": "string",
        **build_uniform_schema("date", "first_date", "last_date"),
        "quote_id": "bigint",
        "adj_close": "float",
    },
    key=("ticker",),
)
LIVE_NULL_SECTOR_QUOTES = _month_partitioned_spec(
    "live_null_sector_quotes",
    _ENRICHED_QUOTE | schemas.ARRIVAL_ORDER_SCHEMA,
    QUOTE_KEY_SCHEMA,
)
LIVE_CLOSES = _month_partitioned_spec(
    "live_closes",
    QUOTE_KEY_SCHEMA | {"adj_close": "float"} | schemas.ARRIVAL_ORDER_SCHEMA,
    QUOTE_KEY_SCHEMA,
)
LIVE_MONTH_EDGES = _symbol_partitioned_spec(
    "live_month_edges",
    {
        "ticker": "string",
        "month": "date",
        **build_uniform_schema(
            "struct<trade_date:date,adj_close:float>", "opening", "closing"
        ),
    },
    key=("ticker", "month"),
)
LIVE_ALERTS = _symbol_partitioned_spec(
    "live_alerts",
    QUOTE_KEY_SCHEMA | {"previous_date": "date", "ret": "double"},
    QUOTE_KEY_SCHEMA,
)
LIVE_DELIVERIES = _month_partitioned_spec(
    "live_deliveries",
    {
        "received_date": "date",
        "quote_id": "bigint",
        "delay": "int",
        "is_unpriced": "boolean",
    },
    day="received_date",
)
LIVE_ARRIVALS = TableSpec(
    "live_arrivals",
    {
        "received_date": "date",
        **build_uniform_schema("bigint", "n_deliveries", "n_resent", "n_late"),
        "max_delay_days": "int",
        "n_unpriced": "bigint",
    },
    key=("received_date",),
)
LIVE_PRICES = replace(PANEL_PRICES, name="live_prices")
LIVE_PRICE_CELLS = replace(PANEL_PRICE_CELLS, name="live_price_cells")
LIVE_MONTHLY_RETURNS = _symbol_partitioned_spec(
    "live_monthly_returns", schemas.RETURN_SCHEMA, PANEL_KEY_SCHEMA
)
