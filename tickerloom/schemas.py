"""Source table schemas and the reusable column groups that make up stored table schemas.

A schema is an ordered mapping from column name to Spark SQL type, so schemas can be merged with `|`.
"""

Schema = dict[str, str]

MAX_KEY_LENGTH = 16
MAX_TEXT_LENGTH = 100


def build_uniform_schema(sql_type: str, *column_names: str) -> Schema:
    """Build a schema in which every column has the same type."""
    return dict.fromkeys(column_names, sql_type)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


QUOTE_KEY_SCHEMA: Schema = {"ticker": "string", "trade_date": "date"}
ADJUSTED_OHLCV_SCHEMA: Schema = {
    **build_uniform_schema("float", "adj_open", "adj_high", "adj_low", "adj_close"),
    "adj_volume": "double",
}
QUOTE_NUMERIC_SCHEMA: Schema = {
    **build_uniform_schema(
        "float", "open_price", "high_price", "low_price", "close_price"
    ),
    "volume": "double",
    **build_uniform_schema("float", "ex_dividend", "split_ratio"),
    **ADJUSTED_OHLCV_SCHEMA,
}
QUOTE_SCHEMA: Schema = QUOTE_KEY_SCHEMA | QUOTE_NUMERIC_SCHEMA
ARRIVAL_ORDER_SCHEMA: Schema = {"received_at": "timestamp_ntz", "quote_id": "bigint"}

LISTING_KEY_SCHEMA: Schema = build_uniform_schema("string", "symbol", "stock_mkt_name")
LISTING_DETAILS_SCHEMA: Schema = build_uniform_schema(
    "string", "company_name", "market_cap_text", "sector", "industry"
)
LISTING_SCHEMA: Schema = LISTING_KEY_SCHEMA | LISTING_DETAILS_SCHEMA
LISTING_FILE_SCHEMA: Schema = build_uniform_schema(
    "string",
    "symbol",
    "company_name",
    "last_sale",
    "market_cap",
    "ipo_year",
    "sector",
    "industry",
    "summary_quote",
)

PANEL_KEY_SCHEMA: Schema = {"symbol": "string", "trade_date": "date"}
PRICE_SCHEMA: Schema = PANEL_KEY_SCHEMA | {"adj_close": "double"}
RETURN_SCHEMA: Schema = PANEL_KEY_SCHEMA | {"ret": "double"}

LINE_KEY_SCHEMA: Schema = build_uniform_schema("bigint", "file_id", "line_no")
LINE_SCHEMA: Schema = LINE_KEY_SCHEMA | {"line_text": "string"}
FILE_METADATA_SCHEMA: Schema = {"path": "string"} | build_uniform_schema(
    "bigint", "length", "modified_millis"
)
REASON_SCHEMA: Schema = {"reason": "string"}

SOURCE_SCHEMAS: dict[str, Schema] = {
    "eod_quotes": QUOTE_SCHEMA | ARRIVAL_ORDER_SCHEMA,
    "eod_indices": PANEL_KEY_SCHEMA | {"adj_close": "float"},
    "custom_calendar": {"trade_date": "date", "trading": "int", "eom": "int"},
    "stock_mkt": {"stock_mkt_name": "string"},
    "company_staging": {"staging_id": "bigint", "stock_mkt_name": "string"}
    | LISTING_FILE_SCHEMA,
    "listing_lines": LINE_SCHEMA | {"stock_mkt_name": "string"},
    "quote_lines": LINE_SCHEMA,
    "price_export_lines": LINE_SCHEMA,
    "watchlists": {
        "watchlist_id": "bigint",
        "symbol": "string",
        "benchmark_symbol": "string",
    },
}
