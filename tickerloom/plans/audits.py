"""Data quality jobs that find key violations, invalid values and mismatches between sources."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import (
    csv_import,
    integrity,
    listings,
    quote_checks,
    quotes,
    reconciliation,
)
from tickerloom.operators.stacking import union_with_label
from tickerloom.plans.market import Market
from tickerloom.schemas import (
    LISTING_KEY_SCHEMA,
    PANEL_KEY_SCHEMA,
    QUOTE_KEY_SCHEMA,
    QUOTE_NUMERIC_SCHEMA,
)
from tickerloom.workspace import checkpoint

_SOURCE_KEYS = {
    "eod_quotes": QUOTE_KEY_SCHEMA,
    "eod_indices": PANEL_KEY_SCHEMA,
    "company_staging": LISTING_KEY_SCHEMA,
}


def primary_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate keys that would violate a primary key on the raw quotes, indices or listings."""
    market = Market(spark, source)
    findings = {
        table: integrity.find_key_violations(
            market.raw(table), [first_key, second_key]
        ).selectExpr(
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "n_rows",
            "problem",
        )
        for table, (first_key, second_key) in _SOURCE_KEYS.items()
    }
    return union_with_label(findings, "table_name")


def column_rule_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find values in the cleaned listings and the quotes that violate a length or not-null constraint."""
    market = Market(spark, source)
    cleaned = listings.clean_listings(market.raw("company_staging"))
    findings = {
        "company_staging": integrity.find_rule_violations(
            cleaned, "staging_id", listings.STAGING_RULES
        ),
        "eod_quotes": integrity.find_rule_violations(
            market.raw("eod_quotes"), "quote_id", [quotes.TICKER_RULE]
        ),
    }
    return union_with_label(findings, "table_name")


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find orphan records: listings whose exchange is unknown, and quotes whose ticker has no listing."""
    market = Market(spark, source)
    staged = market.raw("company_staging")
    exchanges = listings.clean_exchange_names(market.raw("stock_mkt"))
    findings = {
        "company_staging": integrity.find_orphan_keys(
            listings.clean_listings(staged),
            "stock_mkt_name",
            exchanges,
            "stock_mkt_name",
        ),
        "eod_quotes": integrity.find_orphan_keys(
            market.raw("eod_quotes"), "ticker", staged, "symbol"
        ),
    }
    return union_with_label(findings, "child_table")


def ticker_reconciliation(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """List all known tickers, flagging NASDAQ companies without quotes and quoted tickers not on NASDAQ."""
    market = Market(spark, source, database)
    return reconciliation.ticker_universe(market.companies(), market.quote_keys())


def unmatched_symbols_null_aware(spark: SparkSession, source: str) -> DataFrame:
    """Find the quoted tickers that each exchange does not list; `is_absent` is null if the exchange has a null symbol."""
    market = Market(spark, source)
    staged = market.raw("company_staging")
    exchanges = market.raw("stock_mkt")
    return reconciliation.find_unlisted_tickers(
        staged, exchanges, market.raw("eod_quotes")
    )


def quote_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each numeric column of the raw quotes: missing values, distinct values and range."""
    return quote_checks.profile_numbers(
        Market(spark, source).raw("eod_quotes"), list(QUOTE_NUMERIC_SCHEMA)
    )


def quote_value_audit(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Check the quote table for missing values, invalid values and quotes on non-trading days."""
    market = Market(spark, source, database)
    return quote_checks.find_invalid_values(market.quotes(), market.closed_days())


def adjustment_audit(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find dates on which the adjusted close is inconsistent with the unadjusted close, dividends and splits."""
    return quote_checks.find_adjustment_mismatches(
        Market(spark, source, database).quotes(), tolerance
    )


def quote_restatements(spark: SparkSession, source: str) -> DataFrame:
    """List bars whose close was restated after its first delivery, to assess the reliability of recent prices."""
    return quote_checks.find_restatements(Market(spark, source).raw("eod_quotes"))


def export_reconciliation(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Find mismatches between the CSV price exports and the quote table."""
    market = Market(spark, source, database)
    exported = csv_import.filter_accepted(
        csv_import.parse_price_export_lines(market.raw("price_export_lines"))
    )
    export_prices = checkpoint(reconciliation.aggregate_export_prices(exported))
    return reconciliation.find_export_mismatches(
        export_prices,
        market.quotes(export_prices.select("ticker").distinct()),
        tolerance,
    )
