"""Reports on the company list."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import listings
from tickerloom.plans.market import Market

_STANDARD_SEARCHES = {"contains_tech": "%Tech%", "ends_inc": "%Inc."}


def company_name_search(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Find company names matching a LIKE pattern; by default, those containing 'Tech' or ending in 'Inc.'."""
    searches = _STANDARD_SEARCHES if pattern is None else {pattern: pattern}
    return listings.search_names(Market(spark, source, database).companies(), searches)


def market_cap_rollup(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Roll up listing counts and total and median market cap by exchange, sector and industry, with subtotals."""
    return listings.cap_rollup(Market(spark, source, database).companies())


def issuer_groups(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Group listings that share a symbol or company name into issuers, so each company is counted once."""
    return listings.resolve_issuers(Market(spark, source, database).companies())
