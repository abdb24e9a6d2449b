"""Reconcile listings, quotes and price exports.

Each side is reduced to its distinct keys before joining, so a ticker with many rows does not
skew the join.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.operators import listings
from tickerloom.operators.skew import MAX_LISTED_VALUES, join_skewed, with_membership


def ticker_universe(companies: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return every listed or quoted ticker, flagging its sources and any mismatch between NASDAQ and the quotes."""
    listed = companies.selectExpr("symbol AS ticker", "stock_mkt_name")
    flags = (
        listed.unionByName(tickers.select("ticker"), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            *named_columns(
                is_listed="any(stock_mkt_name IS NOT NULL)",
                on_nasdaq="any(stock_mkt_name <=> 'NASDAQ')",
                is_quoted="any(stock_mkt_name IS NULL)",
            )
        )
    )
    finding = """CASE
        WHEN on_nasdaq AND NOT is_quoted THEN 'nasdaq_without_quotes'
        WHEN is_quoted AND NOT on_nasdaq THEN 'quoted_not_on_nasdaq'
    END AS finding"""
    return flags.selectExpr("*", finding)


def find_unlisted_tickers(
    staged: DataFrame,
    exchanges: DataFrame,
    deliveries: DataFrame,
    exchanges_per_block: int = MAX_LISTED_VALUES,
) -> DataFrame:
    """Find the quoted tickers that each exchange does not list, using SQL NOT IN semantics.

    `is_absent` is null rather than true if the exchange has a listing with a null symbol, since that
    listing could match the ticker. Exchanges are joined to tickers in blocks; a single block is broadcast.
    """
    known_exchanges = listings.clean_exchange_names(exchanges).distinct()
    listed = listings.clean_listings(staged).selectExpr(
        "stock_mkt_name", "symbol AS ticker"
    )
    null_symbol_exchanges = (
        listed.filter("ticker IS NULL")
        .selectExpr("stock_mkt_name", "true AS is_unsure")
        .distinct()
    )
    n_blocks = known_exchanges.count() // exchanges_per_block + 1
    block = named_columns(block=f"int(pmod(xxhash64(stock_mkt_name), {n_blocks}))")
    absence_flags = (
        "collect_list(struct(stock_mkt_name, if(is_unsure, NULL, true) AS is_absent))"
    )
    blocks = (
        known_exchanges.join(null_symbol_exchanges, "stock_mkt_name", "left")
        .groupBy(*block)
        .agg(*named_columns(verdicts=absence_flags))
    )
    ticker_exchanges = (
        with_membership(listed, known_exchanges, "stock_mkt_name", "is_known")
        .filter("is_known")
        .groupBy("ticker", *block)
    )
    ticker_exchanges = ticker_exchanges.agg(
        *named_columns(homes="collect_set(stock_mkt_name)")
    )
    ticker_blocks = (
        deliveries.select("ticker")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
    )
    ticker_blocks = ticker_blocks.join(ticker_exchanges, ["ticker", "block"], "left")
    joined = (
        ticker_blocks.join(F.broadcast(blocks), "block")
        if n_blocks == 1
        else join_skewed(ticker_blocks, blocks, ["block"])
    )
    exploded = joined.selectExpr("ticker", "homes", "inline(verdicts)")
    unlisted = exploded.filter("array_contains(homes, stock_mkt_name) IS NOT TRUE")
    return unlisted.select("stock_mkt_name", "ticker", "is_absent")


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Iterable[str]
) -> DataFrame:
    """Diff two snapshots, returning each key's latest values and `outcome`: added, removed, changed or unchanged."""
    key = list(key)
    value_columns = [name for name in after.columns if name not in key]
    value_struct = F.struct(F.lit(True).alias("is_there"), *value_columns)
    joined = before.select(*key, value_struct.alias("old")).join(
        after.select(*key, value_struct.alias("new")), key, "full"
    )
    outcome = """CASE
        WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old = new THEN 'unchanged' ELSE 'changed'
    END AS outcome"""
    return joined.selectExpr(
        *key,
        *(f"coalesce(new, old).{name} AS {name}" for name in value_columns),
        outcome,
    )


def aggregate_export_prices(exported: DataFrame) -> DataFrame:
    """Compute `export_price` per ticker and date as the mean of the distinct exported prices, or null if any is null."""
    prices = exported.selectExpr(
        "symbol AS ticker", "trade_date", "adj_close"
    ).distinct()
    mean = "if(count(adj_close) = count(*), avg(adj_close), NULL)"
    return prices.groupBy("ticker", "trade_date").agg(*named_columns(export_price=mean))


def find_export_mismatches(
    exported: DataFrame, quotes: DataFrame, tolerance: float
) -> DataFrame:
    """Find mismatches between `aggregate_export_prices` and deduplicated quotes within each exported symbol's date range."""
    ranges = exported.groupBy("ticker").agg(
        *named_columns(first_date="min(trade_date)", last_date="max(trade_date)")
    )
    table_prices = (
        quotes.join(ranges, "ticker")
        .filter("trade_date BETWEEN first_date AND last_date")
        .selectExpr(
            "ticker",
            "trade_date",
            "double(adj_close) AS table_price",
            "true AS in_table",
        )
    )
    finding = f"""CASE
        WHEN in_table IS NULL THEN 'only_export'
        WHEN in_export IS NULL THEN 'only_table'
        WHEN (export_price IS NULL) <> (table_price IS NULL) THEN 'null_mismatch'
        WHEN abs(export_price - table_price) > {tolerance}D * abs(table_price) THEN 'price_differs'
    END AS finding"""
    joined = exported.selectExpr("*", "true AS in_export").join(
        table_prices, ["ticker", "trade_date"], "full"
    )
    compared = joined.selectExpr(
        "ticker AS symbol", "trade_date", finding, "export_price", "table_price"
    )
    return compared.filter("finding IS NOT NULL")
