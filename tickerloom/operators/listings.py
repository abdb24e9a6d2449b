"""From staged listing rows to the keyed company list, and summaries of that list."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.values import market_cap_usd
from tickerloom.operators.components import with_component
from tickerloom.operators.integrity import ColumnRule
from tickerloom.operators.ordering import latest_per_key, with_position
from tickerloom.operators.skew import join_skewed, with_membership
from tickerloom.schemas import (
    LISTING_SCHEMA,
    LISTING_DETAILS_SCHEMA,
    LISTING_KEY_SCHEMA,
    MAX_KEY_LENGTH,
    MAX_TEXT_LENGTH,
)
from tickerloom.workspace import checkpoint

STAGING_ORDER = ("staging_id",)

_ROWS_PER_DEDUP_BUCKET = 10_000
_DETAIL_FIELDS = ("company_name", "market_cap", "sector", "industry")

STAGING_RULES = (
    *(
        ColumnRule(column, MAX_KEY_LENGTH, required=True)
        for column in LISTING_KEY_SCHEMA
    ),
    *(ColumnRule(column, MAX_TEXT_LENGTH) for column in _DETAIL_FIELDS),
)


def clean_exchange_names(exchanges: DataFrame) -> DataFrame:
    """The exchange names without surrounding spaces, which can make two of them equal."""
    return exchanges.selectExpr("trim(stock_mkt_name) AS stock_mkt_name")


def clean_listings(staged: DataFrame) -> DataFrame:
    """Turn exactly 'n/a' into null, then strip spaces from all but the symbol.

    The order matters: a padded ' n/a ' survives as 'n/a'. Symbols stay as written because they
    are matched with tickers exactly.
    """
    formulas = {column: f"trim(nullif({column}, 'n/a'))" for column in _DETAIL_FIELDS}
    formulas |= {
        "symbol": "nullif(symbol, 'n/a')",
        "stock_mkt_name": "trim(stock_mkt_name)",
    }
    return staged.withColumns(
        {column: F.expr(formula) for column, formula in formulas.items()}
    )


def validate_listings(staged: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The cleaned rows, each with the `reason` that keeps it out of the company list, or null."""
    reasons = ", ".join(
        f"concat('{rule.column}_', {rule.problem})" for rule in STAGING_RULES
    )
    judged = with_membership(
        clean_listings(staged),
        clean_exchange_names(exchanges),
        "stock_mkt_name",
        "is_known",
    )
    return judged.selectExpr(
        "* EXCEPT (is_known, market_cap)",
        "market_cap AS market_cap_text",
        f"coalesce({reasons}, if(is_known, NULL, 'unknown_exchange')) AS reason",
    )


def get_latest_listings(
    screened: DataFrame, order: Sequence[str] = STAGING_ORDER
) -> DataFrame:
    """The last acceptable row, by the unique `order` columns, of each symbol and exchange."""
    return latest_per_key(
        screened.filter("reason IS NULL"), LISTING_KEY_SCHEMA, order
    ).select(*LISTING_SCHEMA, *order)


def flag_superseded(
    screened: DataFrame, order: Sequence[str] = STAGING_ORDER
) -> DataFrame:
    """The screened rows, with the reason 'superseded' on acceptable ones that are not current.

    Rows first compete within runs of `_ROWS_PER_HEAT` consecutive ones, and only the winners of those
    meet, so a listing that is repeated very often is never gathered in one task.
    """
    row = f"struct({', '.join(order)})"
    latest_first = ", ".join(f"{column} DESC" for column in order)
    for heat in ([*order[:-1], f"{order[-1]} DIV {_ROWS_PER_DEDUP_BUCKET}"], []):
        rivals = ", ".join(
            [*LISTING_KEY_SCHEMA, *heat, f"if(reason IS NULL, NULL, {row})"]
        )
        is_beaten = (
            f"row_number() OVER (PARTITION BY {rivals} ORDER BY {latest_first}) > 1"
        )
        screened = screened.withColumn(
            "reason", F.expr(f"if({is_beaten}, 'superseded', reason)")
        )
    return screened


def company_view(listings: DataFrame, *also: str) -> DataFrame:
    """The company list's columns and `mkt_cap_usd`, the market cap as a number."""
    return listings.selectExpr(
        *LISTING_SCHEMA, f"{market_cap_usd('market_cap_text')} AS mkt_cap_usd", *also
    )


def reload_listings(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every listing's latest values and `outcome` when each exchange in `fresh` replaces its stored listings."""

    def packed(listings: DataFrame, name: str) -> DataFrame:
        return listings.selectExpr(
            *LISTING_KEY_SCHEMA,
            f"struct({', '.join(LISTING_DETAILS_SCHEMA)}) AS {name}",
        )

    both = packed(stored, "old").join(
        packed(fresh, "new"), list(LISTING_KEY_SCHEMA), "full"
    )
    flagged = with_membership(
        both, fresh.select("stock_mkt_name").distinct(), "stock_mkt_name", "is_reloaded"
    )
    outcome = """CASE
        WHEN old = new OR NOT is_reloaded THEN 'unchanged'
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        ELSE 'changed'
    END AS outcome"""
    return company_view(
        flagged.selectExpr(
            *LISTING_KEY_SCHEMA, "inline(array(coalesce(new, old)))", outcome
        ),
        "outcome",
    )


def search_names(companies: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """The distinct company names that match each named LIKE pattern, found in one pass."""
    hits = [
        F.when(F.col("company_name").like(pattern), name)
        for name, pattern in patterns.items()
    ]
    searched = companies.select(
        F.explode(F.array(*hits)).alias("search_name"), "company_name"
    )
    return searched.filter("search_name IS NOT NULL").distinct()


def cap_rollup(companies: DataFrame) -> DataFrame:
    """Counts, total and exact median of the caps by industry, sector, exchange and overall.

    The median is picked by position from a distributed sort; `median` would hold all caps of the
    largest group, the whole market, in one task's memory.
    """
    group = ["grain", "stock_mkt_name", "sector", "industry"]
    grains = f"""stack(4,
        'industry', stock_mkt_name, sector, industry,
        'sector', stock_mkt_name, sector, NULL,
        'exchange', stock_mkt_name, NULL, NULL,
        'all', NULL, NULL, NULL) AS ({", ".join(group)})"""
    caps = companies.selectExpr(
        grains, "symbol", "mkt_cap_usd AS cap", "mkt_cap_usd IS NOT NULL AS has_cap"
    )
    return (
        with_position(caps, [*group, "has_cap"], ["cap", "symbol"])
        .groupBy(group)
        .agg(
            *named_columns(
                n_listings="count(*)",
                n_with_cap="count(cap)",
                total_cap_usd="sum(cap)",
                median_cap_usd="avg(if(abs(2 * position - group_size - 1) <= 1, cap, NULL))",
            )
        )
    )


def resolve_issuers(companies: DataFrame) -> DataFrame:
    """Each listing's issuer: all listings that it reaches through shared symbols and names.

    Symbols are linked only to the first symbol of their name, so a common name costs one link per
    listing rather than one per pair.
    """
    listings = checkpoint(companies.select(*LISTING_KEY_SCHEMA, "company_name"))
    with_name = listings.filter("company_name NOT IN ('', 'n/a')")
    names = with_name.groupBy("company_name").agg(
        *named_columns(first_symbol="min(symbol)", last_symbol="max(symbol)")
    )
    links = join_skewed(
        with_name, names.filter("first_symbol < last_symbol"), ["company_name"]
    )
    labelled = with_component(
        listings.select(*LISTING_KEY_SCHEMA),
        "symbol",
        links.select("symbol", "first_symbol"),
    )
    sizes = labelled.groupBy("component").agg(
        *named_columns(n_listings="count(*)", n_symbols="count(DISTINCT symbol)")
    )
    sized = join_skewed(labelled, sizes, ["component"])
    return sized.selectExpr(
        *LISTING_KEY_SCHEMA, "component AS issuer_symbol", "n_listings", "n_symbols"
    )
