"""Jobs that build the market database and keep its tables up to date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import catalog
from tickerloom.operators import csv_import, integrity, listings, quotes, reconciliation
from tickerloom.operators.ordering import latest_per_key
from tickerloom.operators.skew import with_membership
from tickerloom.operators.stacking import union_with_label
from tickerloom.plans.imports import listing_csv_import
from tickerloom.plans.market import Market
from tickerloom.schemas import (
    LINE_KEY_SCHEMA,
    LISTING_SCHEMA,
    LISTING_KEY_SCHEMA,
    QUOTE_KEY_SCHEMA,
)
from tickerloom.sources.folders import VersionedFolder
from tickerloom.sources.inputs import (
    create_literal_df,
    read_source,
    read_source_files,
    list_source_files,
)
from tickerloom.sources.tables import TableSpec, store
from tickerloom.workspace import checkpoint, new_scratch_path

_COMPANY_TABLES = (
    catalog.EXCHANGES,
    catalog.COMPANY_LIST,
    catalog.COMPANY_QUARANTINE,
    catalog.RELOADED_EXCHANGES,
)
_ALL_TABLES = (
    *_COMPANY_TABLES,
    catalog.QUOTES,
    catalog.QUOTE_QUARANTINE,
    catalog.NULL_SECTOR_QUOTES,
)
_RELATIONS = (
    catalog.EXCHANGES,
    catalog.COMPANY_LIST,
    catalog.QUOTES,
    catalog.NULL_SECTOR_QUOTES,
)

_require_quote_key = partial(integrity.require_key, key=QUOTE_KEY_SCHEMA)


def company_list_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the exchanges and the cleaned, deduplicated company list, then publish its view with numeric market caps.

    Staged rows that fail validation or are superseded by a later row are quarantined with a reason.
    Exchanges that have been reloaded from newer listing files keep those listings.
    """
    target = target or new_scratch_path(spark)
    market = Market(spark, source)
    origin = market.origin("stock_mkt", "company_staging")
    exchanges, companies, quarantine, reloaded_exchanges = (
        spec.at(spark, target) for spec in _COMPANY_TABLES
    )
    exchange_names = listings.clean_exchange_names(market.raw("stock_mkt"))
    exchanges.replace(
        (
            exchange_names.union(reloaded_exchanges.read())
            if reloaded_exchanges.exists
            else exchange_names
        ).distinct(),
        audit=partial(integrity.require_key, key=exchanges.spec.key),
    )
    validated = listings.flag_superseded(
        listings.validate_listings(market.raw("company_staging"), exchanges.read())
    )
    if reloaded_exchanges.exists:
        flag_reloaded = partial(
            with_membership,
            members=reloaded_exchanges.read(),
            column="stock_mkt_name",
            flag="is_reloaded",
        )
        validated = flag_reloaded(validated).withColumn(
            "reason", F.expr("coalesce(reason, if(is_reloaded, 'superseded', NULL))")
        )
        validated = validated.unionByName(
            flag_reloaded(companies.read()).filter("is_reloaded"),
            allowMissingColumns=True,
        )
    audit = partial(_require_company_keys, exchanges=exchanges.read())
    companies.replace(validated, audit=audit, quarantine=quarantine, origin=origin)
    return publish_company_view(spark, target)


def publish_company_view(spark: SparkSession, database: str) -> DataFrame:
    """Register the stored company list, with numeric market caps, as the temporary view `v_company_list`."""
    view = listings.company_view(catalog.COMPANY_LIST.at(spark, database).read())
    view.createOrReplaceTempView(catalog.COMPANY_VIEW)
    return view


def add_exchanges(
    spark: SparkSession, target: str, names: tuple[str, ...]
) -> DataFrame:
    """Add exchanges to the stored list, so that `company_list_reload` accepts their listing files."""
    table = catalog.EXCHANGES.at(spark, target)
    exchange_names = listings.clean_exchange_names(
        create_literal_df(spark, [(name,) for name in names], table.spec.schema)
    )
    table.append(exchange_names.subtract(table.read()))
    return table.read()


def quote_table_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the latest record for each ticker and date into the quote table, quarantining tickers that are too long.

    Bars already merged from quote files are preserved, since the files are newer than any source table record.
    """
    target = target or new_scratch_path(spark)
    table = catalog.QUOTES.at(spark, target)
    properties = table.properties | {
        "origin": Market(spark, source).origin("eod_quotes")
    }
    validated = quotes.deduplicate_with_rejects(
        read_source(spark, source, "eod_quotes")
    )
    if "last_line" in properties:
        merged = table.read().filter("quote_id IS NULL")
        validated = validated.join(
            merged, list(QUOTE_KEY_SCHEMA), "left_anti"
        ).unionByName(merged, allowMissingColumns=True)
        properties["ledger"] = table.read_ledger()
    table.replace(
        validated,
        audit=_require_quote_key,
        quarantine=catalog.QUOTE_QUARANTINE.at(spark, target),
        **properties,
    )
    return table.read()


def null_sector_quotes(
    spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write quotes for NASDAQ companies with a null sector to a new keyed table, adding name and market cap."""
    target = target or new_scratch_path(spark)
    market = Market(spark, source, target)
    table = catalog.NULL_SECTOR_QUOTES.at(spark, target)
    if table.exists and not overwrite:
        raise FileExistsError(
            f"{table.spec.name} exists in {target}; ask to overwrite it."
        )
    sources = (
        []
        if catalog.COMPANY_LIST.at(spark, target).exists
        else ["stock_mkt", "company_staging"]
    )
    sources += [] if catalog.QUOTES.at(spark, target).exists else ["eod_quotes"]
    origin = market.origin(*sources, tables=(catalog.COMPANY_LIST, catalog.QUOTES))
    table.replace(
        market.build_null_sector_quotes(), audit=_require_quote_key, origin=origin
    )
    return table.read()


def market_database_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build and validate the market database, resuming an interrupted run, and return row counts per relation.

    A table is built only if it is missing or its inputs have changed. The restore points company_list
    and null_sector are saved as each stage completes, and are updated only when the sources change.
    """
    target = target or new_scratch_path(spark)
    _build_database(Market(spark, source, target))
    counts = {
        name: df.selectExpr("count(*) AS n_rows")
        for name, (_, df) in _load_relations(spark, target).items()
    }
    return union_with_label(counts, "table_name")


def market_database_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply new listing and quote files to the database and return a diff of the null-sector table.

    Every step is idempotent, so rerunning the command completes an interrupted update.
    """
    target = target or new_scratch_path(spark)
    market = Market(spark, source, target)
    is_loaded = market.is_current(catalog.COMPANY_LIST) and market.is_current(
        catalog.QUOTES
    )
    if not is_loaded or not catalog.NULL_SECTOR_QUOTES.at(spark, target).exists:
        _build_database(market)
    before = catalog.NULL_SECTOR_QUOTES.at(spark, target).read()
    company_list_reload(spark, source, target)
    merge_quote_files(spark, source, target)
    _require_keys(spark, target)
    return reconciliation.diff_snapshots(
        before,
        null_sector_quotes(spark, source, target, overwrite=True),
        QUOTE_KEY_SCHEMA,
    )


def market_database_restore(spark: SparkSession, target: str, point: str) -> DataFrame:
    """Roll back the database to the company_list or null_sector restore point and summarize the changes.

    Relations that are not in the restore point are dropped. The source tables are not needed.
    """
    restore_points = VersionedFolder(spark, target, catalog.RESTORE_POINTS).manifest
    if point not in restore_points:
        raise ValueError(
            f"{target} has no restore point {point!r}; it has {list(restore_points)}."
        )
    before = _load_relations(spark, target)
    for table in (spec.at(spark, target) for spec in _ALL_TABLES):
        if table.spec.name in restore_points[point]["versions"]:
            table.restore(restore_points[point]["versions"][table.spec.name])
        else:
            table.drop()
        if table.stamp != restore_points[point]["stamps"].get(table.spec.name):
            raise integrity.IntegrityError(
                f"{table.spec.name} is not as it was at the restore point {point}."
            )
    _require_keys(spark, target)

    def summarize_rollback(name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
        changes = reconciliation.diff_snapshots(
            before[name][1].drop("quote_id"), df.drop("quote_id"), spec.key
        )
        return changes.selectExpr(
            f"{spec.at(spark, target).exists} AS is_present",
            "count_if(outcome <> 'removed') AS n_rows",
            "count_if(outcome = 'removed') AS n_removed",
            "count_if(outcome = 'added') AS n_reinstated",
            "count_if(outcome = 'changed') AS n_reverted",
        )

    return union_with_label(
        {
            name: summarize_rollback(name, *after)
            for name, after in _load_relations(spark, target).items()
        },
        "table_name",
    )


def company_list_reload(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace the stored listings of each exchange that has newer files, and report every listing's outcome.

    All reloaded exchanges are committed atomically, so an interrupted run cannot lose an exchange.
    """
    target = target or new_scratch_path(spark)
    if not catalog.COMPANY_LIST.at(spark, target).exists:
        company_list_load(spark, source, target)
    validated = listings.validate_listings(
        listing_csv_import(spark, source, target),
        catalog.EXCHANGES.at(spark, target).read(),
    )
    flagged = checkpoint(listings.flag_superseded(validated, list(LINE_KEY_SCHEMA)))
    catalog.RELOAD_QUARANTINE.at(spark, target).replace(
        flagged.filter("reason IS NOT NULL")
    )

    table = catalog.COMPANY_LIST.at(spark, target)
    report = checkpoint(
        listings.reload_listings(table.read(), flagged.filter("reason IS NULL"))
    )
    reloaded_exchanges = catalog.RELOADED_EXCHANGES.at(spark, target)
    reloaded_exchanges.replace(
        flagged.filter("reason IS NULL")
        .select("stock_mkt_name")
        .union(reloaded_exchanges.read())
        .distinct()
    )
    table.upsert(
        report.filter("outcome <> 'unchanged'"), delete_where="outcome = 'removed'"
    )
    publish_company_view(spark, target)
    return report


def quote_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the quote files into the stored quote table, and report every bar's final values and outcome.

    Only files that have not been merged yet are read, and only their bars are written.
    """
    target = target or new_scratch_path(spark)
    if not catalog.QUOTES.at(spark, target).exists:
        quote_table_load(spark, source, target)
    before = catalog.QUOTES.at(spark, target).read()
    return quotes.upsert_quotes(before, merge_quote_files(spark, source, target))


def merge_quote_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge new quote files into the stored quote table without scanning it, and return only the upserted bars.

    If new lines sort before an already merged line, all files are reprocessed, so that the
    last line for each bar takes precedence regardless of arrival order.
    """
    table = catalog.QUOTES.at(spark, target)
    if not table.exists:
        raise FileNotFoundError(f"{target} has no quote table to merge into.")
    files = checkpoint(list_source_files(spark, source, "quote_lines"))
    lines = read_source_files(
        spark, source, "quote_lines", files.subtract(table.read_ledger())
    )
    if lines is None:
        return table.read().limit(0)
    min_line_key, max_line_key = lines.selectExpr(
        "min(array(file_id, line_no))", "max(array(file_id, line_no))"
    ).first()
    high_watermark = table.properties.get("last_line", [])
    if min_line_key and min_line_key <= high_watermark:
        lines = read_source(spark, source, "quote_lines")
    parsed = checkpoint(csv_import.parse_quote_lines(lines))
    catalog.QUOTE_LINE_QUARANTINE.at(spark, target).upsert(
        parsed.filter("reason IS NOT NULL")
    )
    changes = latest_per_key(
        csv_import.filter_accepted(parsed), QUOTE_KEY_SCHEMA, LINE_KEY_SCHEMA
    ).selectExpr("*", "NULL AS quote_id")
    table.upsert(
        changes, ledger=files, last_line=max(max_line_key or [], high_watermark)
    )
    return table.read_last_write()


def adjusted_price_rebuild(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the quote files, then recompute and store adjusted bars from raw values and later dividends and splits.

    A new split changes a ticker's whole adjusted history, leaving the source's adjusted values for older bars stale.
    """
    target = target or new_scratch_path(spark)
    if not Market(spark, source, target).is_current(catalog.QUOTES):
        quote_table_load(spark, source, target)
    merge_quote_files(spark, source, target)
    return store(
        quotes.recompute_adjusted_bars(catalog.QUOTES.at(spark, target).read()),
        target,
        "readjusted_quotes",
    )


def listing_append_by_position(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the staged listings to one table by position and to another by name, and return both.

    The query selects industry before sector while the table schemas use the opposite order, so the
    result shows how matching by position silently swaps the columns.
    """
    target = target or new_scratch_path(spark)
    staged_listings = read_source(spark, source, "company_staging").selectExpr(
        "staging_id",
        *LISTING_KEY_SCHEMA,
        "company_name",
        "market_cap AS market_cap_text",
        "industry",
        "sector",
    )

    def load_table(matched_by: str) -> DataFrame:
        table = TableSpec(
            f"listings_by_{matched_by}", {"staging_id": "bigint"} | LISTING_SCHEMA
        ).at(spark, target)
        table.truncate()
        table.append(staged_listings, by_position=matched_by == "position")
        return table.read()

    return union_with_label(
        {matched_by: load_table(matched_by) for matched_by in ("position", "name")},
        "matched_by",
    )


def _build_database(market: Market) -> None:
    def build_if_stale(
        spec: TableSpec, job: Callable[[SparkSession, str, str], DataFrame]
    ) -> None:
        if not market.is_current(spec):
            job(market.spark, market.source, market.database)

    build_if_stale(catalog.COMPANY_LIST, company_list_load)
    _save_restore_point(market, "company_list", _COMPANY_TABLES)
    build_if_stale(catalog.QUOTES, quote_table_load)
    build_if_stale(
        catalog.NULL_SECTOR_QUOTES, partial(null_sector_quotes, overwrite=True)
    )
    _save_restore_point(market, "null_sector", _ALL_TABLES)


def _save_restore_point(
    market: Market, name: str, specs: tuple[TableSpec, ...]
) -> None:
    restore_points = VersionedFolder(
        market.spark, market.database, catalog.RESTORE_POINTS
    )
    tables = [
        table
        for spec in specs
        if (table := spec.at(market.spark, market.database)).exists
    ]
    fingerprints = [
        table.properties["origin"]["fingerprint"]
        for table in tables
        if "origin" in table.properties
    ]
    if restore_points.manifest.get(name, {}).get("inputs") != fingerprints:
        versions = {table.spec.name: table.version for table in tables}
        stamps = {table.spec.name: table.stamp for table in tables}
        restore_points.publish(
            restore_points.manifest
            | {name: {"inputs": fingerprints, "versions": versions, "stamps": stamps}}
        )


def _load_relations(
    spark: SparkSession, database: str
) -> dict[str, tuple[TableSpec, DataFrame]]:
    """Map each table or view name to the table spec that defines its key and a DataFrame of its rows."""
    relations = {
        spec.name: (spec, spec.at(spark, database).read()) for spec in _RELATIONS
    }
    return relations | {
        catalog.COMPANY_VIEW: (
            catalog.COMPANY_LIST,
            publish_company_view(spark, database),
        )
    }


def _require_keys(spark: SparkSession, database: str) -> None:
    exchanges, companies, bars, _ = (
        spec.at(spark, database).read() for spec in _RELATIONS
    )
    _require_company_keys(companies, exchanges)
    _require_quote_key(bars)


def _require_company_keys(companies: DataFrame, exchanges: DataFrame) -> None:
    integrity.require_key(companies, LISTING_KEY_SCHEMA)
    orphan_keys = integrity.find_orphan_keys(
        companies, "stock_mkt_name", exchanges, "stock_mkt_name"
    )
    integrity.require_no_violations(orphan_keys, "An exchange is unknown")
