"""Base datasets shared by most jobs."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog
from tickerloom.operators import listings, panel, panel_views, prescreen, quotes
from tickerloom.operators.calendar import Periods
from tickerloom.operators.panel import PanelSettings
from tickerloom.operators.skew import broadcast_prefilter
from tickerloom.sources.folders import HadoopPath
from tickerloom.sources.inputs import (
    read_source,
    compute_source_fingerprint,
    get_source_path,
    get_source_size_bytes,
)
from tickerloom.sources.tables import TableSpec
from tickerloom.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

NASDAQ = "NASDAQ"
PANEL_SOURCES = ("eod_quotes", "eod_indices", "custom_calendar")

# Below this input size, shuffling the quotes is cheaper than the extra scan needed to prescreen them.
PRESCREEN_FROM_BYTES = 1 << 30


class IncompatibleTableError(RuntimeError):
    """Raised when a stored table is stale or does not meet a report's requirements."""


@dataclass(frozen=True)
class Market:
    """Access to the raw tables in `source` and to derived datasets, computed on demand or read from `database`.

    A stored table is reused only while its inputs are unchanged. If `symbols` is set, the monthly
    panel is limited to those symbols and the filter is pushed down to the quote scan.
    """

    spark: SparkSession
    source: str
    database: str | None = None
    symbols: tuple[str, ...] = ()

    def raw(self, name: str) -> DataFrame:
        """Read a raw source table."""
        return read_source(self.spark, self.source, name)

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the named source tables changes."""
        return compute_source_fingerprint(self.spark, self.source, *names)

    def origin(self, *sources: str, tables: tuple[TableSpec, ...] = ()) -> dict:
        """Capture the current state of the given source and stored tables as lineage metadata for a derived table."""
        return {
            "sources": list(sources),
            "fingerprint": self.fingerprint(*sources) if sources else None,
            "stamps": {
                spec.name: spec.at(self.spark, self.database).stamp for spec in tables
            },
        }

    def is_current(self, spec: TableSpec) -> bool:
        """Return whether the table exists and the inputs recorded in its `origin` are unchanged.

        The fingerprint check is skipped if any source table is missing.
        """
        table = spec.at(self.spark, self.database)
        origin = table.properties.get("origin") or self.origin()
        for name, stamp in origin["stamps"].items():
            upstream_spec = TableSpec(name, {})
            if upstream_spec.at(
                self.spark, self.database
            ).stamp != stamp or not self.is_current(upstream_spec):
                return False
        sources = origin["sources"]
        if sources and all(
            HadoopPath(self.spark, get_source_path(self.source, name)).exists()
            for name in sources
        ):
            return self.fingerprint(*sources) == origin["fingerprint"]
        return table.exists

    def companies(self) -> DataFrame:
        """Return the cleaned company list, keyed by symbol and exchange, with numeric market caps."""
        df = self._stored(catalog.COMPANY_LIST)
        if df is None:
            df = listings.get_latest_listings(
                listings.validate_listings(
                    self.raw("company_staging"), self.raw("stock_mkt")
                )
            )
        return listings.company_view(df)

    def quotes(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the deduplicated quotes: the latest bar for each ticker and date.

        Pass `keys_df` to prefilter by ticker or quote key. The prefilter is applied only when it is
        cheap, so the caller must still join to get an exact match.
        """
        stored_df = self._stored(catalog.QUOTES)
        df = self.raw("eod_quotes") if stored_df is None else stored_df
        if keys_df is not None:
            df = broadcast_prefilter(df, keys_df, keys_df.columns)
        return quotes.deduplicate_quotes(df) if stored_df is None else df

    def quote_keys(self) -> DataFrame:
        """Return the (ticker, trade_date) keys of `quotes`. Skips the cost of deduplication, so keys may repeat."""
        df = self._stored(catalog.QUOTES)
        return (
            quotes.filter_valid_tickers(self.raw("eod_quotes")) if df is None else df
        ).select("ticker", "trade_date")

    def null_sector_quotes(self) -> DataFrame:
        """Return quotes for NASDAQ companies with a null sector, enriched with company name and market cap."""
        if self.database and self.is_current(catalog.NULL_SECTOR_QUOTES):
            return catalog.NULL_SECTOR_QUOTES.at(self.spark, self.database).read()
        return self.build_null_sector_quotes()

    def build_null_sector_quotes(self) -> DataFrame:
        """Recompute the null-sector quotes by joining the company list to the quote table."""
        companies_df = quotes.select_null_sector_companies(self.companies(), NASDAQ)
        return quotes.enrich_quotes(
            self.quotes(companies_df.select("ticker")), companies_df
        )

    def month_ends(self) -> Periods:
        """Return the last trading day of each month in the calendar."""
        return Periods.month_ends(self.raw("custom_calendar"))

    def trading_days(self) -> Periods:
        """Return the trading days in the calendar."""
        return Periods.trading_days(self.raw("custom_calendar"))

    def closed_days(self) -> Periods:
        """Return the days that the calendar marks as non-trading."""
        return Periods.closed_days(self.raw("custom_calendar"))

    def prices(self, settings: PanelSettings = panel.MONTHLY) -> DataFrame:
        """Return the distinct stock and index prices in the configured date range, plus any manual prices."""
        prices_df = panel.distinct_prices(
            self.raw("eod_quotes"), self.raw("eod_indices"), settings
        )
        return panel.with_manual_prices(prices_df, settings)

    def monthly_returns(self) -> DataFrame:
        """Return the monthly return panel, computing it if it is not stored."""
        stored_df = self._stored_panel()
        return self.build_monthly_returns() if stored_df is None else stored_df

    def build_monthly_returns(
        self, settings: PanelSettings = panel.MONTHLY
    ) -> DataFrame:
        """Recompute the monthly return panel from the source tables."""
        month_ends = self.month_ends()
        return self._chosen(
            panel.build_return_panel(
                self.month_end_cells(month_ends, settings), month_ends, settings
            )
        )

    def month_end_cells(
        self,
        month_ends: Periods,
        settings: PanelSettings,
        raw_quotes_df: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate index prices and `raw_quotes_df` (default: all quotes) by symbol and month end for the panel."""
        raw_quotes_df = (
            self.raw("eod_quotes") if raw_quotes_df is None else raw_quotes_df
        )
        prices_df = self._chosen(
            panel.union_prices(raw_quotes_df, self.raw("eod_indices"), settings)
        )
        if settings.completeness_basis == "calendar" and settings.min_completeness > 0:
            prices_df = prices_df.filter(month_ends.contain("trade_date"))
        elif (
            get_source_size_bytes(self.spark, self.source, "eod_quotes")
            > PRESCREEN_FROM_BYTES
        ):
            return prescreen.prescreen_period_cells(prices_df, month_ends, settings)
        return panel.aggregate_period_cells(
            panel.with_manual_prices(prices_df.distinct(), settings), month_ends
        )

    def reusable_returns(self) -> DataFrame:
        """Return a materialized monthly return panel, so a plan that reads it twice scans the quotes only once.

        The files are sorted by symbol, which enables data skipping when the second read selects a few symbols.
        """
        stored_df = self._stored_panel()
        return (
            materialize_to_parquet(self.build_monthly_returns())
            if stored_df is None
            else stored_df
        )

    def benchmarked_returns(self, benchmark: str) -> DataFrame:
        """Return the monthly return panel with the benchmark return added to each row."""
        market = (
            replace(self, symbols=(*self.symbols, benchmark)) if self.symbols else self
        )
        return panel_views.with_benchmark(market.reusable_returns(), benchmark)

    def require_unscreened(self) -> None:
        """Raise `IncompatibleTableError` if the stored panel was screened to exclude series with extreme returns."""
        if self.database and catalog.MONTHLY_RETURNS.at(
            self.spark, self.database
        ).properties.get("is_screened"):
            raise IncompatibleTableError(
                f"The panel in {self.database} was stored with max_return, so it lacks series."
            )

    def daily_returns(self, settings: PanelSettings = panel.DAILY) -> DataFrame:
        """Compute the daily return panel."""
        days = self.trading_days()
        return panel.build_return_panel(
            panel.aggregate_period_cells(self.prices(settings), days), days, settings
        )

    def _chosen(self, df: DataFrame) -> DataFrame:
        return panel_views.select_symbols(df, self.symbols) if self.symbols else df

    def _stored_panel(self) -> DataFrame | None:
        stored_df = self._stored(catalog.MONTHLY_RETURNS)
        if stored_df is None:
            return None
        settings = catalog.MONTHLY_RETURNS.at(self.spark, self.database).properties.get(
            "settings"
        )
        if settings != str(panel.MONTHLY):
            log.warning(
                "The panel in %s was not built with the default settings, but with %s",
                self.database,
                settings,
            )
        return self._chosen(stored_df)

    def _stored(self, spec: TableSpec) -> DataFrame | None:
        if self.database is None:
            return None
        table = spec.at(self.spark, self.database)
        if not table.exists:
            log.info(
                "%s has no %s, so it is derived from %s",
                self.database,
                spec.name,
                self.source,
            )
            return None
        if not self.is_current(spec):
            raise IncompatibleTableError(
                f"What {spec.name} in {self.database} was made from has changed; build it again."
            )
        return table.read()


def panel_properties(settings: PanelSettings, origin: dict) -> dict:
    """Build the table properties that reports use to check whether a stored return panel is compatible."""
    return {
        "settings": str(settings),
        "is_screened": settings.max_return is not None,
        "origin": origin,
    }
