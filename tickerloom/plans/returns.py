"""Jobs that build, refresh, inspect and export the return panel."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import catalog
from tickerloom.operators import panel, panel_views, sketches
from tickerloom.operators.panel import (
    BENCHMARK,
    DAILY,
    MAX_PLAUSIBLE_RETURN,
    MONTHLY,
    PanelSettings,
)
from tickerloom.plans.database import merge_quote_files, quote_table_load
from tickerloom.plans.market import PANEL_SOURCES, Market, panel_properties
from tickerloom.plans.price_history import PriceHistory
from tickerloom.sources import wide_csv
from tickerloom.sources.folders import VersionedFolder
from tickerloom.sources.inputs import read_source_files, list_source_files
from tickerloom.sources.tables import store
from tickerloom.workspace import checkpoint, new_scratch_path

_NEGLIGIBLE_CHANGE = 1e-12
_QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def monthly_returns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: PanelSettings = MONTHLY,
) -> DataFrame:
    """Build and store the panel of screened, gap-filled monthly returns from daily stock and index prices."""
    table = catalog.MONTHLY_RETURNS.at(spark, target or new_scratch_path(spark))
    market = Market(spark, source)
    properties = panel_properties(settings, market.origin(*PANEL_SOURCES))
    table.replace(market.build_monthly_returns(settings), **properties)
    return table.read()


def loaded_quote_returns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: PanelSettings = MONTHLY,
) -> DataFrame:
    """Merge the quote files into the quote table, then build and store its monthly panel for the reports.

    Unlike `monthly_returns`, this uses deduplicated bars, so a correction replaces a price instead
    of being averaged with it. The result includes the month-end `price` for each return.
    """
    target = target or new_scratch_path(spark)
    market = Market(spark, source, target)
    if not market.is_current(catalog.QUOTES):
        quote_table_load(spark, source, target)
    merge_quote_files(spark, source, target)
    properties = panel_properties(
        settings,
        market.origin("eod_indices", "custom_calendar", tables=(catalog.QUOTES,)),
    )
    month_ends = market.month_ends()
    cells = market.month_end_cells(
        month_ends, settings, catalog.QUOTES.at(spark, target).read()
    )
    returns_with_prices = checkpoint(
        panel.build_return_panel(cells, month_ends, settings, "price")
    )
    catalog.MONTHLY_RETURNS.at(spark, target).replace(returns_with_prices, **properties)
    return returns_with_prices


def daily_returns(
    spark: SparkSession, source: str, settings: PanelSettings = DAILY
) -> DataFrame:
    """Build the daily return panel, aligned to all trading days, with short gaps filled."""
    return Market(spark, source).daily_returns(settings)


def monthly_returns_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: PanelSettings = MONTHLY,
    first_cutoff: datetime = datetime(2017, 12, 1),
) -> DataFrame:
    """Incrementally refresh the stored panel from new quote files and return the changed rows.

    If the panel does not exist, it is bootstrapped from quotes received before `first_cutoff`. New rows
    are detected by file, regardless of `received_at`, and added to the stored `PriceHistory`. The history
    is rebuilt only if an ingested file, the settings, the calendar or the indices have changed. The panel's
    cutoff, an exclusive high-water mark on `received_at`, is committed with the changed returns.
    """
    target = target or new_scratch_path(spark)
    market = Market(spark, source)
    properties = panel_properties(settings, market.origin(*PANEL_SOURCES))
    fingerprint = f"{settings}; {market.fingerprint('eod_indices', 'custom_calendar')}"
    files = checkpoint(list_source_files(spark, source, "eod_quotes"))
    table, prices_table, cells_table = (
        spec.at(spark, target)
        for spec in (
            catalog.MONTHLY_RETURNS,
            catalog.PANEL_PRICES,
            catalog.PANEL_PRICE_CELLS,
        )
    )
    history = PriceHistory(prices_table, cells_table, market.month_ends(), settings)

    def rebuild_history(quotes: DataFrame, **kwargs: DataFrame) -> None:
        prices = panel.union_prices(quotes, market.raw("eod_indices"), settings)
        history.restart(prices, history.batch + 1, basis=fingerprint, **kwargs)

    new_quotes = market.raw("eod_quotes")
    cutoff = table.properties.get("cutoff", first_cutoff.isoformat())
    if not table.exists:
        rebuild_history(new_quotes.filter(~_received_since(cutoff)))
        initial_returns = history.changed_returns(table).withColumnRenamed(
            "new_ret", "ret"
        )
        initial_properties = properties | {
            "origin": properties["origin"] | {"fingerprint": None}
        }
        table.replace(
            initial_returns, batch=history.batch, cutoff=cutoff, **initial_properties
        )
        new_quotes = new_quotes.filter(_received_since(cutoff))
        history.add(
            panel.select_prices(new_quotes, settings), history.batch + 1, ledger=files
        )
    elif (
        prices_table.properties.get("basis") != fingerprint
        or not prices_table.read_ledger().subtract(files).isEmpty()
    ):
        rebuild_history(new_quotes, ledger=files)
    elif (
        new_quotes := read_source_files(
            spark, source, "eod_quotes", files.subtract(prices_table.read_ledger())
        )
    ) is not None:
        history.add(
            panel.select_prices(new_quotes, settings), history.batch + 1, ledger=files
        )

    changes = checkpoint(history.changed_returns(table))
    cutoff = cutoff if new_quotes is None else max(cutoff, _get_next_cutoff(new_quotes))
    updates = changes.withColumnRenamed("new_ret", "ret")
    table.upsert(
        updates,
        delete_where="outcome = 'removed'",
        batch=history.batch,
        cutoff=cutoff,
        **properties,
    )
    return changes.filter(
        f"(abs(new_ret - old_ret) <= {_NEGLIGIBLE_CHANGE}) IS NOT TRUE"
    )


def monthly_returns_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
    cells_per_file: int = wide_csv.CELLS_PER_FILE,
) -> DataFrame:
    """Export the return panel as wide CSV, replacing any previous export, and return the cells read back from it.

    The output is split into files of at most `cells_per_file` cells. The export's manifest lists these
    part files under `pieces`, in concatenation order.
    """
    export_folder = VersionedFolder(
        spark, target or new_scratch_path(spark), "monthly_returns_csv"
    )
    part = export_folder.new_part()
    wide_csv.write(
        Market(spark, source, database).monthly_returns(),
        export_folder.path(part),
        cells_per_file,
    )
    part_files = [
        f"{part}/{file_name}"
        for file_name in wide_csv.list_part_files(spark, export_folder.path(part))
    ]
    export_folder.publish({"export": [part], "pieces": part_files})
    return wide_csv.read(spark, export_folder.path(part))


def benchmark_series_lookup(
    spark: SparkSession, source: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Spot-check the benchmark by returning the distinct source prices of all symbols that start with its name."""
    market = Market(spark, source)
    prices = panel.distinct_prices(
        market.raw("eod_quotes"), market.raw("eod_indices"), MONTHLY
    )
    symbol = F.col("symbol")
    return prices.filter(symbol.startswith(benchmark)).withColumn(
        "is_exact", symbol == benchmark
    )


def daily_price_panel(
    spark: SparkSession, source: str, settings: PanelSettings = MONTHLY
) -> DataFrame:
    """Return one price per symbol and date for stocks and indices, averaging when there are several."""
    return panel.daily_prices(
        panel.aggregate_daily_cells(Market(spark, source).prices(settings))
    )


def completeness_screen(
    spark: SparkSession, source: str, settings: PanelSettings = MONTHLY
) -> DataFrame:
    """Measure each symbol's completeness by both its total and its month-end price counts."""
    market = Market(spark, source)
    return panel.completeness(market.prices(settings), market.month_ends(), settings)


def month_end_price_panel(
    spark: SparkSession, source: str, settings: PanelSettings = MONTHLY
) -> DataFrame:
    """Return the month-end prices used to compute returns, each flagged as observed, forward-filled or missing."""
    market = Market(spark, source)
    month_ends = market.month_ends()
    return panel.align_to_calendar(
        market.month_end_cells(month_ends, settings), month_ends, settings
    )


def extreme_return_screen(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_return: float = MAX_PLAUSIBLE_RETURN,
    database: str | None = None,
) -> DataFrame:
    """Report each series' maximum monthly return, and store the panel without the series that exceed `max_return`."""
    returns = Market(spark, source, database).reusable_returns()
    screened_returns = panel.drop_extreme_series(returns, max_return)
    store(
        screened_returns, target or new_scratch_path(spark), "screened_monthly_returns"
    )
    return panel.max_return_per_symbol(returns, max_return)


def panel_shape_by_stage(
    spark: SparkSession, source: str, settings: PanelSettings = MONTHLY
) -> DataFrame:
    """Count the series, periods, cells and missing values after each stage of the monthly return job."""
    market = Market(spark, source)
    month_ends = market.month_ends()
    cells = checkpoint(panel.aggregate_daily_cells(market.prices(settings)))
    daily_prices = panel.daily_prices(cells)
    filled_prices = checkpoint(
        panel.align_to_calendar(
            panel.aggregate_period_cells(cells, month_ends), month_ends, settings
        )
    )
    returns = panel.simple_returns(filled_prices)

    def select_values(df: DataFrame, value_expr: str) -> DataFrame:
        return df.selectExpr("symbol", "trade_date", f"{value_expr} AS value")

    stages = {
        "daily": select_values(daily_prices, "price"),
        "complete": select_values(
            daily_prices.join(filled_prices.select("symbol").distinct(), "symbol"),
            "price",
        ),
        "aligned": select_values(filled_prices, "if(origin = 'observed', price, NULL)"),
        "filled": select_values(filled_prices, "price"),
        "returns": select_values(returns, "ret"),
        "screened": select_values(panel.drop_extreme_series(returns), "ret"),
    }
    return panel_views.summarize_shapes(stages)


def return_panel_corner(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    n_series: int = 4,
    n_periods: int = 10,
) -> DataFrame:
    """Preview the first `n_periods` periods of the first `n_series` series in the return panel."""
    return panel_views.preview_panel(
        Market(spark, source, database).monthly_returns(), n_series, n_periods
    )


def approx_return_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of all daily returns per month, to help choose outlier thresholds."""
    return sketches.monthly_return_quantiles(
        Market(spark, source).daily_returns(), _QUANTILE_PERCENTS
    )


def _received_since(cutoff: str) -> Column:
    return F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")


def _get_next_cutoff(quotes: DataFrame) -> str:
    """Return the ISO timestamp one microsecond after the latest `received_at`, or an empty string if there is none."""
    next_cutoff = quotes.selectExpr(
        "string(max(received_at) + INTERVAL 1 MICROSECOND)"
    ).first()[0]
    return (next_cutoff or "").replace(" ", "T")
