"""Streaming job that maintains the monthly return panel from a `PriceHistory` without rescanning daily quotes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog, schemas
from tickerloom.operators import panel
from tickerloom.operators.calendar import Periods
from tickerloom.operators.panel import MONTHLY, PanelSettings
from tickerloom.plans.market import Market
from tickerloom.plans.price_history import PriceHistory
from tickerloom.sources.inputs import create_literal_df
from tickerloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    is_batch_pending,
)
from tickerloom.workspace import new_scratch_path

_BEFORE_FIRST_BATCH = -1


def stream_monthly_returns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    settings: PanelSettings = MONTHLY,
) -> DataFrame:
    """Maintain the monthly return panel as quotes, late rows and restatements arrive."""
    target = target or new_scratch_path(spark)
    market = Market(spark, source)
    live_panel = StreamingPanel(
        target, market.raw("eod_indices"), market.month_ends(), settings
    )
    pace.run(
        panel.select_prices(pace.read(spark, source, "eod_quotes"), settings),
        live_panel.take_in,
        target,
        "monthly_returns",
    )
    if not catalog.LIVE_MONTHLY_RETURNS.at(spark, target).exists:
        live_panel.take_in(
            create_literal_df(spark, [], schemas.PRICE_SCHEMA), _BEFORE_FIRST_BATCH
        )
    return catalog.LIVE_MONTHLY_RETURNS.at(spark, target).read()


@dataclass(frozen=True)
class StreamingPanel:
    """Maintains the panel's tables in `target`. Indices and added prices are loaded with the first micro-batch."""

    target: str
    indices: DataFrame
    periods: Periods
    settings: PanelSettings

    def take_in(self, prices: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of prices to the price, price cell and monthly return tables."""
        prices_table, cells_table, returns_table = (
            spec.at(prices.sparkSession, self.target)
            for spec in (
                catalog.LIVE_PRICES,
                catalog.LIVE_PRICE_CELLS,
                catalog.LIVE_MONTHLY_RETURNS,
            )
        )
        config_signature = f"{self.settings}; {' '.join(map(str, self.periods.dates))}"
        if prices_table.exists and prices_table.properties["basis"] != config_signature:
            raise ValueError(
                f"The live panel in {self.target} was started with other settings or month ends."
            )
        history = PriceHistory(prices_table, cells_table, self.periods, self.settings)
        if not prices_table.exists:
            history.restart(
                prices.union(panel.select_prices(self.indices, self.settings)),
                batch_id,
                basis=config_signature,
            )
        elif is_batch_pending(prices_table, batch_id):
            history.add(prices, batch_id)
        if is_batch_pending(returns_table, batch_id):
            changes = history.changed_returns(returns_table).withColumnRenamed(
                "new_ret", "ret"
            )
            returns_table.upsert(
                changes, delete_where="outcome = 'removed'", batch=batch_id
            )
