"""State tables for updating the monthly panel incrementally, without rescanning historical quotes.

Two tables are updated in order: the distinct prices ingested so far, then their counts and sums per symbol
and month end. A batch reads only its own months from the first and its own symbols from the second.
Each table is committed with its batch number, so a lagging table can catch up after an interrupted run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import panel
from tickerloom.operators.calendar import Periods
from tickerloom.operators.panel import PanelSettings
from tickerloom.operators.skew import broadcast_prefilter
from tickerloom.schemas import PANEL_KEY_SCHEMA, PRICE_SCHEMA
from tickerloom.sources.tables import Table
from tickerloom.workspace import checkpoint

# Use a struct as a null-safe join key, so null prices compare as equal.
_PRICE_STRUCT_SQL = f"struct({', '.join(PRICE_SCHEMA)})"


@dataclass(frozen=True)
class PriceHistory:
    """Ingested prices (`seen`) and their aggregates (`cells`) for a panel with the given periods and settings."""

    seen: Table
    cells: Table
    periods: Periods
    settings: PanelSettings

    @property
    def batch(self) -> int:
        """The number of the last ingested batch."""
        return self.seen.properties.get("batch", 0)

    def restart(self, prices_df: DataFrame, batch: int, **properties) -> None:
        """Overwrite the history with `prices_df`. Manual prices from the settings are added during aggregation."""
        self.seen.replace(
            prices_df.distinct(), batch=batch, first_batch=batch, **properties
        )

    def add(self, prices_df: DataFrame, batch: int, **properties) -> None:
        """Append the prices that have not already been ingested."""
        self._update_cells()
        prices_df = checkpoint(prices_df.distinct())
        existing_df = broadcast_prefilter(
            self.seen.read_near(prices_df), prices_df, PANEL_KEY_SCHEMA
        ).selectExpr(f"{_PRICE_STRUCT_SQL} AS known")
        self.seen.append(
            prices_df.join(
                existing_df, F.expr(f"{_PRICE_STRUCT_SQL} = known"), "left_anti"
            ),
            batch=batch,
            **properties,
        )

    def changed_returns(self, returns_table: Table) -> DataFrame:
        """Return the changes needed to bring a stored panel up to date.

        If the panel is one batch behind and that batch was not a restart, only the batch's symbols are compared.
        """
        self._update_cells()
        if returns_table.properties.get("batch") == self.batch:
            return panel.changed_returns(
                returns_table.read().limit(0), returns_table.read().limit(0)
            )
        if (
            returns_table.properties.get("batch") == self.batch - 1
            and not self._has_restarted
        ):
            symbols_df = checkpoint(
                self.cells.read_last_write().select("symbol").distinct()
            )
            cells_df, existing_df = (
                t.read_near(symbols_df).join(symbols_df, "symbol", "left_semi")
                for t in (self.cells, returns_table)
            )
        else:
            cells_df = self.cells.read()
            existing_df = returns_table.read()
        return panel.changed_returns(
            existing_df, panel.build_return_panel(cells_df, self.periods, self.settings)
        )

    @property
    def _has_restarted(self) -> bool:
        return self.batch == self.seen.properties.get("first_batch")

    def _update_cells(self) -> None:
        if self.cells.properties.get("batch") == self.batch:
            return
        new_prices_df = self.seen.read_last_write()
        if self._has_restarted:
            initial_cells_df = panel.aggregate_period_cells(
                panel.with_manual_prices(new_prices_df, self.settings), self.periods
            )
            self.cells.replace(initial_cells_df, batch=self.batch)
        else:
            new_cells_df = checkpoint(
                panel.aggregate_period_cells(new_prices_df, self.periods)
            )
            existing_df = self.cells.read_near(new_cells_df).join(
                new_cells_df, list(self.cells.spec.key), "left_semi"
            )
            self.cells.upsert(
                panel.merge_cells(existing_df, new_cells_df), batch=self.batch
            )
