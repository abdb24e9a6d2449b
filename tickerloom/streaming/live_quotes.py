"""Streaming jobs that maintain each ticker's latest quote, the null-sector table and return alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog
from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators import quotes
from tickerloom.operators.panel import MAX_PLAUSIBLE_RETURN
from tickerloom.operators.skew import broadcast_prefilter
from tickerloom.plans.market import NASDAQ, Market
from tickerloom.schemas import ARRIVAL_ORDER_SCHEMA, QUOTE_KEY_SCHEMA
from tickerloom.sources.tables import Table
from tickerloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    is_batch_pending,
)
from tickerloom.workspace import checkpoint, new_scratch_path

_DELIVERY = f"struct({', '.join(ARRIVAL_ORDER_SCHEMA)})"
_CLOSE = "struct(trade_date, adj_close)"
_MONTH = "trunc(trade_date, 'month') AS month"


def stream_latest_quotes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain each ticker's date range and latest bar as new bars, corrections and late rows arrive.

    State is limited to one row per ticker, so this uses a streaming aggregation.
    """
    target = target or new_scratch_path(spark)
    ticker_aggregates = (
        pace.read(spark, source, "eod_quotes")
        .groupBy("ticker")
        .agg(
            *named_columns(
                first_date="min(trade_date)",
                bar="max(struct(trade_date, received_at, quote_id, adj_close))",
            )
        )
    )
    latest_quotes = ticker_aggregates.selectExpr(
        "ticker",
        "first_date",
        "bar.trade_date AS last_date",
        "bar.quote_id",
        f"{finite('bar.adj_close')} AS adj_close",
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        catalog.LIVE_BOARD.at(spark, target).upsert(updates, batch=batch_id)

    pace.run(latest_quotes, upsert_batch, target, "latest_quotes")
    return catalog.LIVE_BOARD.at(spark, target).read()


def stream_null_sector_quotes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain quotes for NASDAQ companies with a null sector, enriched from the company list."""
    target = target or new_scratch_path(spark)
    companies = quotes.select_null_sector_companies(
        Market(spark, source, target).companies(), NASDAQ
    )
    on_batch = partial(upsert_enriched, companies=companies, target=target)
    pace.run(
        pace.read(spark, source, "eod_quotes"), on_batch, target, "null_sector_quotes"
    )
    return catalog.LIVE_NULL_SECTOR_QUOTES.at(spark, target).read().drop("received_at")


def upsert_enriched(
    deliveries: DataFrame, batch_id: int, companies: DataFrame, target: str
) -> None:
    """Deduplicate, enrich and upsert a micro-batch's bars for the given companies."""
    latest_deliveries = quotes.get_latest_deliveries(
        broadcast_prefilter(deliveries, companies, ["ticker"])
    )
    bars = quotes.enrich_quotes(latest_deliveries, companies, *ARRIVAL_ORDER_SCHEMA)
    _upsert_if_newer(
        catalog.LIVE_NULL_SECTOR_QUOTES.at(deliveries.sparkSession, target),
        bars,
        batch_id,
    )


def stream_extreme_return_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
    max_return: float = MAX_PLAUSIBLE_RETURN,
) -> DataFrame:
    """Alert on close-to-close returns above `max_return`, retracting alerts that later data invalidates."""
    target = target or new_scratch_path(spark)
    closes = pace.read(spark, source, "eod_quotes").select(*catalog.LIVE_CLOSES.schema)
    pace.run(
        closes,
        partial(update_alerts, target=target, max_return=max_return),
        target,
        "extreme_return_alerts",
    )
    return catalog.LIVE_ALERTS.at(spark, target).read()


def update_alerts(
    deliveries: DataFrame, batch_id: int, target: str, max_return: float
) -> None:
    """Upsert a micro-batch into the closes table, then insert, update and delete alerts.

    Only the months changed by the batch are reread. From a ticker's other months, however distant, only
    the first and last valid close of each is needed, so these boundaries are stored in a separate table.
    """
    closes_table, boundaries_table, alerts_table = (
        spec.at(deliveries.sparkSession, target)
        for spec in (catalog.LIVE_CLOSES, catalog.LIVE_MONTH_EDGES, catalog.LIVE_ALERTS)
    )
    _upsert_if_newer(closes_table, quotes.get_latest_deliveries(deliveries), batch_id)
    if not is_batch_pending(alerts_table, batch_id):
        return
    join_keys = list(boundaries_table.spec.key)
    changed_months = checkpoint(
        closes_table.read_last_write().selectExpr("ticker", _MONTH).distinct()
    )
    valid_closes = closes_table.read_near(
        changed_months.withColumnRenamed("month", "trade_date")
    ).filter("adj_close > 0")
    daily_closes = checkpoint(
        valid_closes.selectExpr(*QUOTE_KEY_SCHEMA, "adj_close", _MONTH).join(
            changed_months, join_keys, "left_semi"
        )
    )
    if is_batch_pending(boundaries_table, batch_id):
        boundaries = daily_closes.groupBy(join_keys).agg(
            *named_columns(opening=f"min({_CLOSE})", closing=f"max({_CLOSE})")
        )
        boundaries_table.upsert(
            changed_months.join(boundaries, join_keys, "left"),
            delete_where="opening IS NULL",
            batch=batch_id,
        )

    def filter_affected(returns: DataFrame) -> DataFrame:
        """Keep returns that fall in a changed month or cross a month boundary."""
        flagged = returns.selectExpr("*", _MONTH).join(
            changed_months.selectExpr("*", "true AS is_touched"), join_keys, "left"
        )
        return flagged.filter("is_touched OR previous_date < month").select(
            returns.columns
        )

    other_months = (
        boundaries_table.read_near(changed_months)
        .join(changed_months, "ticker", "left_semi")
        .join(changed_months, join_keys, "left_anti")
    )
    prices = daily_closes.drop("month").union(
        other_months.selectExpr(
            "ticker", "inline(array_distinct(array(opening, closing)))"
        )
    )
    recomputed = filter_affected(quotes.extreme_returns(prices, max_return))
    existing = filter_affected(
        alerts_table.read_near(changed_months).join(
            changed_months, "ticker", "left_semi"
        )
    )
    existing = existing.selectExpr(
        *QUOTE_KEY_SCHEMA, "struct(previous_date, ret) AS standing"
    )
    changes = recomputed.join(existing, list(QUOTE_KEY_SCHEMA), "full").filter(
        "standing IS DISTINCT FROM struct(previous_date, ret)"
    )
    alerts_table.upsert(changes, delete_where="ret IS NULL", batch=batch_id)


def _upsert_if_newer(table: Table, bars: DataFrame, batch_id: int) -> None:
    """Upsert bars that have a new key or arrived after the stored bar with the same key."""
    if not table.exists:
        table.upsert(bars, batch=batch_id)
    elif is_batch_pending(table, batch_id):
        bars = checkpoint(bars)
        stored = broadcast_prefilter(
            table.read_near(bars), bars, QUOTE_KEY_SCHEMA
        ).selectExpr(*QUOTE_KEY_SCHEMA, f"{_DELIVERY} AS stored")
        newer_bars = bars.join(stored, list(QUOTE_KEY_SCHEMA), "left").filter(
            f"stored IS NULL OR {_DELIVERY} > stored"
        )
        table.upsert(newer_bars, batch=batch_id)
