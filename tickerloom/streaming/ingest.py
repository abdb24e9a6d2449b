"""Streaming jobs for quote file ingestion and quote arrival monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog
from tickerloom.functions import named_columns
from tickerloom.functions.values import finite
from tickerloom.operators import csv_import
from tickerloom.sources.tables import Table
from tickerloom.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    TriggerConfig,
    is_batch_pending,
)
from tickerloom.workspace import cached, new_scratch_path


def stream_quote_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Ingest quote file lines exactly once as they arrive and return the ledger of per-file line counts."""
    target = target or new_scratch_path(spark)
    pace.run(
        pace.read(spark, source, "quote_lines"),
        partial(ingest_lines, target=target),
        target,
        "quote_file_ingest",
    )
    return catalog.LIVE_FILE_LEDGER.at(spark, target).read()


def ingest_lines(lines: DataFrame, batch_id: int, target: str) -> None:
    """Append a micro-batch's accepted and quarantined lines to their tables and update the ledger."""
    spark = lines.sparkSession
    with cached(csv_import.parse_quote_lines(lines)) as parsed:
        for spec, rows in (
            (catalog.LIVE_IMPORTED_QUOTES, parsed.filter("reason IS NULL")),
            (catalog.LIVE_LINE_QUARANTINE, parsed.filter("reason IS NOT NULL")),
        ):
            if is_batch_pending(table := spec.at(spark, target), batch_id):
                table.append(rows, batch=batch_id)

        if is_batch_pending(
            ledger := catalog.LIVE_FILE_LEDGER.at(spark, target), batch_id
        ):
            # Start n_skipped at the line count, then subtract one per accepted or quarantined record.
            line_counts = lines.groupBy("file_id").agg(
                *named_columns(n_lines="count(*)", n_skipped="count(*)")
            )
            record_metrics = parsed.selectExpr(
                "file_id",
                "-1 AS n_skipped",
                "int(reason IS NULL) AS n_accepted",
                "int(reason IS NOT NULL) AS n_quarantined",
                "if(reason IS NULL, trade_date, NULL) AS first_date",
                "if(reason IS NULL, trade_date, NULL) AS last_date",
            )
            ledger.upsert(
                _merge_aggregates(
                    ledger,
                    line_counts,
                    record_metrics,
                    first_date="min",
                    last_date="max",
                ),
                batch=batch_id,
            )


def stream_arrival_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count deliveries, re-sent duplicates, late bars and missing prices per arrival date."""
    target = target or new_scratch_path(spark)
    arrivals = pace.read(spark, source, "eod_quotes").selectExpr(
        "date(received_at) AS received_date",
        "quote_id",
        "datediff(date(received_at), trade_date) AS delay",
        f"{finite('adj_close')} IS NULL AS is_unpriced",
    )
    pace.run(
        arrivals, partial(count_arrivals, target=target), target, "arrival_monitor"
    )
    return catalog.LIVE_ARRIVALS.at(spark, target).read()


def count_arrivals(arrivals: DataFrame, batch_id: int, target: str) -> None:
    """Append a micro-batch's previously unseen deliveries, then update the daily metrics.

    A duplicate has the same arrival time as its original, so deduplication only looks up the batch's dates.
    """
    deliveries_table = catalog.LIVE_DELIVERIES.at(arrivals.sparkSession, target)
    if is_batch_pending(deliveries_table, batch_id):
        deliveries_table.append(
            arrivals.distinct().join(
                deliveries_table.read_near(arrivals), "quote_id", "left_anti"
            ),
            batch=batch_id,
        )

    metrics_table = catalog.LIVE_ARRIVALS.at(arrivals.sparkSession, target)
    if is_batch_pending(metrics_table, batch_id):
        # Start n_resent at the row count, then subtract one per new delivery.
        row_counts = arrivals.groupBy("received_date").agg(
            *named_columns(n_resent="count(*)")
        )
        delivery_metrics = deliveries_table.read_last_write().selectExpr(
            "received_date",
            "1 AS n_deliveries",
            "-1 AS n_resent",
            "int(delay > 1) AS n_late",
            "delay AS max_delay_days",
            "int(is_unpriced) AS n_unpriced",
        )
        metrics_table.upsert(
            _merge_aggregates(
                metrics_table, row_counts, delivery_metrics, max_delay_days="max"
            ),
            batch=batch_id,
        )


def _merge_aggregates(
    table: Table,
    batch_counts: DataFrame,
    record_metrics: DataFrame,
    **agg_overrides: str,
) -> DataFrame:
    """Merge `batch_counts` and `record_metrics` with the stored aggregates for the keys in `batch_counts`.

    Columns are summed unless `agg_overrides` specifies a different aggregate function.
    """
    key_columns = list(table.spec.key)
    combined = table.read().join(batch_counts, key_columns, "left_semi")
    for increments in (batch_counts, record_metrics):
        combined = combined.unionByName(increments, allowMissingColumns=True)
    agg_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in table.spec.schema
        if name not in key_columns
    }
    agg_exprs |= {
        name: f"{function}({name})" for name, function in agg_overrides.items()
    }
    return combined.groupBy(key_columns).agg(*named_columns(**agg_exprs))
