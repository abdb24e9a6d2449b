"""Top-k, row numbering and head/tail operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.operators.skew import fits_broadcast
from tickerloom.operators.stacking import union_with_label
from tickerloom.workspace import checkpoint


def top_k(df: DataFrame, group_cols: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first `k` rows per group by the SQL sort expression `order_by`, with a 1-based `place`.

    Spark also applies the limit before the shuffle (for `k` up to 1000), so each task emits at
    most `k` rows per group regardless of the group's size.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {k}")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values of `order_cols`."""
    return top_k(df, key, ", ".join(f"{column} DESC" for column in order_cols), 1).drop(
        "place"
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, ascending by `order_cols`, and the `group_size`.

    The sort is range partitioned, so a large group spans many tasks. If `group_cols` is empty, all
    rows form one group. Nulls in the group columns are treated as ordinary values.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return number_sorted_runs(sorted_df, group_cols, F.spark_partition_id())


def number_sorted_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    run_id: Column,
    details_df: DataFrame | None = None,
) -> DataFrame:
    """Add `position`, `group_size` and any per-group columns from `details_df` to presorted rows.

    Each group consists of sorted runs ordered by `run_id`, where a run is a block of consecutive
    rows in one partition. The window functions process only one summary row per run.
    """
    helper_cols = {
        "_group": F.struct(F.lit(0), *group_cols),
        "_run": run_id,
        "_serial": F.monotonically_increasing_id(),
    }
    # Checkpoint so that both uses below see the same partitioning and row IDs, even after an executor is lost.
    indexed_df = checkpoint(df.withColumns(helper_cols))
    runs_df = indexed_df.groupBy("_group", "_run").agg(
        *named_columns(length="count(*)", last_serial="max(_serial)")
    )
    offsets_df = runs_df.selectExpr(
        "_group",
        "_run",
        "sum(length) OVER (PARTITION BY _group ORDER BY _run) - last_serial AS _shift",
        "sum(length) OVER (PARTITION BY _group) AS group_size",
    )
    if details_df is not None:
        offsets_df = offsets_df.join(
            details_df.withColumn("_group", helper_cols["_group"]).drop(*group_cols),
            "_group",
        )
    offsets_df = checkpoint(offsets_df)
    can_broadcast = fits_broadcast(offsets_df.selectExpr("to_json(struct(*))"))
    joined_df = indexed_df.join(
        F.broadcast(offsets_df) if can_broadcast else offsets_df, ["_group", "_run"]
    )
    return joined_df.select(
        *df.columns,
        *named_columns(position="_serial + _shift"),
        *offsets_df.drop(*helper_cols, "_shift").columns,
    )


def head_and_tail(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first and last `n` rows by `order_cols` (nulls last), with their `side` and global `row_no`."""
    ascending = [F.asc_nulls_last(column) for column in order_cols]
    descending = [F.desc_nulls_first(column) for column in order_cols]
    head_tail_df = union_with_label(
        {
            "head": df.orderBy(ascending).limit(n),
            "tail": df.orderBy(descending).limit(n),
        },
        "side",
    )
    side_window = Window.partitionBy("side")
    head_row_no = F.row_number().over(side_window.orderBy(ascending))
    tail_row_no = df.selectExpr("count(*) + 1").scalar() - F.row_number().over(
        side_window.orderBy(descending)
    )
    row_no = F.when(F.col("side") == "head", head_row_no).otherwise(tail_row_no)
    return head_tail_df.select("side", row_no.alias("row_no"), *df.columns)


def drop_last(
    df: DataFrame, group_cols: Sequence[str], order_col: str, n: int = 1
) -> DataFrame:
    """Drop the last `n` rows of each group. `group_cols` and `order_col` must form a unique, non-null key."""
    key = [*group_cols, order_col]
    tail_keys_df = checkpoint(
        top_k(df.select(key), group_cols, f"{order_col} DESC", n).select(key)
    )
    return df.join(
        F.broadcast(tail_keys_df) if fits_broadcast(tail_keys_df) else tail_keys_df,
        key,
        "left_anti",
    )
