"""Join and grouping helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns

ROWS_PER_SLICE = 2_000
MAX_HOT_KEYS = 10_000
MAX_LISTED_VALUES = 10_000
MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_HASHED_KEY = 48


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    salt: str = "*",
) -> DataFrame:
    """Inner or left join mostly distinct `rows`, which may have hot keys, to a `lookup` with few rows per key.

    Each hot key's rows are salted into slices, and only the lookup rows for hot keys are replicated.
    The broadcast list of hot keys is capped at `MAX_HOT_KEYS` entries; a key beyond the cap has
    less than 1 / `MAX_HOT_KEYS` of the rows and is joined unsalted. The salt is a hash of the
    whole row, or of the `salt` columns, so it is deterministic across task retries.
    """
    key = list(key)
    slice_counts = rows.groupBy(key).agg(
        *named_columns(_slices=f"ceil(count(*) / {rows_per_slice})")
    )
    hot_keys = F.broadcast(
        slice_counts.filter("_slices > 1")
        .orderBy(F.desc("_slices"), *key)
        .limit(MAX_HOT_KEYS)
    )
    salted = rows.join(hot_keys, key, "left").selectExpr(
        "*", f"pmod(xxhash64({salt}), coalesce(_slices, 1)) AS _slice"
    )
    replicated = lookup.join(hot_keys, key, "left").selectExpr(
        "*", "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*key, "_slice"], how)
        .drop("_slice")
    )


def collect_distinct_if_small(
    rows: DataFrame, column: str, at_most: int = MAX_LISTED_VALUES
) -> list | None:
    """Collect the sorted distinct values of a non-null column, or return None if there are more than `at_most` rows."""
    values = [row[0] for row in rows.select(column).take(at_most + 1)]
    return sorted(set(values)) if len(values) <= at_most else None


def with_membership(
    rows: DataFrame,
    members: DataFrame,
    column: str,
    flag: str,
    max_listed: int = MAX_LISTED_VALUES,
) -> DataFrame:
    """Add a boolean `flag` for whether the value of `column`, which may be skewed, occurs in `members`.

    Uses an IN list if `members` has at most `max_listed` rows, and a salted join otherwise.
    """
    values = collect_distinct_if_small(members, column, max_listed)
    if values is not None:
        return rows.withColumn(flag, F.col(column).isin(values).eqNullSafe(True))
    lookup = members.select(column).distinct().withColumn(flag, F.lit(True))
    return (
        join_skewed(rows, lookup, [column], "left")
        .fillna({flag: False})
        .select(*rows.columns, flag)
    )


def split_into_blocks(
    rows: DataFrame, group_columns: Sequence[str], hash_column: str, block_size: int
) -> DataFrame:
    """Hash each group into `n_blocks` blocks of about `block_size` rows and add each row's `block`."""
    block_counts = rows.groupBy(*group_columns).agg(
        *named_columns(n_blocks=f"int(ceil(count(*) / {block_size}))")
    )
    oversized = block_counts.filter("n_blocks > 1")
    if oversized.isEmpty():
        return rows.selectExpr("*", "1 AS n_blocks", "0 AS block")
    with_block_counts = join_skewed(rows, oversized, group_columns, "left").fillna(
        {"n_blocks": 1}
    )
    return with_block_counts.selectExpr(
        "*", f"int(pmod(xxhash64({hash_column}), n_blocks)) AS block"
    )


def fits_broadcast(keys: DataFrame) -> bool:
    """Check whether the estimated hash table size of `keys` is within `MAX_BROADCAST_BYTES`. Evaluates eagerly."""
    size_bytes = keys.selectExpr(
        f"sum(octet_length(concat_ws('', *)) + {_BYTES_PER_HASHED_KEY})"
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_prefilter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose `key` is not in `lookup` without a shuffle, if the lookup keys are small enough to broadcast.

    Otherwise all rows are returned. This is only an optimization: callers must still join `lookup`
    afterwards, once they have reduced hot keys to a bounded number of rows.
    """
    keys = lookup.select(*key)
    return (
        rows.join(F.broadcast(keys), list(key), "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by `key` across all shuffle partitions, for compute-heavy work on small inputs.

    Adaptive query execution would otherwise coalesce a small input into a single partition.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
