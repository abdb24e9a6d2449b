"""DataFrame helpers shared by the operators: input normalisation, intermediate tables and lookup joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.skew import MAX_BROADCAST_BYTES, join_skewed
from tickerloom.workspace import new_scratch_path

_BYTES_PER_HASHED_ROW = 32
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_columns` to avoid name collisions with internal columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        to_valid_text().alias("text"),
        *extra_columns,
    )


def doc_key() -> Column:
    """Build a non-null document join key. Its text hash distinguishes different texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(to_valid_text()).alias("text_hash"),
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select `doc_key` as `doc` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `rows` as Parquet and read them back, by default in shared storage so they survive executor loss.

    Shuffle files are no longer needed once the table is written, so Spark is set to clean them up immediately.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


class ScratchTables:
    """Manages intermediate tables in a dedicated scratch directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = count()

    def stored(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as a scratch table that remains readable until `discard` is called."""
        return stored(rows, f"{self._folder}/table-{next(self._numbers)}")

    def stored_in_turn(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Materialise `dfs` as one table, writing them sequentially so their shuffle files do not accumulate."""
        folder = f"{self._folder}/table-{next(self._numbers)}"
        for i, df in enumerate(dfs):
            stored(df, f"{folder}/turn-{i}")
        return (
            self._spark.read.schema(dfs[0].schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )

    def discard(self) -> None:
        """Delete all tables written by this instance."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield a `ScratchTables` and delete its tables on exit. Results used afterwards must not depend on them."""
    scratch = ScratchTables(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` and check whether its estimated hash table size is within `MAX_BROADCAST_BYTES`.

    Supports numeric, string and binary columns, and arrays or structs of numbers.
    """

    def column_size_expr(name: str, sql_type: str) -> str:
        if sql_type in ("string", "binary"):
            return f"16 + coalesce(octet_length({name}), 0)"
        if sql_type.startswith("array"):
            return f"24 + 8 * coalesce(array_size({name}), 0)"
        return str(16 + 8 * sql_type.count(":") if sql_type.startswith("struct") else 8)

    row_bytes = " + ".join(
        [
            str(_BYTES_PER_HASHED_ROW),
            *(column_size_expr(*column) for column in table.dtypes),
        ]
    )
    return (
        table.selectExpr(f"sum({row_bytes})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    salt: str = "*",
) -> DataFrame:
    """Inner or left join to a materialised table: broadcast it if small enough, otherwise shuffle and salt hot keys."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(key), how)
    return join_skewed(rows, table, key, how, salt=salt)


def join_doc_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join to a materialised results table on `doc`.

    Only duplicate documents share this key, and adaptive query execution handles any resulting skew.
    """
    return rows.join(
        F.broadcast(results) if fits_broadcast(results) else results, "doc", "left"
    )
