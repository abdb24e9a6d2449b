"""Readers for source tables, each a Parquet file or directory named `<name>.parquet` under a common root."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.sources.folders import HadoopPath


def read_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(schemas.SOURCE_SCHEMAS[name])).parquet(
        get_source_path(source, name)
    )


def stream_source(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream, in arrival order."""
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{source}/{{{name}}}.parquet"
    reader = spark.readStream.schema(schemas.to_ddl(schemas.SOURCE_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def list_source_files(spark: SparkSession, source: str, *names: str) -> DataFrame:
    """List the path, size and modification time of each file in the named source tables, without opening any."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([get_source_path(source, name) for name in names])
    # Spark partitions the scan by file size, but one task is enough for the metadata it has already listed.
    return files.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified_millis"
    ).coalesce(1)


def compute_source_fingerprint(spark: SparkSession, source: str, *names: str) -> str:
    """Compute a fingerprint that changes whenever a file in the named source tables is added, removed or rewritten."""
    return (
        list_source_files(spark, source, *names)
        .selectExpr("concat_ws(' ', count(*), bit_xor(xxhash64(*)))")
        .first()[0]
    )


def read_source_files(
    spark: SparkSession, source: str, name: str, files: DataFrame
) -> DataFrame | None:
    """Read at least the rows in `files`, as listed by `list_source_files`, or return None if `files` is empty.

    Pruning uses their min/max modification time and size: Spark skips files outside these ranges without opening them.
    """
    bounds = files.selectExpr(
        "min(modified_millis)", "max(modified_millis)", "min(length)", "max(length)"
    ).first()
    if bounds[0] is None:
        return None
    time_bounds = (F.timestamp_millis(F.lit(millis)) for millis in bounds[:2])
    df = read_source(spark, source, name).filter(
        F.col("_metadata.file_modification_time").between(*time_bounds)
    )
    return df.filter(F.col("_metadata.file_size").between(*bounds[2:]))


def get_source_size_bytes(spark: SparkSession, source: str, name: str) -> int:
    """Return the on-disk size of a source table in bytes."""
    return HadoopPath(spark, get_source_path(source, name)).size()


def get_source_path(source: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{source}/{name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so that reading it needs no Python worker."""
    records_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    return spark.sql(
        f"SELECT inline(from_json(?, 'array<struct<{schemas.to_ddl(schema)}>>'))",
        [records_json],
    )
