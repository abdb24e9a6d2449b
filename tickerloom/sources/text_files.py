"""Discover CSV files and read them as DataFrames of numbered lines for the import jobs."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.ordering import number_sorted_runs, with_position
from tickerloom.schemas import FILE_METADATA_SCHEMA, to_ddl
from tickerloom.sources.folders import HadoopPath
from tickerloom.workspace import checkpoint

INGESTED_FILE_SCHEMA = {"file_id": "bigint"} | FILE_METADATA_SCHEMA

_GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")


def discover_new_files(
    spark: SparkSession, path: str, ingested_files: DataFrame | None = None
) -> DataFrame:
    """Return an `INGESTED_FILE_SCHEMA` row for each file at `path` that is not in `ingested_files`.

    `path` may be a file, directory or glob. New files, including empty ones, get IDs after the highest
    existing one, ordered by modification time and then path, so later files have higher IDs.
    """
    file_metadata = [
        dict(zip(FILE_METADATA_SCHEMA, file))
        for file in HadoopPath(spark, path).files()
    ]
    arrow_schema = pa.schema(
        zip(FILE_METADATA_SCHEMA, [pa.string(), pa.int64(), pa.int64()])
    )
    new_files = spark.createDataFrame(
        pa.Table.from_pylist(file_metadata, arrow_schema), to_ddl(FILE_METADATA_SCHEMA)
    )
    last_id = 0
    if ingested_files is not None:
        new_files = new_files.subtract(ingested_files.select(*FILE_METADATA_SCHEMA))
        last_id = ingested_files.selectExpr("coalesce(max(file_id), 0)").first()[0]
    numbered_files = with_position(new_files, [], ["modified_millis", "path"])
    return checkpoint(
        numbered_files.selectExpr(
            f"position + {last_id} AS file_id", *FILE_METADATA_SCHEMA
        )
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read `files` from `discover_new_files` as `line_no` and `line_text` plus file metadata. No other file is opened.

    CR, LF and CRLF end a line, and a byte order mark at the start of a file is dropped. Line numbers
    stay correct when large files are read in parallel splits.
    """
    escaped_paths = [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", file.path)
        for file in files.select("path").collect()
    ]
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"
    raw_lines = files.sparkSession.read.text(escaped_paths).selectExpr(
        "value AS line_text", path_expr, "_metadata.file_block_start"
    )
    numbered_lines = number_sorted_runs(
        raw_lines, ["path"], F.col("file_block_start"), files
    )
    return numbered_lines.selectExpr(
        *INGESTED_FILE_SCHEMA, "position AS line_no", "line_text"
    )
