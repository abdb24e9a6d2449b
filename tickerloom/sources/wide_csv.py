"""Read and write a return panel as a wide CSV table with one row per date and one column per symbol.

The table is split into part files with a bounded number of cells, partitioned by each part's first
line and column. Concatenating the files in path order reproduces the table. Lines are only split
when a single line exceeds the limit, so a small panel is one ordinary CSV file and a task never
has to hold an arbitrarily wide line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.csv_fields import quote, split_fields, split_records, unescape
from tickerloom.operators.ordering import with_position
from tickerloom.operators.panel_views import to_vectors
from tickerloom.sources.inputs import create_literal_df

CELLS_PER_FILE = 250_000

_NULL_MARKER = "NA"
_CELL_SCHEMA = {"line_no": "int", "column_no": "bigint", "text": "string"}


def write(panel: DataFrame, folder: str, cells_per_file: int = CELLS_PER_FILE) -> None:
    """Write the panel to a new directory, with symbols in code point order and dates ascending."""
    series = with_position(
        to_vectors(panel).select("symbol", "dates", "returns"), [], ["symbol"]
    )
    num_columns = series.count() + 1
    lines_per_file = max(1, cells_per_file // num_columns)

    first_column_expr = f"column_no - (column_no - 1) % {cells_per_file}"
    line_chunks = (
        _format_cells(series)
        .groupBy("line_no", *named_columns(first_column=first_column_expr))
        .agg(
            *named_columns(
                text="array_join(sort_array(collect_list(struct(column_no, text))).text, ',')"
            )
        )
    )
    keyed_chunks = line_chunks.selectExpr(
        f"format_string('%06d', line_no - (line_no - 1) % {lines_per_file}) AS line",
        "format_string('%012d', first_column) AS column",
        f"first_column + {cells_per_file} > {num_columns} AS ends_line",
        "line_no",
        "text",
    )
    _write_part_files(
        keyed_chunks.filter("ends_line"), folder, ending="\n", mode="error"
    )
    if num_columns > cells_per_file:
        _write_part_files(
            keyed_chunks.filter("NOT ends_line"), folder, ending=",", mode="append"
        )


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the table's part file paths, relative to `folder`, in concatenation order."""
    return sorted(
        "/".join(path.split("/")[-3:]) for path in spark.read.text(folder).inputFiles()
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read a wide CSV table in long format: (symbol, trade_date, line_no, column_no, ret)."""
    files = spark.read.schema("value string, line bigint, column bigint").text(
        folder, wholetext=True
    )
    records = files.selectExpr(
        "line", "column", f"posexplode({split_records('value')}) AS (nth, record)"
    )
    records = records.selectExpr("line + nth AS line_no", "line", "column", "record")
    fields_expr = split_fields("trim(TRAILING ',' FROM record)")
    header = records.filter("line = 1 AND line_no = 1").selectExpr(
        "column", f"{fields_expr} AS symbols"
    )
    data_rows = records.filter("line_no > 1")
    line_dates = data_rows.filter("column = 1").selectExpr(
        "line_no", "date(substr(record, 2, 10)) AS trade_date"
    )
    labeled_rows = data_rows.join(header, "column").join(
        F.broadcast(line_dates), "line_no"
    )
    parsed_rows = labeled_rows.selectExpr("*", f"{fields_expr} AS texts")
    cells = parsed_rows.selectExpr(
        "*", "posexplode(arrays_zip(symbols, texts)) AS (nth, cell)"
    )
    return cells.filter("column + nth > 1").selectExpr(
        f"{unescape('cell.symbols')} AS symbol",
        "trade_date",
        "line_no",
        "column + nth AS column_no",
        f"double(nullif(cell.texts, '{_NULL_MARKER}')) AS ret",
    )


def _format_cells(series: DataFrame) -> DataFrame:
    """Return the CSV text of every cell with its 1-based `line_no` and `column_no`."""
    values_expr = f"array_prepend(CAST(returns AS array<string>), {quote('symbol')})"
    returns = series.selectExpr(
        "position + 1 AS column_no", f"posexplode({values_expr}) AS (nth, text)"
    )
    dates = series.filter("position = 1").selectExpr("posexplode(dates) AS (nth, day)")
    date_header = create_literal_df(series.sparkSession, [(1, 1, '""')], _CELL_SCHEMA)
    return date_header.union(
        dates.selectExpr("nth + 2", "1", quote("string(day)"))
    ).union(
        returns.selectExpr("nth + 1", "column_no", f"coalesce(text, '{_NULL_MARKER}')")
    )


def _write_part_files(
    line_chunks: DataFrame, folder: str, ending: str, mode: str
) -> None:
    sorted_chunks = line_chunks.repartition("line", "column").sortWithinPartitions(
        "line", "column", "line_no"
    )
    writer = (
        sorted_chunks.select("line", "column", "text")
        .write.mode(mode)
        .partitionBy("line", "column")
    )
    writer.option("maxRecordsPerFile", 0).text(folder, lineSep=ending)
