"""Parsers that convert tables of raw CSV lines (file_id, line_no, line_text) to typed rows.

Each parser returns one row per record. `reason` is null for accepted records. Rejected records
have an error code in `reason` and keep their `line_text` so that they can be quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions import named_columns
from tickerloom.functions.csv_fields import split_fields, unescape
from tickerloom.functions.values import (
    finite,
    is_decimal,
    is_integer,
    to_date,
    to_number,
)
from tickerloom.operators.ordering import drop_last
from tickerloom.operators.skew import fits_broadcast, join_skewed
from tickerloom.workspace import checkpoint

IS_RECORD = "line_no <> 1 AND line_text <> ''"

# Maps each inferred type to a function that builds the SQL to parse a non-missing field.
_TYPE_PARSERS = {
    "integer": lambda field: f"try_cast({field} AS bigint)",
    "number": lambda field: finite(f"try_cast({field} AS double)"),
    "date": lambda field: f"try_cast({field} AS date)",
    "text": unescape,
}


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "line_text")


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Parse listing files: eight string fields, kept verbatim, and an unused ninth field."""
    column_names = list(schemas.LISTING_FILE_SCHEMA)
    column_exprs = {
        name: unescape(_field_sql(index)) for index, name in enumerate(column_names)
    }
    return _parse_records(
        lines.filter(IS_RECORD), len(column_names) + 1, column_exprs, {}
    )


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Parse quote files: a ticker, a date and twelve nullable numeric fields."""
    column_exprs = {
        "ticker": unescape(_field_sql(0)),
        "trade_date": to_date(_field_sql(1)),
    }
    reject_conditions = {
        "ticker": f"ticker IS NULL OR length(ticker) > {schemas.MAX_KEY_LENGTH}",
        "trade_date": "trade_date IS NULL",
    }
    for index, (name, sql_type) in enumerate(
        schemas.QUOTE_NUMERIC_SCHEMA.items(), start=2
    ):
        column_exprs[name] = to_number(_field_sql(index), sql_type)
        reject_conditions[name] = (
            f"{finite(name)} IS NULL AND {_field_sql(index)} IS NOT NULL"
        )
    return _parse_records(
        lines.filter(IS_RECORD), len(column_exprs), column_exprs, reject_conditions
    )


def parse_price_export_lines(lines: DataFrame, n_footer_lines: int = 1) -> DataFrame:
    """Parse price exports (symbol, date, price or NA), skipping the last `n_footer_lines` records of each file."""
    column_exprs = {
        "symbol": unescape(_field_sql(0)),
        "trade_date": to_date(_field_sql(1)),
        "adj_close": to_number(_field_sql(2)),
    }
    reject_conditions = {
        "symbol": "symbol IS NULL",
        "trade_date": "trade_date IS NULL",
        "adj_close": f"{finite('adj_close')} IS NULL AND {_field_sql(2)} <> 'NA'",
    }
    records_df = drop_last(
        lines.filter(IS_RECORD), ["file_id"], "line_no", n_footer_lines
    )
    return _parse_records(
        records_df, len(column_exprs), column_exprs, reject_conditions
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: its column names and the narrowest type that fits all values in each column.

    Values are pre-aggregated by field count before the join with the header, so the lines of a
    large file are never shuffled into a single partition.
    """
    cells_df = _with_fields(lines.filter("line_text <> ''")).selectExpr(
        "file_id", "line_no", "size(fields) AS width", "fields"
    )
    cells_df = cells_df.selectExpr(
        "file_id", "line_no", "width", "posexplode(fields) AS (index, text)"
    )
    type_counts_df = (
        cells_df.filter("line_no <> 1")
        .groupBy("file_id", "width", "index")
        .agg(
            *named_columns(
                n_values="count_if(text NOT IN ('', 'NA'))",
                n_missing="count_if(text IN ('', 'NA'))",
                n_integers=f"count_if({is_integer('text')})",
                n_numbers=f"count_if({is_decimal('text')})",
                n_dates=f"count({to_date('text')})",
            )
        )
    )
    columns_df = cells_df.filter("line_no = 1").join(
        type_counts_df, ["file_id", "width", "index"], "left"
    )
    return columns_df.fillna(0, ["n_values", "n_missing"]).selectExpr(
        "file_id",
        "index + 1 AS column_no",
        f"{unescape('text')} AS column_name",
        """CASE n_values
            WHEN 0 THEN 'empty' WHEN n_integers THEN 'integer' WHEN n_numbers THEN 'number' WHEN n_dates THEN 'date'
            ELSE 'text'
        END AS inferred_type""",
        "n_values",
        "n_missing",
    )


def with_layout(lines: DataFrame) -> DataFrame:
    """Add `fields`, the file's inferred schema (`layout`) and a rejection `reason` to each line.

    Empty lines and valid headers are dropped.
    """
    layout_expr = (
        "sort_array(collect_list(struct(column_no, column_name, inferred_type)))"
    )
    layouts_df = checkpoint(
        infer_column_types(lines)
        .groupBy("file_id")
        .agg(*named_columns(layout=layout_expr))
    )
    lines = lines.filter("line_text <> ''")
    if fits_broadcast(layouts_df.selectExpr("to_json(struct(*))")):
        joined_df = lines.join(F.broadcast(layouts_df), "file_id", "left")
    else:
        joined_df = join_skewed(lines, layouts_df, ["file_id"], "left")
    reason_expr = """CASE
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN layout IS NULL THEN 'no_header'
        WHEN size(fields) <> size(layout) THEN 'wrong_field_count'
    END AS reason"""
    return _with_fields(joined_df.filter("line_no <> 1 OR layout IS NULL")).selectExpr(
        "*", reason_expr
    )


def parse_typed_cells(records: DataFrame) -> DataFrame:
    """Explode the accepted records from `with_layout` into one row per field.

    Each value is stored in the `<type>_value` column for its inferred type.
    """
    cells_df = records.filter("reason IS NULL").selectExpr(
        "file_id", "line_no", "inline(arrays_zip(layout, fields))"
    )
    cells_df = cells_df.selectExpr(
        "file_id", "line_no", "layout.*", f"{_null_if_missing_sql('fields')} AS text"
    )
    column_exprs = (
        f"if(inferred_type = '{dtype}', {parser('text')}, NULL) AS {dtype}_value"
        for dtype, parser in _TYPE_PARSERS.items()
    )
    return cells_df.selectExpr("* EXCEPT (text)", *column_exprs)


def parse_typed_rows(lines: DataFrame) -> DataFrame:
    """Parse a single file into rows of `line_no` followed by the header's columns, cast to their inferred types."""
    columns = infer_column_types(lines).orderBy("column_no").collect()
    column_exprs = (
        _TYPE_PARSERS.get(column.inferred_type, unescape)(
            _null_if_missing_sql(_field_sql(i))
        )
        for i, column in enumerate(columns)
    )
    records_df = _with_fields(lines.filter(IS_RECORD)).filter(
        f"array_size(fields) = {len(columns)}"
    )
    return records_df.selectExpr("line_no", *column_exprs).toDF(
        "line_no", *(column.column_name for column in columns)
    )


def _null_if_missing_sql(field: str) -> str:
    return f"if({field} IN ('', 'NA'), NULL, {field})"


def _field_sql(index: int) -> str:
    return f"get(fields, {index})"


def _evaluate_once_sql(expr: str) -> str:
    """Wrap an expensive expression so it runs once per row, since Spark inlines plain projections into later filters."""
    return f"explode(array({expr}))"


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", f"{_evaluate_once_sql(split_fields('line_text'))} AS fields"
    )


def _parse_records(
    records: DataFrame,
    n_fields: int,
    column_exprs: dict[str, str],
    reject_conditions: dict[str, str],
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN 'bad_{name}'"
        for name, condition in reject_conditions.items()
    )
    reason_expr = f"""CASE
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN size(fields) <> {n_fields} THEN 'wrong_field_count'
        {when_clauses}
    END"""
    fields_df = _with_fields(records).withColumn(
        "fields", F.expr("transform(fields, field -> nullif(field, ''))")
    )
    validated_df = fields_df.select("*", *named_columns(**column_exprs)).selectExpr(
        "*", f"{_evaluate_once_sql(reason_expr)} AS reason"
    )
    return validated_df.selectExpr(
        "* EXCEPT (fields, line_text)",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )
