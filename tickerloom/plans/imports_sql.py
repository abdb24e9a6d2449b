"""DuckDB reference queries for the import jobs."""

from tickerloom.plans.market_sql import (
    DECIMAL_PATTERN,
    SOURCE_PRICES_SQL,
    MONTH_ENDS_SQL,
    with_ctes,
)
from tickerloom.schemas import LISTING_FILE_SCHEMA, QUOTE_NUMERIC_SCHEMA

_FIELD = '("([^"]|"")*"|[^",]*)'


def _split_lines_sql(lines_table: str) -> str:
    """Build SQL that selects well-formed, non-empty CSV lines and adds `f`, the list of their unquoted fields."""
    return f"""
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS f
    FROM {lines_table} WHERE line_text <> '' AND regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*')
    """


def _is_number_sql(text: str, sql_type: str) -> str:
    return f"(regexp_full_match({text}, {DECIMAL_PATTERN}) AND isfinite(try_cast({text} AS {sql_type})))"


def _is_date_sql(text: str) -> str:
    return rf"(regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND coalesce(year(try_cast({text} AS DATE)) > 0, false))"


LISTING_CSV_IMPORT = f"""
SELECT file_id, line_no, stock_mkt_name,
    {", ".join(f"nullif(f[{i}], '') AS {name}" for i, name in enumerate(LISTING_FILE_SCHEMA, 1))}
FROM ({_split_lines_sql("listing_lines")}) WHERE line_no <> 1 AND len(f) = 9
"""

_NUMBER_FIELDS = [
    (f"f[{i}]", name, sql_type)
    for i, (name, sql_type) in enumerate(QUOTE_NUMERIC_SCHEMA.items(), 3)
]

QUOTE_CSV_IMPORT = f"""
SELECT file_id, line_no, f[1] AS ticker, try_cast(f[2] AS DATE) AS trade_date,
    {", ".join(f"try_cast({field} AS {sql_type}) AS {name}" for field, name, sql_type in _NUMBER_FIELDS)}
FROM ({_split_lines_sql("quote_lines")})
WHERE line_no <> 1 AND len(f) = 14 AND length(f[1]) BETWEEN 1 AND 16 AND {_is_date_sql("f[2]")}
    AND {" AND ".join(f"({field} = '' OR {_is_number_sql(field, sql_type)})" for field, _, sql_type in _NUMBER_FIELDS)}
"""

PRICE_EXPORT_IMPORT = f"""
WITH body AS (
    SELECT * FROM price_export_lines WHERE line_no <> 1 AND line_text <> ''
    QUALIFY line_no < max(line_no) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no, f[1] AS symbol, try_cast(f[2] AS DATE) AS trade_date, try_cast(f[3] AS DOUBLE) AS adj_close
FROM ({_split_lines_sql("body")})
WHERE len(f) = 3 AND f[1] <> '' AND {_is_date_sql("f[2]")} AND (f[3] IN ('', 'NA') OR {_is_number_sql("f[3]", "double")})
"""


def _join_headers_sql(lines_table: str) -> str:
    """Build SQL that joins each header to its column's values; `v` is the value, or NULL if it is empty or 'NA'."""
    return f"""
    WITH cells AS (
        SELECT file_id, line_no, len(f) AS width, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS cell
        FROM ({_split_lines_sql(lines_table)})
    )
    SELECT h.file_id, r.line_no, h.column_no, h.cell AS column_name, r.cell, nullif(nullif(r.cell, ''), 'NA') AS v
    FROM cells h LEFT JOIN cells r
        ON r.file_id = h.file_id AND r.width = h.width AND r.column_no = h.column_no AND r.line_no <> 1
    WHERE h.line_no = 1
    """


_COLUMN_TYPES = f"""
SELECT file_id, column_no, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(v, {DECIMAL_PATTERN})) THEN 'number'
        WHEN bool_and(v IS NULL OR {_is_date_sql("v")}) THEN 'date' ELSE 'text' END AS inferred_type,
    count(v) AS n_values, count(cell) - count(v) AS n_missing
FROM paired GROUP BY file_id, column_no, column_name
"""

CSV_COLUMN_TYPES = with_ctes(_COLUMN_TYPES, paired=_join_headers_sql("quote_lines"))

_TYPED_CELLS = f"""
SELECT file_id, line_no, column_no, column_name, inferred_type,
    CASE WHEN inferred_type = 'integer' THEN try_cast(v AS BIGINT) END AS integer_value,
    CASE WHEN inferred_type = 'number' AND {_is_number_sql("v", "double")} THEN try_cast(v AS DOUBLE) END AS number_value,
    CASE WHEN inferred_type = 'date' THEN try_cast(v AS DATE) END AS date_value,
    CASE WHEN inferred_type = 'text' THEN v END AS text_value
FROM paired JOIN ({_COLUMN_TYPES}) USING (file_id, column_no, column_name) WHERE line_no IS NOT NULL
"""

CSV_INFERRED_IMPORT = " UNION ALL ".join(
    f"SELECT '{lines_table}' AS source_table, * FROM ({with_ctes(_TYPED_CELLS, paired=_join_headers_sql(lines_table))})"
    for lines_table in ("price_export_lines", "quote_lines", "listing_lines")
)

DATABASE_PRICE_EXTRACT = f"SELECT *, trade_date IN ({MONTH_ENDS_SQL}) AS is_month_end FROM ({SOURCE_PRICES_SQL})"
