"""SQL expressions for strict CSV parsing and quoting of individual records.

Spark's `from_csv` silently repairs malformed quoting and drops control characters, so it can neither
identify the lines to quarantine nor return every field verbatim.
"""

_QUOTED_BODY = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_BODY}"|[^",]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_BODY_THEN_COMMA = f'"?+((?<="){_QUOTED_BODY}|[^,]*+)"?,'
_RECORD = r'(?:"[^"]*+"|[^"\n]++)++'


def split_records(text: str) -> str:
    """Split CSV text into records, preserving newlines inside quoted fields."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def split_fields(record: str) -> str:
    """Split a record into fields and strip their enclosing quotes; return null if the quoting is malformed.

    Embedded quotes remain escaped (doubled); use `unescape` to decode them.
    """
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {record} RLIKE r'{_WELL_FORMED}'
            THEN regexp_extract_all(concat({record}, ','), r'{_BODY_THEN_COMMA}', 1)
    END"""


def unescape(field: str) -> str:
    """Unescape the doubled quotes in a CSV field."""
    return f"""replace({field}, '""', '"')"""


def quote(text: str) -> str:
    """Format text as a quoted CSV field, escaping embedded quotes."""
    return f"""concat('"', replace({text}, '"', '""'), '"')"""
