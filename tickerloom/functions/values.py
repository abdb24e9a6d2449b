"""SQL expressions for strict parsing of numbers and dates. Invalid input yields null."""

import string

# Full-match patterns for ASCII numbers and ISO dates.
_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Dollar multiplier for each market cap suffix.
_CAP_UNITS = {"B": "1e9", "M": "1e6"}


def finite(number: str) -> str:
    """Replace NaN and infinite values with null, preserving the data type."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only, avoiding the seconds `lower` spends building Unicode tables in each JVM."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def is_integer(text: str) -> str:
    """Check whether the text is an optionally signed integer short enough to always fit in 64 bits."""
    return f"({text} RLIKE r'{_INTEGER}')"


def is_decimal(text: str) -> str:
    """Check whether the entire text is a decimal number with an optional sign and exponent."""
    return f"({text} RLIKE r'{_DECIMAL}')"


def to_number(text: str, sql_type: str = "double") -> str:
    """Parse a decimal number; values that overflow `sql_type` become infinite.

    A plain cast would also accept surrounding whitespace, `NaN`, hexadecimal and suffixes such as `1f`.
    """
    return f"if({is_decimal(text)}, try_cast({text} AS {sql_type}), NULL)"


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return f"if({text} RLIKE r'{_ISO_DATE}', try_cast({text} AS date), NULL)"


def market_cap_usd(text: str) -> str:
    """Parse a market cap such as `$1.5B` or `$250M` into dollars. The first character is skipped, not validated."""
    amount = to_number(f"substring({text}, 2, length({text}) - 2)")
    when_clauses = " ".join(
        f"WHEN '{suffix}' THEN {multiplier}"
        for suffix, multiplier in _CAP_UNITS.items()
    )
    return finite(f"{amount} * CASE right({text}, 1) {when_clauses} END")
