"""Tests for CSV quoting against a character-by-character reference parser, on all short strings of edge-case characters."""

import itertools

from tests.support import create_df
from tickerloom.functions.csv_fields import quote, split_fields, unescape

# Synthetic inputs covering quotes, delimiters and characters that lenient parsers drop or treat as escapes.
TEXTS = [
    "".join(chars)
    for length in range(6)
    for chars in itertools.product('",a \\\n\x00', repeat=length)
]


def reference_parse_record(record: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in record:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def parse_with_spark(spark, record_expr: str) -> dict:
    texts_df = create_df(spark, {"text": "string"}, zip(TEXTS))
    return dict(
        texts_df.selectExpr(
            "text",
            f"transform({split_fields(record_expr)}, field -> {unescape('field')})",
        ).collect()
    )


def test_split_fields_matches_reference_parser(spark):
    assert parse_with_spark(spark, "text") == {
        text: reference_parse_record(text) for text in TEXTS
    }


def test_quoted_text_round_trips(spark):
    assert parse_with_spark(
        spark, f"concat_ws(',', {quote('text')}, {quote('text')})"
    ) == {text: [text] * 2 for text in TEXTS}
