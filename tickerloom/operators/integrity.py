"""Key, not-null and length constraints. Parquet enforces none, so they are checked by queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerloom.functions import named_columns


class IntegrityError(Exception):
    """Raised when rows violate a constraint of their target table."""


@dataclass(frozen=True)
class ColumnRule:
    """Maximum length (in code points) and optional not-null constraint for a string column."""

    column: str
    max_length: int
    required: bool = False

    @property
    def problem(self) -> str:
        """SQL expression that evaluates to 'null' or 'too_long' for a violation, and to NULL otherwise."""
        null_case = f"WHEN {self.column} IS NULL THEN 'null'" if self.required else ""
        return f"CASE {null_case} WHEN length({self.column}) > {self.max_length} THEN 'too_long' END"


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `n_rows` and `problem`."""
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    violations_df = (
        rows.groupBy(*key)
        .agg(*named_columns(n_rows="count(*)"))
        .filter(f"n_rows > 1 OR {has_null}")
    )
    return violations_df.selectExpr(
        "*", f"if({has_null}, 'null_key', 'repeated_key') AS problem"
    )


def find_rule_violations(
    rows: DataFrame, id_column: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return the distinct rule violations as (row_id, column_name, problem, n_chars)."""
    checks = ", ".join(
        f"struct('{rule.column}' AS column_name, {rule.problem} AS problem, bigint(length({rule.column})) AS n_chars)"
        for rule in rules
    )
    checked_df = rows.selectExpr(f"{id_column} AS row_id", f"inline(array({checks}))")
    return checked_df.filter("problem IS NOT NULL").distinct()


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null foreign keys in `column` that have no parent row, as `missing_key` with their `n_rows`."""
    keys_df = child_df.selectExpr(f"{column} AS missing_key").filter(
        "missing_key IS NOT NULL"
    )
    counts_df = keys_df.groupBy("missing_key").agg(*named_columns(n_rows="count(*)"))
    return counts_df.join(
        parent_df.selectExpr(f"{parent_column} AS missing_key").distinct(),
        "missing_key",
        "left_anti",
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with an example row if there are any violations."""
    example = violations_df.orderBy(violations_df.columns).first()
    if example is not None:
        raise IntegrityError(f"{message}, for example {example.asDict()}")


def require_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `IntegrityError` unless `key` is unique and non-null."""
    require_no_violations(
        find_key_violations(rows, key), f"The key ({', '.join(key)}) is broken"
    )
