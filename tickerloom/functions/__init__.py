"""Spark SQL expression builders for use in `selectExpr`, `where` and `spark.sql`.

Each function takes SQL expressions, usually column names, and returns a SQL string that is evaluated
in the JVM. Data values are never interpolated into the SQL; they are passed to the plan with `lit`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Return one Column per SQL expression, aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
