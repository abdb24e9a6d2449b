"""Union DataFrames with the same schema into a single labelled table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_column` with the name of each row's source."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()),
    )
