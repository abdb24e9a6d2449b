"""Principal component analysis (PCA) of standardized return series.

The return matrix has one row per symbol and can have any number of rows. Tasks reduce it to its Gram
matrix, whose size depends only on the number of periods, and only that is decomposed on the driver.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.operators.arrays import Columns, map_chunks, normalize_rows
from tickerloom.operators.panel_views import usable_vectors
from tickerloom.sources.inputs import create_literal_df
from tickerloom.workspace import checkpoint

# A Gram matrix for this many periods takes 72 MB.
MAX_PERIODS = 3000

_SERIES_PER_CHUNK = 10_000
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12
_TIE_TOLERANCE = 1e-12

_GRAM_SCHEMA = {"cell": "bigint", "value": "double"}
_LOADINGS_SCHEMA = {"symbol": "string", "loadings": "array<double>"}
_SCORES_SCHEMA = {
    "component": "int",
    "trade_date": "date",
    "score": "double",
    "explained_share": "double",
    "n_symbols": "bigint",
}


class PcaResult(NamedTuple):
    """Each component's `scores` by date, and each symbol's `loadings` by component."""

    scores: DataFrame
    loadings: DataFrame


def fit_pca(
    panel: DataFrame, n_components: int, max_periods: int = MAX_PERIODS
) -> PcaResult:
    """Fit PCA to the complete, non-constant series.

    Components are the leading right singular vectors, each signed so its largest-magnitude entry is positive.
    """
    series = checkpoint(usable_vectors(panel, "dates"))
    n_symbols, dates = series.selectExpr(
        "count(*)", "coalesce(first(dates), array())"
    ).first()
    if len(dates) > max_periods:
        raise ValueError(
            f"The panel has {len(dates)} periods; raise max_periods if their Gram matrix fits in memory."
        )
    gram = _compute_gram_matrix(series.select("returns"), len(dates))

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    variance_ratios = (eigenvalues / gram.trace())[::-1][:n_components]
    basis = [
        _normalize_sign(eigenvector)
        for eigenvector, ratio in zip(eigenvectors.T[::-1], variance_ratios)
        if ratio >= _MIN_EXPLAINED_VARIANCE_RATIO
    ]
    scores = [
        (component, trade_date, score, ratio, n_symbols)
        for component, (eigenvector, ratio) in enumerate(
            zip(basis, variance_ratios), start=1
        )
        for trade_date, score in zip(dates, eigenvector)
    ]
    return PcaResult(
        create_literal_df(panel.sparkSession, scores, _SCORES_SCHEMA),
        _compute_loadings(series.drop("dates"), basis),
    )


def _compute_loadings(series: DataFrame, basis: list[np.ndarray]) -> DataFrame:
    projected = map_chunks(
        series,
        partial(_project, basis=np.array(basis)),
        _LOADINGS_SCHEMA,
        _SERIES_PER_CHUNK,
    )
    exploded = projected.selectExpr(
        "symbol", "posexplode(loadings) AS (index, loading)"
    )
    return exploded.selectExpr("symbol", "index + 1 AS component", "loading")


def _standardize(returns: np.ndarray) -> np.ndarray:
    return normalize_rows(returns) * np.sqrt(returns.shape[1] - 1)


def _compute_partial_gram(series: Columns) -> Columns:
    standardized = _standardize(series["returns"])
    gram = standardized.T @ standardized
    return {"cell": np.arange(gram.size), "value": gram.ravel()}


def _compute_gram_matrix(series: DataFrame, n_periods: int) -> np.ndarray:
    partials = map_chunks(
        series, _compute_partial_gram, _GRAM_SCHEMA, _SERIES_PER_CHUNK
    )
    cells = partials.groupBy("cell").agg(*named_columns(value="sum(value)")).toArrow()
    gram = np.zeros(n_periods * n_periods)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return gram.reshape(n_periods, n_periods)


def _normalize_sign(eigenvector: np.ndarray) -> np.ndarray:
    max_abs_idx = np.argmax(abs(eigenvector) >= abs(eigenvector).max() - _TIE_TOLERANCE)
    return eigenvector * np.sign(eigenvector[max_abs_idx])


def _project(series: Columns, basis: np.ndarray) -> Columns:
    return series | {"loadings": _standardize(series["returns"]) @ basis.T}
