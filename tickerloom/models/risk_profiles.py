"""Risk profiles: k-means clusters of symbols by standardized return, volatility and beta."""

import json
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import varies
from tickerloom.operators import performance
from tickerloom.workspace import checkpoint

# Maps each standardized feature column to its source measure.
COORDINATES = {
    "z_return": "annualized_return",
    "z_stdev": "annualized_stdev",
    "z_beta": "beta",
}

_MAX_ITERATIONS = 1_000
_NEGLIGIBLE_MOVEMENT = 1e-3
_POINT = f"array({', '.join(COORDINATES)})"


class RiskProfiles(NamedTuple):
    """Cluster assignments (`members`), centroids (`centres`) and one row of scaler statistics (`scaling`)."""

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def cluster_symbols(
    paired: DataFrame, k: int, min_periods: int = 24, seed: int = 0
) -> RiskProfiles:
    """Group symbols into `k` non-empty clusters, excluding those with too few returns or any extreme return.

    If there are fewer than `k` distinct points, each becomes its own cluster.
    """
    is_eligible = f"observations >= {min_periods} AND minimum > -1 AND maximum <= 1 AND beta IS NOT NULL"
    features_df = checkpoint(
        performance.compute_measures(paired)
        .filter(is_eligible)
        .select("symbol", *COORDINATES.values())
    )
    scaler_df = checkpoint(_fit_scaler(features_df))
    points_df = _standardize(features_df, scaler_df.first().asDict())

    assignments_df = _assign_clusters(points_df, _fit_centres(points_df, k, seed))
    mean_exprs = {name: f"avg({name})" for name in COORDINATES}
    centres_df = checkpoint(
        assignments_df.groupBy("cluster_id").agg(
            *named_columns(n_symbols="count(*)", **mean_exprs)
        )
    )
    broadcast_centres_df = F.broadcast(
        centres_df.selectExpr("cluster_id", f"{_POINT} AS centre")
    )  # At most k rows.
    members_df = assignments_df.join(broadcast_centres_df, "cluster_id").selectExpr(
        "symbol",
        *COORDINATES,
        "cluster_id",
        f"sqrt({_squared_distance_sql('centre')}) AS distance",
    )
    return RiskProfiles(members_df, centres_df, scaler_df)


def _fit_scaler(features: DataFrame) -> DataFrame:
    mean_exprs = {f"{name}_mean": f"avg({name})" for name in COORDINATES.values()}
    stdev_exprs = {
        f"{name}_spread": f"if({varies(name)}, stddev_pop({name}), 0D)"
        for name in COORDINATES.values()
    }
    return features.agg(*named_columns(**mean_exprs, **stdev_exprs))


def _standardize(features: DataFrame, scaler_stats: dict) -> DataFrame:
    def z_score(measure: str):
        mean = scaler_stats[f"{measure}_mean"]
        stdev = scaler_stats[f"{measure}_spread"]
        return (F.col(measure) - mean) / stdev if stdev else F.lit(0.0)

    return features.select(
        "symbol",
        *(z_score(measure).alias(name) for name, measure in COORDINATES.items()),
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    vectors_df = points.select(array_to_vector(F.expr(_POINT)).alias("features"))
    distinct_points = points.select(*COORDINATES).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(list, distinct_points))
    kmeans = KMeans(
        k=k,
        maxIter=_MAX_ITERATIONS,
        tol=_NEGLIGIBLE_MOVEMENT * _max_interquartile_range(points),
    )
    # Random initialization can leave a cluster empty, so each retry samples more candidate centres.
    for attempt in range(k):
        model = kmeans.setParams(seed=seed + attempt, initSteps=2 + 2 * attempt).fit(
            vectors_df
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"The clusters did not settle in {_MAX_ITERATIONS} iterations."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return sorted(centre.tolist() for centre in model.clusterCenters())
    raise ArithmeticError(f"Found no {k} non-empty clusters.")


def _max_interquartile_range(points: DataFrame) -> float:
    """Return the largest IQR of any feature. One outlier can make it far smaller than the unit standard deviation."""
    iqr_exprs = [
        f"percentile_approx({name}, 0.75) - percentile_approx({name}, 0.25)"
        for name in COORDINATES
    ]
    return max(points.selectExpr(iqr_exprs).first())


def _assign_clusters(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    with_centres_df = points.withColumn(
        "centres", F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")
    )
    nearest_id = f"array_min(transform(centres, (centre, i) -> struct({_squared_distance_sql('centre')}, i AS id))).id"
    return with_centres_df.selectExpr(*points.columns, f"{nearest_id} AS cluster_id")


def _squared_distance_sql(centre_col: str) -> str:
    return " + ".join(
        f"pow({name} - {centre_col}[{index}], 2)"
        for index, name in enumerate(COORDINATES)
    )
