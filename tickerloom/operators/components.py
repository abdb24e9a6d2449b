"""Connected components for graphs of any diameter.

Each task first contracts its partition's edges in bounded chunks. Leaf nodes are pruned and later
assigned to their parent's component. The remaining edges go through the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten long
paths geometrically without increasing the edge count, and are then processed recursively.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.operators.arrays import Columns, map_chunks
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import build_uniform_schema
from tickerloom.workspace import materialize_to_parquet

EDGES_PER_CHUNK = 200_000

EDGE_SCHEMA = build_uniform_schema("string", "child", "parent")


def with_component(
    df: DataFrame,
    node_col: str,
    links: DataFrame,
    links_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add `component`, the smallest node ID reachable from each row's node.

    `node_col` is a string column of node IDs, and `links` is a two-column edge list.
    """
    labelled_df = df.join(
        _contract_to_stars(_orient_edges(links), links_per_chunk).toDF(
            node_col, "component"
        ),
        node_col,
        "left",
    )
    return labelled_df.selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS component"
    )


def build_star_edges(node_ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its component's root, its first node in `node_ids`.

    `src` and `dst` hold edge endpoints as indices into `node_ids`, and must fit in one task's memory.
    """
    labels = np.arange(len(node_ids))
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    is_child = labels != np.arange(len(node_ids))
    return {"child": node_ids[is_child], "parent": node_ids[labels[is_child]]}


def _contract_to_stars(links: DataFrame, links_per_chunk: int) -> DataFrame:
    """Return an edge from each non-root node to its component's root, the smallest node ID."""
    contracted_df = materialize_to_parquet(
        map_chunks(links, _contract_local_stars, EDGE_SCHEMA, links_per_chunk)
    )
    unconverged_df = _unconverged_children(contracted_df)
    if unconverged_df.isEmpty():
        return contracted_df
    flagged_df = materialize_to_parquet(
        join_skewed(contracted_df, unconverged_df, ["child"], "left")
    )
    core_df, leaves_df = (
        flagged_df.filter(condition).select(*EDGE_SCHEMA)
        for condition in ("is_tangled", "is_tangled IS NULL")
    )
    n_chunks = math.ceil(core_df.count() / links_per_chunk)
    if n_chunks > 1:
        core_df = _small_star(materialize_to_parquet(_large_star(core_df)))
    stars_df = _contract_to_stars(core_df.coalesce(n_chunks), links_per_chunk)
    leaf_roots_df = join_skewed(
        leaves_df, stars_df.toDF("parent", "root"), ["parent"], "left"
    )
    return materialize_to_parquet(
        stars_df.union(leaf_roots_df.selectExpr("child", "coalesce(root, parent)"))
    )


def _orient_edges(links: DataFrame) -> DataFrame:
    """Direct each edge from the larger node ID to the smaller, dropping self-loops and duplicates."""
    edges_df = links.toDF("a", "b").filter("a <> b")
    return edges_df.selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    ).distinct()


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(*named_columns(least_parent="min(parent)"))


def _large_star(links: DataFrame) -> DataFrame:
    joined_df = join_skewed(
        links,
        _min_parents(links).withColumnRenamed("child", "parent"),
        ["parent"],
        "left",
    )
    return _orient_edges(
        joined_df.selectExpr("child", "coalesce(least_parent, parent)")
    )


def _small_star(links: DataFrame) -> DataFrame:
    joined_df = join_skewed(links, _min_parents(links), ["child"])
    return _orient_edges(
        joined_df.selectExpr("if(parent = least_parent, child, parent)", "least_parent")
    )


def _unconverged_children(links: DataFrame) -> DataFrame:
    """Return child nodes with degree greater than 1. If there are none, every parent is its component's root."""
    endpoints_df = links.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *named_columns(is_tangled="any(is_child) AND count(*) > 1")
    )
    return nodes_df.filter("is_tangled").withColumnRenamed("node", "child")


def _contract_local_stars(links: Columns) -> Columns:
    node_ids, endpoint_indices = np.unique(
        np.concatenate([links["child"], links["parent"]]), return_inverse=True
    )
    return build_star_edges(node_ids, *endpoint_indices.reshape(2, -1))
