"""Union-find (connected components) over edges between numeric node ids, using only DataFrame operations.

Each pass attaches every node to its smallest neighbour, applies path compression to the resulting forest,
and replaces all edge endpoints with their roots. The number of remaining nodes at least halves every two passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import ScratchTables

MAX_BROADCAST_EDGES = 1_000_000

_HOPS_PER_PASS = 4


def find_roots(
    input_edges: DataFrame,
    scratch: ScratchTables,
    max_broadcast: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Given a two-column edge list, return each non-root `node` and its `root`, the smallest node in its component.

    A forest has no more rows than there are edges, so it is broadcast if there are at most
    `max_broadcast` edges. Otherwise it is shuffled, and adaptive query execution handles skew on hot roots.
    """
    edges = scratch.stored(_orient_edges(input_edges))
    forests = []
    while n_edges := edges.count():
        use_broadcast = n_edges <= max_broadcast
        forest = _compress_paths(
            scratch.stored(edges.groupBy("node").agg(F.min("root").alias("root"))),
            scratch,
            use_broadcast,
        )
        forests.append((forest, use_broadcast))
        contracted_edges = _replace_with_parent(
            _replace_with_parent(edges, "node", forest, use_broadcast),
            "root",
            forest,
            use_broadcast,
        )
        edges = scratch.stored(_orient_edges(contracted_edges.select("node", "root")))
    roots = forests.pop()[0] if forests else edges
    for forest, use_broadcast in reversed(forests):
        roots = scratch.stored(
            _replace_with_parent(forest, "root", roots, use_broadcast)
            .select("node", "root")
            .union(roots)
        )
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )


def _compress_paths(
    forest: DataFrame, scratch: ScratchTables, use_broadcast: bool
) -> DataFrame:
    """Point every node directly at its root."""
    while True:
        compressed = forest
        for _ in range(_HOPS_PER_PASS):
            compressed = _replace_with_parent(compressed, "root", forest, use_broadcast)
        forest = scratch.stored(compressed)
        if not forest.filter("has_moved").count():
            return forest.select("node", "root")


def _replace_with_parent(
    df: DataFrame, column: str, forest: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one, and flag updated rows in `has_moved`."""
    parents = forest.selectExpr(f"node AS {column}", "root AS parent")
    joined_df = df.join(
        F.broadcast(parents) if use_broadcast else parents, column, "left"
    )
    updates = {
        column: F.coalesce("parent", column),
        "has_moved": F.col("parent").isNotNull(),
    }
    return joined_df.withColumns(updates).drop("parent")
