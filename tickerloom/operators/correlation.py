"""Correlation-based similarity search: nearest peers, co-movement groups and market-wide correlated pairs.

Inputs are non-constant return vectors (symbol, returns) with no missing values.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions import named_columns
from tickerloom.operators.arrays import (
    Columns,
    concat_batches,
    map_chunks,
    n_rows,
    normalize_rows,
)
from tickerloom.operators.components import (
    EDGE_SCHEMA,
    build_star_edges,
    with_component,
)
from tickerloom.operators.cross_section import RANK_DECIMALS
from tickerloom.operators.ordering import top_k
from tickerloom.operators.skew import join_skewed
from tickerloom.operators.tiles import Tile, compare_tiles
from tickerloom.workspace import checkpoint

# At this block size, the correlation matrix for a tile (a pair of blocks) takes about 32 MB.
BLOCK_SIZE = 2000

_MIN_SIGNATURE_BITS = 8

_PEER_SCHEMA = {
    "symbol": "string",
    "peer_symbol": "string",
    "correlation": "double",
    "score": "bigint",
}
_PAIR_SCHEMA = {"symbol_a": "string", "symbol_b": "string", "correlation": "double"}
_SIGNATURE_SCHEMA = {"symbol": "string", "buckets": "array<bigint>"}


def join_industries(vectors: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one (industry, symbol, returns) row for each industry that a symbol is listed under."""
    industries_df = (
        companies.filter("industry IS NOT NULL").select("industry", "symbol").distinct()
    )
    return checkpoint(vectors.join(industries_df, "symbol"))


def nearest_peers(
    members: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the exact top `k` same-industry peers by correlation for each symbol from `join_industries`.

    Each tile emits only its local top `k` per symbol, which together contain the global top `k`. Among exact
    duplicates, only the first `k + 1` are compared: the rest can never rank as a peer, and they reuse the
    peers of the last duplicate compared.
    """
    duplicates_df = _find_duplicate_representatives(members, k + 1)
    pruned_df = members.join(duplicates_df, "symbol", "left_anti")
    candidates_df = compare_tiles(
        pruned_df, ["industry"], partial(_top_k_in_tile, k=k), _PEER_SCHEMA, block_size
    )
    unique_pairs_df = (
        candidates_df.repartition("symbol")
        .groupBy("symbol", "peer_symbol")
        .agg(*named_columns(correlation="max(correlation)", score="max(score)"))
    )
    peer_cols = ["place", "peer_symbol", "correlation"]
    top_peers_df = checkpoint(
        top_k(unique_pairs_df, ["symbol"], "score DESC, peer_symbol", k).select(
            "symbol", *peer_cols
        )
    )
    if duplicates_df.isEmpty():
        return top_peers_df
    duplicate_peers_df = join_skewed(
        duplicates_df,
        top_peers_df.withColumnRenamed("symbol", "stand_in"),
        ["stand_in"],
    )
    return top_peers_df.union(duplicate_peers_df.select(top_peers_df.columns))


def comovement_groups(
    members: DataFrame, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group symbols into connected components, linking same-industry pairs with correlation >= `threshold`.

    Each tile emits at most one edge per symbol, which preserves connectivity however many pairs qualify.
    Exact duplicates are linked to the first duplicate, and only that representative is compared.
    """
    duplicates_df = _find_duplicate_representatives(members, 1)
    deduplicated_df = members.join(duplicates_df, "symbol", "left_anti")
    edges_df = compare_tiles(
        deduplicated_df,
        ["industry"],
        partial(_spanning_edges, threshold=threshold),
        EDGE_SCHEMA,
        block_size,
    )
    labelled_df = with_component(
        members.select("symbol").distinct(), "symbol", edges_df.union(duplicates_df)
    )
    sizes_df = labelled_df.groupBy("component").agg(
        *named_columns(group_size="count(*)")
    )
    return join_skewed(labelled_df, sizes_df, ["component"]).selectExpr(
        "symbol", "component AS group_symbol", "group_size"
    )


def correlated_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 1e-3,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs across the whole market with correlation >= `threshold`.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002): series are compared only if
    they share a bucket in some band. Each band has more buckets than there are series, and there are
    enough bands that even a pair at the threshold is missed with probability at most `miss_rate`. Return
    vectors are shuffled only to buckets with more than one series. Every reported correlation is exact.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    vectors = checkpoint(vectors)
    bits = max(_MIN_SIGNATURE_BITS, vectors.count().bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    signatures_df = map_chunks(
        vectors,
        partial(_compute_lsh_buckets, bands=bands, bits=bits, seed=seed),
        _SIGNATURE_SCHEMA,
        block_size,
    )
    buckets_df = checkpoint(signatures_df).selectExpr(
        "symbol", "posexplode(buckets) AS (band, key)"
    )
    bucket_cols = ["band", "key"]
    collisions_df = (
        buckets_df.groupBy(bucket_cols).count().filter("count > 1").select(bucket_cols)
    )
    candidates_df = checkpoint(
        join_skewed(buckets_df, collisions_df, bucket_cols)
    ).join(vectors, "symbol")
    find_pairs = partial(_find_new_pairs, threshold=threshold, bits=bits, seed=seed)
    return compare_tiles(
        candidates_df, bucket_cols, find_pairs, _PAIR_SCHEMA, block_size
    ).selectExpr(
        "least(symbol_a, symbol_b) AS symbol_a",
        "greatest(symbol_a, symbol_b) AS symbol_b",
        "correlation",
    )


def _find_duplicate_representatives(members: DataFrame, n_compared: int) -> DataFrame:
    """Map each duplicate `symbol` after the first `n_compared` to its representative, `stand_in`.

    Duplicates have identical returns and industries. The representative is the last one compared.
    """
    hash_expr = "sha2(to_json(struct(any_value(returns), sort_array(collect_list(industry)))), 256)"
    hashes_df = members.groupBy("symbol").agg(*named_columns(profile=hash_expr))
    cutoff_df = top_k(hashes_df, ["profile"], "symbol", n_compared + 1).filter(
        f"place >= {n_compared}"
    )
    representatives_df = (
        cutoff_df.groupBy("profile")
        .agg(*named_columns(stand_in="min(symbol)", n="count(*)"))
        .filter("n > 1")
    )
    representatives_df = checkpoint(representatives_df)
    if representatives_df.isEmpty():
        return representatives_df.selectExpr("stand_in AS symbol", "stand_in").limit(0)
    duplicates_df = join_skewed(hashes_df, representatives_df, ["profile"]).filter(
        "symbol > stand_in"
    )
    return checkpoint(duplicates_df.select("symbol", "stand_in"))


def _tile_correlations(tile: Tile) -> np.ndarray:
    dot_products = (
        normalize_rows(tile.left["returns"]) @ normalize_rows(tile.right["returns"]).T
    )
    return np.clip(dot_products, -1, 1, out=dot_products)


def _top_k_in_tile(tile: Tile, k: int) -> Columns:
    correlations = _tile_correlations(tile)
    if tile.is_diagonal:
        np.fill_diagonal(correlations, -np.inf)
        return _top_k_per_row(
            correlations, tile.left["symbol"], tile.right["symbol"], k
        )
    return concat_batches(
        [
            _top_k_per_row(correlations, tile.left["symbol"], tile.right["symbol"], k),
            _top_k_per_row(
                correlations.T.copy(), tile.right["symbol"], tile.left["symbol"], k
            ),
        ]
    )


def _top_k_per_row(
    correlations: np.ndarray, symbols: np.ndarray, peers: np.ndarray, k: int
) -> Columns:
    """Return the `k` highest finite correlations in each row, breaking ties by lowest peer index."""
    k = min(k, len(peers))
    scores = np.rint(correlations * 10**RANK_DECIMALS)
    col_idx = np.argpartition(
        np.arange(len(peers)) / len(peers) - scores, k - 1, axis=1
    )[:, :k].ravel()
    row_idx = np.repeat(np.arange(len(symbols)), k)
    is_finite = np.isfinite(scores[row_idx, col_idx])
    row_idx = row_idx[is_finite]
    col_idx = col_idx[is_finite]
    return {
        "symbol": symbols[row_idx],
        "peer_symbol": peers[col_idx],
        "correlation": correlations[row_idx, col_idx],
        "score": scores[row_idx, col_idx].astype(np.int64),
    }


def _spanning_edges(tile: Tile, threshold: float) -> Columns:
    left_idx, right_idx = np.nonzero(_tile_correlations(tile) >= threshold)
    if tile.is_diagonal:
        return build_star_edges(tile.left["symbol"], left_idx, right_idx)
    return build_star_edges(
        np.concatenate([tile.left["symbol"], tile.right["symbol"]]),
        left_idx,
        right_idx + n_rows(tile.left),
    )


def _compute_lsh_buckets(series: Columns, bands: int, bits: int, seed: int) -> Columns:
    unit_vectors = normalize_rows(series["returns"])
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (bands, unit_vectors.shape[1], bits)
    )
    return series | {
        "buckets": np.column_stack(
            [(unit_vectors @ band > 0) @ (1 << np.arange(bits)) for band in hyperplanes]
        )
    }


def _find_new_pairs(tile: Tile, threshold: float, bits: int, seed: int) -> Columns:
    """Return the tile's pairs with correlation >= `threshold`, excluding those emitted by an earlier band."""
    correlations = _tile_correlations(tile)
    left_idx, right_idx = np.nonzero(correlations >= threshold)
    if tile.is_diagonal:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    if len(left_idx) and (n_prev_bands := tile.left["band"][0]):
        prev_buckets = (
            _compute_lsh_buckets(block, n_prev_bands, bits, seed)["buckets"].T
            for block in (tile.left, tile.right)
        )
        for left_buckets, right_buckets in zip(*prev_buckets):
            is_new = left_buckets[left_idx] != right_buckets[right_idx]
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
    return {
        "symbol_a": tile.left["symbol"][left_idx],
        "symbol_b": tile.right["symbol"][right_idx],
        "correlation": correlations[left_idx, right_idx],
    }
