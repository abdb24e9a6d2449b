"""Tests that operators match brute-force results when a skewed group is split across tasks."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    create_df,
    create_return_panel,
    get_query_plan,
    collect_sorted_rows,
    wide_returns,
)
from tickerloom.operators import correlation, ordering, skew, watchlists
from tickerloom.operators.arrays import map_groups
from tickerloom.operators.components import with_component
from tickerloom.operators.panel_views import usable_vectors
from tickerloom.operators.skew import (
    join_skewed,
    broadcast_prefilter,
    split_into_blocks,
    with_membership,
)
from tickerloom.plans import comparisons, comparisons_sql, market_sql
from tickerloom.plans.market import Market

pytestmark = pytest.mark.usefixtures("unmerged")

VECTORS = {"symbol": "string", "returns": "array<double>"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3000 rows, where 2000 have key 0 and some have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 0 WHEN id % 7 > 0 THEN 1 + id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, lopsided, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    joined_df = join_skewed(lopsided, lookup_df, ["key"], how, rows_per_slice=50)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", how))
    partition_ids = [
        row.task
        for row in joined_df.filter("key = 0")
        .select(F.spark_partition_id().alias("task"))
        .collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize("max_listed", [2, 100])
def test_membership_by_list_and_by_join(spark, lopsided, max_listed):
    members_df = spark.range(8).selectExpr("id % 4 AS key")
    flagged_df = with_membership(lopsided, members_df, "key", "is_member", max_listed)
    assert_same_rows(flagged_df, lopsided.selectExpr("*", "(key < 4) IS TRUE"))


def test_only_large_groups_are_split(lopsided):
    block_counts = (
        split_into_blocks(lopsided.dropna(), ["key"], "id", 100)
        .groupBy("key", "n_blocks", "block")
        .count()
        .collect()
    )
    assert {(row.key == 0, row.n_blocks) for row in block_counts} == {
        (True, 20),
        (False, 1),
    }
    assert max(row["count"] for row in block_counts) < 150


def test_keys_are_broadcast_only_within_size_limit(spark, lopsided, monkeypatch):
    keys_df = spark.range(1, 4).toDF("key")
    filtered_df = broadcast_prefilter(lopsided, keys_df, ["key"])
    assert_same_rows(
        filtered_df.select("id"), lopsided.filter("key BETWEEN 1 AND 3").select("id")
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    unfiltered_df = broadcast_prefilter(lopsided, keys_df, ["key"])
    assert unfiltered_df.count() == 3000 and "Broadcast" not in get_query_plan(
        unfiltered_df
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_positions_match_row_number_across_partitions(lopsided, group):
    df = lopsided.selectExpr("*", "hash(id) % 10 AS value")
    partition_clause = f"PARTITION BY {', '.join(group)}" if group else ""
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY value, id)",
        f"count(*) OVER ({partition_clause})",
    )
    assert_same_rows(ordering.with_position(df, group, ["value", "id"]), expected_df)


def test_head_and_tail_overlap_on_short_table_and_sort_nulls_last(spark):
    head_tail_df = ordering.head_and_tail(
        create_df(spark, {"x": "int"}, [(None,), (2,), (1,)]), ["x"], 2
    )
    assert collect_sorted_rows(head_tail_df) == [
        ("head", 1, 1),
        ("head", 2, 2),
        ("tail", 2, 2),
        ("tail", 3, None),
    ]


def test_drop_last_removes_multiple_rows_per_group(spark):
    df = create_df(
        spark, {"file": "int", "line": "int"}, [(1, 1), (1, 5), (1, 9), (2, 1)]
    )
    assert collect_sorted_rows(ordering.drop_last(df, ["file"], "line", 2)) == [(1, 1)]


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    df = spark.range(200).selectExpr(
        "int(sqrt(id)) AS key", "format_string('%03d', id) AS symbol"
    )

    def concat_symbols(group: dict) -> dict:
        return {"symbols": np.array(["".join(group["symbol"])], object)}

    groups = [range(key * key, min(200, (key + 1) ** 2)) for key in range(15)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result_df = map_groups(df, ["key"], concat_symbols, {"symbols": "string"})
        assert collect_sorted_rows(result_df) == [
            ("".join(f"{i:03d}" for i in group),) for group in groups
        ]


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    nodes = [f"n{i:03d}" for i in range(400)] + ["Ａ", "\U0001f4c8", ""]
    random.Random(3).shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:390]
    isolated = nodes[390:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), node) for node in star),
        (isolated[0], isolated[0]),
    ] * 2
    components_df = with_component(
        create_df(spark, {"node": "string"}, zip(nodes)),
        "node",
        create_df(spark, {"a": "string", "b": "string"}, edges),
        7,
    )
    expected = [
        (node, min(component))
        for component in (chain, star, *zip(isolated))
        for node in component
    ]
    assert_same_rows(components_df, expected)


def test_connected_components_of_random_graph(spark):
    rng = random.Random(8)
    labels = {f"{i:03d}": f"{i:03d}" for i in range(500)}
    edges = [rng.sample(sorted(labels), 2) for _ in range(330)]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    nodes_df = create_df(spark, {"node": "string"}, zip(labels))
    components_df = with_component(
        nodes_df, "node", create_df(spark, {"a": "string", "b": "string"}, edges), 60
    )
    assert_same_rows(components_df, labels.items())


def test_connected_components_converge_on_chain_requiring_many_iterations(spark):
    edges_df = spark.range(300).selectExpr(
        "format_string('%03d', id) AS node", "format_string('%03d', id + 1) AS next"
    )
    components_df = with_component(
        edges_df.select("node"), "node", edges_df, links_per_chunk=1
    )
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        ("000", 300)
    ]


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_blockwise_correlations_match_reference_sql(spark, request, name):
    source = request.getfixturevalue(f"{name}_market")
    market = Market(spark, source)
    panel_df = market.reusable_returns()
    members_df = correlation.join_industries(
        usable_vectors(panel_df), market.companies()
    )
    assert_matches_sql(
        correlation.nearest_peers(members_df, 5, block_size=2),
        source,
        comparisons_sql.INDUSTRY_PEERS,
    )
    groups_df = correlation.comovement_groups(members_df, 0.9, block_size=2)
    assert_matches_sql(groups_df, source, comparisons_sql.COMOVEMENT_GROUPS)
    matrices_df = watchlists.correlation_matrices(
        market.raw("watchlists"), panel_df, block_size=3
    )
    assert_matches_sql(matrices_df, source, comparisons_sql.WATCHLIST_CORRELATIONS)


def test_perfectly_correlated_industry_forms_one_group_with_peers_in_symbol_order(
    spark,
):
    symbols = [f"C{i:03d}" for i in range(300)]
    vectors_df = create_df(
        spark,
        VECTORS,
        [
            (symbol, [0.01 * i, -0.02 * i, 0.5 * i])
            for i, symbol in enumerate(symbols, 1)
        ],
    )
    members_df = vectors_df.selectExpr("'Funds' AS industry", "*")
    peers_df = correlation.nearest_peers(members_df, 2, block_size=40).select(
        "symbol", "place", "peer_symbol"
    )
    expected = [
        (symbol, *peer)
        for symbol in symbols
        for peer in enumerate([s for s in symbols[:3] if s != symbol][:2], 1)
    ]
    assert collect_sorted_rows(peers_df) == expected
    groups_df = correlation.comovement_groups(members_df, 0.9, block_size=40)
    assert collect_sorted_rows(groups_df) == [
        (symbol, "C000", 300) for symbol in symbols
    ]


def exact_correlated_pairs(
    symbols: list[str], series: np.ndarray
) -> dict[tuple[str, str], float]:
    correlations = np.corrcoef(series)
    pair_indices = np.argwhere(np.triu(correlations, 1) >= 0.95)
    return {
        tuple(sorted((symbols[i], symbols[j]))): correlations[i, j]
        for i, j in pair_indices
    }


def assert_high_recall(actual_df, expected: dict) -> None:
    rows = collect_sorted_rows(actual_df)
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        >= len(expected) - len(expected) // 100
    )
    assert [row[2] for row in rows] == pytest.approx(
        [expected[row[:2]] for row in rows], abs=1e-12
    )


def test_correlated_pairs_near_threshold_are_found_in_split_buckets(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 72))
    series = np.vstack([base, base + rng.normal(0, 0.32, base.shape), base[[0] * 60]])
    symbols = [f"V{i}" for i in range(len(series))]
    expected = exact_correlated_pairs(symbols, series)
    assert len(expected) > 2000
    actual_df = correlation.correlated_pairs(
        create_df(spark, VECTORS, zip(symbols, series.tolist())), 0.95, block_size=80
    )
    assert_high_recall(actual_df, expected)


def test_approx_correlated_pairs_have_high_recall_on_market_data(spark, market):
    returns_pdf = wide_returns(market, market_sql.COMPLETE_PANEL_SQL)
    expected = (
        exact_correlated_pairs(list(returns_pdf), returns_pdf.to_numpy().T)
        if len(returns_pdf)
        else {}
    )
    assert_high_recall(comparisons.approx_correlated_pairs(spark, market), expected)


def test_correlations_are_numerically_stable_for_low_variance_overlaps(spark):
    series = {
        "A": [None, 0.01, 0.03, 0.02],
        "FLAT": [0.7, 0.1, 0.1, 0.1],
        "SPIKE": [1e9, 0.02, 0.06, 0.04],
        "GONE": [1.0, None, None, None],
    }
    panel_df = create_return_panel(spark, **series)
    watchlist_df = create_df(
        spark,
        {"watchlist_id": "bigint", "symbol": "string"},
        [(1, symbol) for symbol in series],
    )
    pairs_df = (
        watchlists.correlation_matrices(watchlist_df, panel_df)
        .filter("symbol_a = 'A'")
        .drop("watchlist_id", "symbol_a")
    )
    assert_same_rows(
        pairs_df,
        [("FLAT", 3, 0.0, None), ("SPIKE", 3, 0.0002, 1.0), ("GONE", 0, None, None)],
        1e-14,
    )
