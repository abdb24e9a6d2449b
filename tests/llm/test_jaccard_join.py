"""Test near-duplicate pairs and clusters against an all-pairs reference, and test the underlying union-find."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    ascii_lower,
    connected_components,
    create_docs_df,
    replace_random_words,
    edge_case_docs,
    random_text,
    sample_docs,
    split_words,
)
from tests.support import assert_same_rows
from tickerloom.llm.frames import scratch_tables
from tickerloom.llm.jaccard_join import near_duplicate_classes, similar_pairs
from tickerloom.llm.parity_sketch import ParityJoin, shingle_sets
from tickerloom.llm.union_find import find_roots
from tickerloom.llm.words import hash_columns

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def shingles(text: str | None, width: int = 5) -> frozenset[str]:
    words = split_words(ascii_lower(text))
    return frozenset(
        " ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    ) - {""}


def is_similar(a: frozenset, b: frozenset, min_percent: int = 75) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)


def brute_force_components(docs, width: int = 5, min_percent: int = 75) -> list[tuple]:
    sets = [shingles(text, width) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    labels = connected_components(
        len(docs),
        ((a, b) for a, b in pairs if is_similar(sets[a], sets[b], min_percent)),
    )
    components = [
        [doc[0] for doc, doc_label in zip(docs, labels) if doc_label == label]
        for label in labels
    ]
    min_ids = [
        min((i for i in ids if i is not None), default=None) for ids in components
    ]
    return [
        (doc[0], len(shingle_set), min_id, len(ids))
        for doc, shingle_set, min_id, ids in zip(docs, sets, min_ids, components)
    ]


def near_duplicate_docs() -> list[tuple]:
    words = random_text("chain", 400).split(" ")
    texts = [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [random_text("limit", n) for n in (44, 34, 26)] + [
        random_text("limit", 34).upper(),
        "Tiny one",
        "tiny  ONE",
        "tiny",
    ]
    texts += [random_text("copy", 60)] * 150 + [
        replace_random_words(random_text("near", 120), i, i % 6) for i in range(120)
    ]
    texts += [
        f"{random_text('banner', 60)} {random_text(i // 2, i % 30)}" for i in range(120)
    ]
    return [
        *edge_case_docs(),
        (None, random_text("copy", 60)),
        *sample_docs(300),
        *enumerate(texts, 1_000),
    ]


def test_clusters_duplicates_chains_and_boilerplate_with_small_tiles(spark, unmerged):
    docs = near_duplicate_docs()
    clusters_df = near_duplicate_classes(
        create_docs_df(spark, docs), block_bytes=100_000, tile_shingles=3_000
    )
    assert_same_rows(clusters_df.select(*COLUMNS), brute_force_components(docs))
    representatives = clusters_df.filter("is_first").collect()
    assert all(row.doc_id == row.component_id for row in representatives)
    assert sum(row.component_size for row in representatives) == len(docs)


def test_pairs_are_unique_and_neighbor_counts_include_duplicates(spark):
    docs = [*near_duplicate_docs(), (None, random_text("copy", 61))]
    sets = [shingles(text) for _, text in docs]
    representatives = {}
    for (doc_id, _), shingle_set in sorted(
        zip(docs, sets), key=lambda row: (row[0][0] is None, row[0][0] or 0)
    ):
        representatives.setdefault(shingle_set, doc_id)
    pairs = [(a, b) for a, b in combinations(representatives, 2) if is_similar(a, b)]
    expected_members = [
        (
            (
                doc_id,
                len(shingle_set),
                representatives[shingle_set],
                sum(is_similar(shingle_set, other) for other in sets) - 1,
            )
            if shingle_set
            else (doc_id, 0, doc_id, 0)
        )
        for (doc_id, _), shingle_set in zip(docs, sets)
    ]
    result = similar_pairs(
        create_docs_df(spark, docs), block_bytes=100_000, tile_shingles=3_000
    )
    assert len(pairs) > 1_000
    assert_same_rows(
        result.pairs,
        [
            (representatives[a], representatives[b], len(a & b), len(a | b))
            for a, b in pairs
        ],
    )
    assert_same_rows(result.members, expected_members)


def test_small_shingle_sets_with_custom_threshold(spark):
    rng = random.Random(5)
    docs = [
        (i, " ".join(map(str, rng.sample(range(90), rng.randint(1, 6)))))
        for i in range(500)
    ]
    clusters_df = near_duplicate_classes(
        create_docs_df(spark, docs), shingle_words=1, min_percent=45, block_bytes=3_000
    )
    assert_same_rows(clusters_df.select(*COLUMNS), brute_force_components(docs, 1, 45))


def test_disjoint_sets_have_no_signature_collisions():
    sets = shingle_sets(hash_columns(np.arange(200_000)), np.full(1_000, 200), 5)
    hashes = ParityJoin(75).signatures(sets).hashes
    assert len(np.unique(hashes)) == len(hashes)


def test_empty_input(spark):
    assert near_duplicate_classes(create_docs_df(spark, [])).count() == 0
    assert [df.count() for df in similar_pairs(create_docs_df(spark, []))] == [0, 0]


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_union_find_on_path_and_star_graphs(spark, max_broadcast):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(999, i) for i in range(100, 140)]
        + [(7, 7), (1, 0)]
    )
    with scratch_tables(spark) as scratch:
        roots_df = find_roots(
            spark.createDataFrame(edges, "a long, b long"), scratch, max_broadcast
        )
        assert_same_rows(
            roots_df,
            [(i, 0) for i in range(1, 61)]
            + [(i, 100) for i in [*range(101, 140), 999]],
        )
