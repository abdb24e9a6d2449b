"""Test line deduplication against a brute-force all-pairs reference."""

import math
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    connected_components,
    create_docs_df,
    replace_random_words,
    edge_case_docs,
    random_text,
    table,
)
from tests.support import assert_same_rows, configured, get_query_plan
from tickerloom.llm.line_dedup import remove_repeated_lines
from tickerloom.llm.line_minhash import LineSimilarity, _hash_multiplier

WHITESPACE = " \t\v\f\r"


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard_similarity(a: set, b: set) -> float:
    overlap = len(a & b)
    return overlap / (len(a) + len(b) - overlap)


def find_similar_pairs(lines: list[str]) -> list[tuple[int, int]]:
    sets = [*map(shingles, lines)]
    return [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard_similarity(sets[a], sets[b]) >= 0.8
    ]


def brute_force_line_dedup(docs) -> list[tuple]:
    unique_lines = sorted(
        {
            line.strip(WHITESPACE)
            for _, text in docs
            for line in (text or "").split("\n")
        }
        - {""}
    )
    component_by_line = dict(
        zip(
            unique_lines,
            connected_components(len(unique_lines), find_similar_pairs(unique_lines)),
        )
    )
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        retained_lines, lines = [], (text or "").split("\n")
        for line in lines:
            component = component_by_line.get(line.strip(WHITESPACE))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        n_lines = sum(bool(line.strip(WHITESPACE)) for line in lines)
        results[doc_id, text] = (
            doc_id,
            n_lines,
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return [results[doc] for doc in docs]


def banner_lines(n: int) -> list[str]:
    """Generate lines with a long common prefix. Most pairs are below the threshold, but each line has a near duplicate."""
    return [
        f"{random_text('banner', 40)} {random_text(i // 2, 9 + i // 2 % 9)}{'!' * (i % 2)}"
        for i in range(n)
    ]


@pytest.mark.parametrize("small_crowd", [0, 512])
def test_keeps_one_line_per_component(spark, small_crowd):
    variants = [
        replace_random_words(random_text("family", 80), i, 1) for i in range(60)
    ]
    texts = [
        f"Home\n\n{a}\r\n {b}\n{random_text(i, 9)}\nHome "
        for i, (a, b) in enumerate(zip(variants, banner_lines(60)), 99)
    ]
    docs = [
        *edge_case_docs(),
        (None, "Home"),
        (7, "😀" * 9 + "\n" + "😀" * 20),
        *enumerate(texts, 10),
    ]
    result_df = remove_repeated_lines(
        create_docs_df(spark, docs), small_crowd=small_crowd
    )
    assert_same_rows(result_df, brute_force_line_dedup(docs))
    assert not any(
        name in get_query_plan(result_df)
        for name in ("EvalPython", "InArrow", "InPandas")
    )


def test_lsh_recall_just_above_threshold(spark):
    pairs = [
        (random_text(i, 60), replace_random_words(random_text(i, 60), i, 3))
        for i in range(1_500)
    ]
    pairs = [
        pair for pair in pairs if 0.8 <= jaccard_similarity(*map(shingles, pair)) < 0.84
    ]
    lines_df = table(
        spark, enumerate(line for pair in pairs for line in pair), "id", "text"
    )
    similarity = LineSimilarity()
    buckets_df = similarity.buckets(
        similarity.signatures(lines_df.selectExpr("id AS node", "text AS line"), "node")
    )
    matches_df = (
        buckets_df.selectExpr("node div 2 AS pair", "bucket")
        .groupBy("pair", "bucket")
        .count()
        .where("count = 2")
    )
    assert len(pairs) > 500
    assert matches_df.select("pair").distinct().count() >= 0.99 * len(pairs)


def assert_lsh_recall(spark, pairs: list[tuple[str, str]]) -> None:
    pairs = [
        pair for pair in pairs if 0.8 <= jaccard_similarity(*map(shingles, pair)) < 1
    ]
    lines_df = table(
        spark, enumerate(line for pair in pairs for line in pair), "id", "text"
    )
    similarity = LineSimilarity()
    buckets_df = similarity.buckets(
        similarity.signatures(lines_df.selectExpr("id AS node", "text AS line"), "node")
    )
    matches_df = (
        buckets_df.selectExpr("node div 2 AS pair", "bucket")
        .groupBy("pair", "bucket")
        .count()
        .where("count = 2")
    )
    assert len(pairs) > 500
    assert matches_df.select("pair").distinct().count() >= 0.99 * len(pairs)


def test_lsh_recall_on_lines_of_unequal_length(spark):
    lines = [random_text(i, 90)[: 260 + i % 81] for i in range(1_000)]
    assert_lsh_recall(spark, [(line, line[: len(line) * 83 // 100]) for line in lines])


def test_lsh_recall_on_repetitive_lines(spark):
    phrases = [f"{random_text(i, 6)} " for i in range(1_000)]
    assert_lsh_recall(
        spark, [(phrase * 40, f"new: {phrase * 40}") for phrase in phrases]
    )


def test_lsh_recall_on_short_lines(spark):
    lines = [random_text(i, 12)[: 12 + i % 29] for i in range(3_000)]
    assert_lsh_recall(
        spark, [(line, line[: -((len(line) - 7) // 5)]) for line in lines]
    )


def test_minhash_signatures_match_reference_without_per_product_overflow_checks(
    spark, capsys
):
    texts = [
        "a",
        "😀é" * 9,
        *(random_text(n, 90)[:n] for n in (8, 9, 22, 23, 24, 25, 300)),
    ]
    lines_df = table(spark, enumerate(texts), "id", "text").selectExpr(
        "id AS node", "text AS line"
    )
    offsets_df = lines_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(line) - 7, 1))) AS at"
    )
    hashes_df = offsets_df.selectExpr(
        "node", "xxhash64(encode(substring(line, at, 8), 'UTF-32')) >>> 32 AS hash"
    )
    minhash_exprs = [
        f"min(hash * {_hash_multiplier(i)}L % {2**32}L)" for i in range(40)
    ]
    bands = ", ".join(
        f"xxhash64({band}, {', '.join(minhash_exprs[band::10])})" for band in range(10)
    )
    expected_df = hashes_df.groupBy("node").agg(F.expr(f"array({bands})"))
    with configured(
        spark, {"spark.sql.ansi.enabled": "true", "spark.sql.adaptive.enabled": "false"}
    ):
        signatures_df = (
            LineSimilarity().signatures(lines_df, "node").select("node", "signature")
        )
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        assert_same_rows(signatures_df, expected_df)
        signatures_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert "hashAgg" in generated_code
    assert generated_code.count("multiplyExact") < len(minhash_exprs)


def test_duplicate_lines_are_shingled_once(spark):
    def count_shingle_rows(n_copies: int) -> int:
        lines_df = spark.range(0, n_copies, 1, 4).select(
            (F.col("id") * 0).alias("node"), "id"
        )
        lines_df = lines_df.withColumn(
            "line", F.concat("node", F.lit(random_text("copied", 60)))
        )
        signatures_df = LineSimilarity().signatures(lines_df, "node")
        assert [row.n_copies for row in signatures_df.collect()] == [n_copies]
        plan_node = signatures_df._jdf.queryExecution().executedPlan()
        while plan_node.nodeName() != "Generate":
            plan_node = plan_node.children().head()
        return plan_node.metrics().apply("numOutputRows").value()

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_shingle_rows(200) == count_shingle_rows(1)


def test_signatures_cover_all_line_lengths_and_codegen_fits_jit_limit(spark, capsys):
    lines_df = table(
        spark, [(n, random_text(n, 90)[:n]) for n in range(1, 140)], "id", "text"
    )
    lines_df = lines_df.selectExpr("id AS node", "text AS line")
    offsets_df = lines_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(line) - 7, 1))) AS at"
    )
    hashes_df = offsets_df.selectExpr(
        "node", "xxhash64(encode(substring(line, at, 8), 'UTF-32')) >>> 32 AS hash"
    )
    minhash_exprs = [
        f"min(hash * {_hash_multiplier(i)}L % {2**32}L)" for i in range(40)
    ]
    bands = ", ".join(
        f"xxhash64({band}, {', '.join(minhash_exprs[band::10])})" for band in range(10)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        signatures_df = LineSimilarity().signatures(lines_df, "node")
        assert_same_rows(
            signatures_df,
            hashes_df.groupBy("node").agg(F.lit(1), F.expr(f"array({bands})")),
        )
        signatures_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_verification_is_exact_at_threshold_and_counts_distinct_shingles(spark):
    lines = [random_text("limit", 30)[:n] for n in (107, 87, 86)] + [
        "abc" * 4,
        "abc" * 400,
        "abc",
        "ab",
    ]
    lines_df = table(spark, enumerate(lines), "id", "text").selectExpr(
        "id AS node", "text AS line"
    )
    pairs_df = spark.createDataFrame(
        combinations(range(len(lines)), 2), "a long, b long"
    )
    assert_same_rows(
        LineSimilarity().verified(pairs_df, lines_df), [(0, 1), (1, 2), (3, 4)]
    )


def test_bitmap_and_prefix_filters_prune_most_pairs_without_false_negatives(spark):
    lines = banner_lines(80) + [
        replace_random_words(random_text("family", 60), i, i % 5 + 1) for i in range(60)
    ]
    members_df = table(spark, enumerate(lines), "id", "text")
    members_df = members_df.selectExpr(
        "0 AS crowd",
        "id AS node",
        "id AS class",
        "id > 0 AS is_outside",
        "text AS line",
    )
    similarity = LineSimilarity()
    bitmaps_df = similarity.bitmaps(members_df)
    prefixes_df = similarity.rare_prefixes(members_df)
    for pairs_df in (
        similarity.close_by_bitmap(bitmaps_df),
        similarity.close_by_prefix(prefixes_df),
    ):
        candidates = {tuple(pair) for pair in pairs_df.collect()}
        assert set(find_similar_pairs(lines)) <= candidates
        assert len(candidates) < 0.1 * math.comb(len(lines), 2)


def test_empty_input(spark):
    assert remove_repeated_lines(create_docs_df(spark, [])).count() == 0
