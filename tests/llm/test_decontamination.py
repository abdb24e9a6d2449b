"""Test benchmark decontamination against a brute-force edit distance reference. Benchmark items are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    edge_case_docs,
    random_text,
    table,
)
from tests.support import assert_same_rows
from tickerloom.llm import decontamination, qgram_filter
from tickerloom.llm.qgram_filter import PassageSearch, normalised


def min_edit_distance(passage: np.ndarray, text: np.ndarray) -> int:
    costs = [0] * (len(text) + 1)
    for passage_char in passage.tolist():
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text.tolist()):
            costs.append(
                min(
                    prev_costs[i] + (passage_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def corrupt_text(text: str, rng: random.Random, n_edits: int) -> str:
    """Apply `n_edits` random character edits, all of the same type to maximize alignment drift."""
    n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice("abcd") * n_inserted
            + text[position + n_deleted :]
        )
    return text


@pytest.mark.parametrize("hits_per_step", [50, 100_000])
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, hits_per_step
):
    monkeypatch.setattr(qgram_filter, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(hits_per_step)
    search = PassageSearch(passage_chars=40, min_chars=10, edit_percent=13, q=5)

    def random_chars(n: int) -> str:
        return "".join(rng.choices("abcd", k=n))

    items = [
        random_chars(9),
        random_chars(12),
        random_chars(31),
        random_chars(40),
        random_chars(70),
        "ab" * 20,
    ]
    copies = [
        corrupt_text(rng.choice(items), rng, rng.randrange(9)) for _ in range(120)
    ]
    texts = [
        "",
        *(
            random_chars(rng.choice([0, 3, 20]))
            + copy
            + random_chars(rng.choice([0, 11]))
            for copy in copies
        ),
    ]
    expected = []
    for text_idx, text in enumerate(map(normalised, texts)):
        for item_idx, item in enumerate(map(normalised, items)):
            passages = [
                item[start : start + 40]
                for start in range(max(len(item) - 39, 1))
                if len(item) >= 10
            ]
            edits = min(
                (min_edit_distance(passage, text) for passage in passages), default=99
            )
            if edits <= min(len(item), 40) * 13 // 100:
                expected.append((text_idx, item_idx, edits))
    assert 30 < len(expected) < 100
    assert_same_rows(
        search.matches(search.index(items), texts)[:, [0, 1, 3]].tolist(), expected
    )


@pytest.mark.parametrize("n_chars", [100, 120])
def test_finds_partial_match_at_every_offset(n_chars):
    item = random_text("item", 90).replace(" ", "-")
    search = PassageSearch()
    starts = range(len(item) - n_chars + 1)
    texts = [f"<<{item[start : start + n_chars]}>>" for start in starts]
    matches = search.matches(search.index([random_text("other", 30), item]), texts)
    assert matches.tolist() == [[start, 1, start, 0, 102] for start in starts]


@pytest.mark.parametrize("n_edits", [8, 9])
def test_edit_distance_threshold_is_independent_of_offset(n_edits):
    item = random_text("item", 90).replace(" ", "-")
    search = PassageSearch()
    passages = [list(item[start : start + 100]) for start in range(len(item) - 99)]
    # Space out the synthetic edits so they invalidate as many q-grams as possible.
    for passage in passages:
        passage[9 : 10 * n_edits : 10] = "#" * n_edits
    matches = search.matches(search.index([item]), [*map("".join, passages)])
    assert matches.tolist() == [
        [start, 0, start, 8, 100] for start in range(len(passages)) if n_edits == 8
    ]


@pytest.fixture
def leaky(spark):
    long_item = random_text("long item", 90)
    short_item = random_text("short item", 9)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "word"),
        (4, None),
        (5, ""),
        (None, random_text("nameless", 20)),
    ]
    docs = [
        (1, f"{random_text(1, 50)} {long_item} {random_text(2, 50)}"),
        (2, short_item.upper().replace(" ", " \n")),
        (
            3,
            f"{random_text(3, 40_000)} {long_item[150:330]} and {short_item[:20]}#{short_item[21:]}",
        ),
        (4, random_text("nameless", 20)),
        (5, f"{long_item[:60]} {random_text(5, 50)}"),
        (6, replace_random_words(long_item, 6, 45)),
        (7, f"{short_item[:20]}{short_item[22:]}"),
    ]
    return create_docs_df(spark, edge_case_docs() + docs), table(
        spark, items, "item_id", "text"
    )


def test_reports_exact_partial_and_fuzzy_matches(leaky):
    clean_rows = [
        (doc_id, False, 0, [], None)
        for doc_id in [*(doc_id for doc_id, _ in edge_case_docs()), 5, 6]
    ]
    contaminated_rows = [
        (1, True, 1, [1], 0),
        (2, True, 1, [2], 0),
        (3, True, 2, [1, 2], 0),
        (4, True, 0, [], 0),
    ]
    assert_same_rows(
        decontamination.contamination_report(*leaky),
        [*clean_rows, *contaminated_rows, (7, True, 1, [2], 2)],
    )


def test_chunked_benchmark_index_finds_same_leaks(leaky):
    leaks_df = decontamination.find_leaks(*leaky, chars_per_index=300).select(
        "doc.doc_id", "item_id", "edits"
    )
    assert_same_rows(
        leaks_df, [(1, 1, 0), (2, 2, 0), (3, 1, 0), (3, 2, 1), (4, None, 0), (7, 2, 2)]
    )


def test_empty_tables(spark, leaky):
    docs_df, benchmark_df = leaky
    assert (
        decontamination.contamination_report(
            create_docs_df(spark, []), benchmark_df
        ).count()
        == 0
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df
    )
