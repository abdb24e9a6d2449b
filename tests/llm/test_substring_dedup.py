"""Test substring deduplication against a brute-force reference that counts every sliding window."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_docs_df,
    replace_random_words,
    edge_case_docs,
    random_text,
    sample_docs,
    split_words,
)
from tests.support import assert_same_rows
from tickerloom.llm.recompression import find_anchor_spans
from tickerloom.llm.substring_dedup import remove_duplicate_substrings
from tickerloom.llm.words import hash_columns, concat_ranges, window_starts


def brute_force_substring_dedup(docs, window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in docs]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    rows = []
    for (doc_id, _), words, ngrams in zip(docs, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        rows.append((doc_id, len(words), len(removed), starts, ends, deduped_text))
    return rows


def assert_matches_reference(spark, docs, window: int, block_bytes: int) -> None:
    result_df = remove_duplicate_substrings(
        create_docs_df(spark, docs), window, block_bytes
    )
    columns = ("doc_id", "n_words", "n_removed", "removed.start", "removed.end", "text")
    assert_same_rows(
        result_df.select(*columns), brute_force_substring_dedup(docs, window)
    )


@pytest.mark.parametrize("window", [1, 2, 6, 35, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 1000])
def test_identical_windows_share_anchor_regardless_of_context(window, alphabet):
    rng = np.random.default_rng(alphabet)
    passages = rng.integers(alphabet, size=(30, window))
    anchor_by_window = {}
    for _ in range(40):
        parts = [
            part
            for i in rng.integers(30, size=6)
            for part in (passages[i], rng.integers(alphabet, size=i % 7))
        ]
        words = np.concatenate(parts)
        doc_lengths = np.diff([0, rng.integers(len(words)), len(words)])
        spans = find_anchor_spans(hash_columns(words), doc_lengths, window)
        starts = concat_ranges(spans.start, spans.n_windows)
        assert np.array_equal(starts, window_starts(doc_lengths, window))
        for start, anchor in zip(starts, np.repeat(spans.anchor, spans.n_windows)):
            assert (
                anchor_by_window.setdefault(
                    words[start : start + window].tobytes(), anchor
                )
                == anchor
            )


def test_anchor_spans_cover_many_windows_on_average():
    assert (
        len(
            find_anchor_spans(
                hash_columns(np.arange(20_000)), np.array([20_000]), 35
            ).start
        )
        < 20_000 / 7
    )


def test_matches_reference_on_synthetic_and_sample_docs(spark, unmerged):
    passages = [
        random_text("short", 34),
        random_text("exact", 35),
        random_text("hot", 80),
        "la " * 36,
        "tick tock " * 30,
    ]
    synthetic_texts = [
        f"{random_text(i, i % 40)}\n{passages[i % 5]}\t{random_text(-i, i % 3)}"
        for i in range(1, 120)
    ]
    split_passage = random_text("split", 40).split(" ")
    edge_cases = [
        " ".join(split_passage[:20]),
        " ".join(split_passage[20:]),
        " ".join(split_passage),
        "solo " * 35,
    ]
    edge_cases += [
        f"{random_text('self', 40)} and {random_text('self', 40)}",
        *(replace_random_words(random_text("base", 300), i, 4) for i in range(9)),
    ]
    assert_matches_reference(
        spark,
        edge_case_docs()
        + sample_docs(1000)
        + list(enumerate(synthetic_texts + edge_cases, 5_000)),
        35,
        200_000,
    )


def test_matches_reference_on_two_word_vocabulary(spark):
    rng = random.Random(3)
    docs = [
        (i, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(80)))) for i in range(60)
    ]
    assert_matches_reference(spark, docs, 20, 2_000)


def test_empty_input_and_docs_shorter_than_window(spark):
    assert_matches_reference(spark, [], 35, 1_000)
    assert_matches_reference(spark, [(1, None), (2, "a b")], 35, 1_000)
