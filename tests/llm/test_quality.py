"""Test quality signals against a pure Python reference, and host filtering on hosts of known quality."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    edge_case_docs,
    random_text,
    sample_docs,
    table,
    split_words,
)
from tests.support import assert_same_rows
from tickerloom.llm import quality

COLUMNS = ("doc_id", "text", "source")


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_signals_match_reference(spark):
    threshold_text = (
        f"{random_text('a', 15)} {random_text('b', 70)} {random_text('a', 15)}"
    )
    boundary_docs = [
        (-20, "a\n \n \na\na\r\n<b>|"),
        (-21, "go " * 9),
        (-22, threshold_text),
        (-23, random_text("c", 20)),
    ]
    docs = edge_case_docs() + boundary_docs + sample_docs(300)
    evaluated_df = quality.evaluate_documents(
        table(spark, [(*doc, None) for doc in docs], *COLUMNS)
    )
    expected = [
        (doc_id, *(signals := reference_signals(text)), not signals[-1])
        for doc_id, text in docs
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", *quality.SIGNALS, "base_failed", "kept"), expected
    )


def test_drops_large_low_quality_host_but_keeps_small_sample_host(spark):
    host_counts = {f"site{i}": (20, i % 4) for i in range(40)} | {
        "SPAM": (400, 300),
        "tiny": (3, 2),
        None: (10, 9),
    }
    rows = [
        (i, random_text(i, 5 if i < n_failed else 30), host)
        for host, (n, n_failed) in host_counts.items()
        for i in range(n)
    ]
    docs_df = table(spark, rows, *COLUMNS)
    expected = [
        row for row in rows if row[2] != "SPAM" and len(split_words(row[1])) == 30
    ]
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select(*COLUMNS), expected)
    evaluated_df = quality.evaluate_documents(docs_df).filter("kept")
    assert_same_rows(
        evaluated_df.select("doc_id", "host"),
        [(doc_id, host) for doc_id, _, host in expected],
    )


def test_fit_prior_recovers_simulated_beta_parameters(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 60, 5_000)
    counts = zip(
        n_docs.tolist(), rng.binomial(n_docs, rng.beta(2, 8, len(n_docs))).tolist()
    )
    prior = quality.fit_prior(
        spark.createDataFrame(list(counts), "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_empty_input(spark):
    assert quality.evaluate_documents(table(spark, [], *COLUMNS)).count() == 0
