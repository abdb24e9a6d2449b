"""Test the Katz backoff model against a textbook recursive implementation and check its normalization."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    create_docs_df,
    edge_case_docs,
    sample_docs,
    split_words,
)
from tests.support import assert_same_rows, get_stage_metrics
from tickerloom.llm import katz
from tickerloom.llm.good_turing import (
    FALLBACK_DISCOUNT,
    MIN_DISCOUNT,
    Discounts,
    count_totals,
)

END = ""


def tokens_of(text: str | None) -> list[str]:
    return [END, *split_words(ascii_lower(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for n in range(min(order, i + 1)):
                    self.after[tuple(tokens[i - n : i])][tokens[i]] += 1
        counts = [
            [
                c
                for h, successors in self.after.items()
                if len(h) == n
                for c in successors.values()
            ]
            for n in range(order)
        ]
        self.discounts = [
            Discounts(count_totals(np.array(ngram_counts, np.int64)))
            for ngram_counts in counts
        ]
        self.totals = {
            history: successors.total() for history, successors in self.after.items()
        }
        self.weight = cache(self.weight)

    def weight(self, history: tuple) -> float:
        leftover_mass = 1 - math.fsum(
            self.probability(history, word) for word in self.after[history]
        )
        lower_order_mass = (
            math.fsum(
                self.probability(history[1:], word) for word in self.after[history]
            )
            if history
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str) -> float:
        if count := self.after[history][word]:
            return self.discounts[len(history)](count) / self.totals[history]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        unigram_counts = self.after[()]
        n = self.totals.get((), 0)
        base_score = sum(
            math.log10((unigram_counts[token] + 1) / (n + len(unigram_counts) + 1))
            for token in tokens[1:]
        )
        histories = (
            tuple(tokens[max(i - self.order + 1, 0) : i]) for i in range(1, len(tokens))
        )
        score = sum(
            math.log10(self.probability(*ngram)) for ngram in zip(histories, tokens[1:])
        )
        return (
            len(tokens) - 1,
            sum(token in unigram_counts for token in tokens[1:]),
            n,
            base_score,
            score,
        )


def generate_markov_docs(n: int, seed: int) -> list[tuple[int, str]]:
    """Generate `n` documents from a Markov chain in which each word depends strongly on the previous one."""
    rng = random.Random(seed)

    def generate_text() -> str:
        words = [rng.randrange(60)]
        while rng.random() < 0.95:
            words.append((words[-1] * 7 + int(rng.paretovariate(1))) % 60)
        return " ".join(f"W{word}" for word in words)

    return [(i, generate_text()) for i in range(n)]


def test_discounts_match_hand_computed_values():
    discounts = Discounts([10_000, 2_000, 1_000, 300, 150, 90, 60, 40])
    cutoff_ratio = 6 * 40 / 1_000
    expected = [
        (0.6 - cutoff_ratio) / (1 - cutoff_ratio),
        (1.5 - 2 * cutoff_ratio) / (1 - cutoff_ratio),
        9 - MIN_DISCOUNT,
    ]
    assert discounts(np.array([1, 2, 9])) == pytest.approx(expected)
    assert Discounts(count_totals(np.array([1, 1])))(1) == 1 - FALLBACK_DISCOUNT


def test_training_and_held_out_scores_match_reference(spark, unmerged):
    docs = edge_case_docs() + sample_docs(150)
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in docs
    ]
    reference = ReferenceKatzModel(
        [text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out],
        katz.ORDER,
    )
    held_out_condition = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    expected = [
        (doc_id, is_held_out, *reference.row(text))
        for (doc_id, text), is_held_out in zip(docs, held_out)
    ]
    assert_same_rows(
        katz.train_and_score(
            create_docs_df(spark, docs), held_out_condition, block_bytes=60_000
        ),
        expected,
    )


def test_saved_trigram_model_is_normalized_and_predicts_unseen_text(spark, tmp_path):
    train_docs = generate_markov_docs(300, 1)
    test_docs = [*generate_markov_docs(40, 2), (-1, None), (-2, "W1 never seen W2")]
    katz.train(
        create_docs_df(spark, train_docs), str(tmp_path), order=3, block_bytes=5_000
    )
    scores = katz.score(
        create_docs_df(spark, test_docs), katz.KatzModel.load(spark, str(tmp_path))
    ).toArrow()
    reference = ReferenceKatzModel([text for _, text in train_docs], 3)
    assert_same_rows(
        scores, [(doc_id, *reference.row(text)) for doc_id, text in test_docs]
    )
    vocabulary = [*reference.after[()], "unknown"]
    for history in list(reference.after)[:200]:
        assert math.fsum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)
    assert sum(scores["score"].to_pylist()) > 0.7 * sum(
        scores["base_score"].to_pylist()
    )


@pytest.mark.parametrize("order", [2, 4])
def test_backoff_weight_is_consistent_across_shards(spark, order):
    texts = [f"of the w{i % 70} of the w{i % 3} only one way" for i in range(100)]
    docs = list(
        enumerate(
            [
                *texts,
                "of the of",
                "only one w1 of the new",
                "w1 of the way",
                "one",
                None,
            ]
        )
    )
    scores_df = katz.train_and_score(
        create_docs_df(spark, docs),
        F.col("doc_id") >= 100,
        order=order,
        block_bytes=400,
    )
    reference = ReferenceKatzModel(texts, order)
    assert_same_rows(
        scores_df,
        [(doc_id, doc_id >= 100, *reference.row(text)) for doc_id, text in docs],
    )


def test_no_single_stage_shuffles_all_ngrams(spark):
    # Use synthetic random words so that nearly all bigrams and trigrams are distinct.
    words = np.random.default_rng(5).integers(5_000, size=(400, 1_000))
    docs_df = create_docs_df(
        spark,
        [(i, " ".join(f"w{word}" for word in row)) for i, row in enumerate(words)],
    )

    def run_job() -> None:
        assert katz.train_and_score(
            docs_df, F.col("doc_id") % 7 == 2, block_bytes=190_000
        ).count() == len(words)

    assert max(get_stage_metrics(spark, run_job, "shuffleWriteBytes")) < 5 * words.size


def test_load_rejects_model_with_incompatible_sharding(spark, tmp_path):
    spark.sql("SELECT 3 AS n, 1 AS n_shards").write.parquet(f"{tmp_path}/settings")
    with pytest.raises(ValueError, match="train it again"):
        katz.KatzModel.load(spark, str(tmp_path))


def test_default_model_uses_trigram_context(spark):
    docs = [(0, "a x b"), (0, "c x d")] * 10 + [(1, "a x b"), (2, "a x d")]
    scores_df = katz.train_and_score(create_docs_df(spark, docs), F.col("doc_id") > 0)
    score_by_id = dict(scores_df.select("doc_id", "score").collect())
    assert score_by_id[1] > score_by_id[2] + 1


def test_empty_training_set(spark):
    assert katz.train_and_score(create_docs_df(spark, []), F.lit(False)).count() == 0
    scores_df = katz.train_and_score(create_docs_df(spark, [(1, "a b")]), F.lit(True))
    assert_same_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
