"""Document quality rules, and host-level filtering based on each host's rule failure rate.

A host's failure rate is shrunk towards the corpus rate with a beta prior fitted to all hosts, so that
a small site is not rejected for two bad pages while a large site's estimate is driven by its own data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.llm.frames import doc_key, join_lookup, stored, to_valid_text
from tickerloom.llm.words import (
    SpanHashes,
    window_coverage_mask,
    segment_ids,
    segment_sums,
    split_words,
    slice_texts_by_bytes,
    window_starts,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Minimum and maximum prior weight, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1_000.0)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds. The first two are the base rules; failing either rejects the document.

    The others also flag legitimate pages, such as code or lists, so they only affect the host's failure rate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_percent: int = 10
    max_dup_lines_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> str:
        """Return a SQL predicate on the signals that is true if the text is too short or too repetitive."""
        return f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"

    def any_failed(self) -> str:
        """Return a SQL predicate on the signals that is true if the text fails any rule."""
        min_length, max_length = self.mean_word_length
        return f"""{self.base_failed()}
            OR 100 * n_symbols > {self.max_symbols_percent} * n_words
            OR 100 * n_dup_lines > {self.max_dup_lines_percent} * n_lines
            OR word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words"""


class BetaPrior(NamedTuple):
    """Prior on a host's failure rate, as pseudo-counts of failed (`alpha`) and passed (`beta`) documents."""

    alpha: float
    beta: float


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Return `doc_id`, the `SIGNALS`, `base_failed`, `kept`, `rule_failed`, `host` and `host_failure_rate` per row.

    A document is kept if it passes the base rules and its host is not rejected. A null text has no
    words and so fails. Hosts are compared in lower case; a null host is never rejected.
    Duplicate rows are counted separately. The texts are read once and never shuffled.
    """
    signals_df = stored(_measure_documents(docs, host, rules))
    host_stats = stored(
        evaluate_hosts(signals_df, rules).select(
            "host", "host_failure_rate", "host_rejected"
        )
    )
    kept_expr = "NOT base_failed AND host_rejected IS NOT TRUE AS kept"
    joined_df = join_lookup(signals_df, host_stats, ["host"], "left")
    return joined_df.selectExpr(
        "doc_id",
        *SIGNALS,
        "base_failed",
        kept_expr,
        "rule_failed",
        "host",
        "host_failure_rate",
    )


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all their original columns.

    The signals are computed twice, which is cheaper than shuffling the texts to join them to the results.
    """
    host_stats = evaluate_hosts(_measure_documents(docs, host, rules), rules)
    rejected_hosts = stored(
        host_stats.filter("host_rejected").select("host", "host_rejected")
    )
    df = docs.select(
        _normalise_host(host), doc_key().alias("doc"), F.struct("*").alias("row")
    )
    df = join_lookup(df, rejected_hosts, ["host"], "left", salt="doc").filter(
        "host_rejected IS NULL"
    )
    signals_df = df.select(
        "row", compute_signals(to_valid_text("row.text")).alias("signals")
    ).select("row", "signals.*")
    return signals_df.filter(f"NOT ({rules.base_failed()})").select("row.*")


def evaluate_hosts(signals_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Aggregate `rule_failed` by `host` into `n_docs`, `n_failed`, the smoothed failure rate and a rejection flag."""
    count_exprs = named_columns(n_docs="count(*)", n_failed="count_if(rule_failed)")
    host_counts = stored(
        signals_df.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    )
    alpha, beta = fit_prior(host_counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Hosts are weighted equally, so that a very large host does not dominate its own prior. The
    sampling variance caused by small document counts is subtracted from the observed variance.
    """
    moments = host_counts.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    )
    mean, variance, mean_inverse_size = (value or 0.0 for value in moments.first())
    min_weight, max_weight = _PRIOR_WEIGHTS
    weight = max_weight
    if variance > 0 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        )
    # The prior guards against false rejections, so cap its mean to never assume that most documents fail.
    mean = min(mean, 0.5)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def compute_signals(text: Column) -> Column:
    """Return a struct column with the `SIGNALS` of a non-null text.

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, `n_dup_lines`
    those that duplicate an earlier line, and `n_repeat_words` the words in windows of `REPEAT_WINDOW`
    words that occur more than once in the text.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>")
    def signals_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            matrix = np.hstack(
                [_signal_matrix(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
            )
            yield pa.StructArray.from_arrays(list(matrix), SIGNALS)

    return signals_udf(text)


def _normalise_host(column: str) -> Column:
    return F.lower(F.col(column).cast("string")).alias("host")


def _measure_documents(docs: DataFrame, host: str, rules: Rules) -> DataFrame:
    df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _normalise_host(host),
        compute_signals(to_valid_text()).alias("signals"),
    )
    failure_flags = named_columns(
        base_failed=rules.base_failed(), rule_failed=rules.any_failed()
    )
    return df.select("doc_id", "host", "signals.*").select("*", *failure_flags)


def _signal_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per signal in `SIGNALS` and one column per text."""
    words = split_words(texts)
    word_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.per_text
    )
    symbol_line_counts = np.array(
        [
            _count_symbols_and_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    ).T
    starts = window_starts(words.per_text, REPEAT_WINDOW)
    text_indices = segment_ids(words.per_text)[starts].view(np.uint64)
    window_hashes = (
        SpanHashes(words.hashes())(starts, starts + REPEAT_WINDOW) + text_indices
    )
    sorted_hashes = np.sort(window_hashes)
    is_repeated = pc.is_in(
        window_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    ).to_numpy(zero_copy_only=False)
    n_repeat_words = segment_sums(
        window_coverage_mask(len(words.codes), starts[is_repeated], REPEAT_WINDOW),
        words.per_text,
    )
    return np.vstack([words.per_text, word_chars, symbol_line_counts, n_repeat_words])


def _count_symbols_and_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
    )
