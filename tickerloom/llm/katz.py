"""An n-gram language model with Good-Turing discounts and Katz backoff (1987), trained and applied on Spark.

Texts are lower-cased (ASCII only) and split into words, and an end token is appended. The same
token serves as the history of the first word. Nothing is pruned or sampled.

The model is one table per order, hash-partitioned into shards. For orders above 1, a shard stores each
of its histories once, with its backoff weight, and then the words that follow it, with their counts.
To avoid skew, the words after a frequent history are salted across several shards; the history's weight
is stored in the first, its *primary shard*. No table is collected or broadcast: document blocks send
their distinct n-grams to the shards, which respond with the counts. During training, the same exchange
also aggregates the counts.

The n-grams are several times the size of their text, so they are shuffled in sequential *waves*. Each
wave covers a subset of the shards, and its shuffle files are deleted before the next one starts.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.blocks import (
    BLOCK_SCHEMA,
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Arrays,
    ShardedKeys,
    Messages,
    ReceivedRows,
    serialize_block,
    count_shards,
    cogroup_blocks,
    doc_ids,
    map_blocks,
    serialize_messages,
    row_hashes,
    build_text_blocks,
    totals,
)
from tickerloom.llm.frames import (
    ScratchTables,
    select_id_and_text,
    scratch_tables,
    stored,
)
from tickerloom.llm.good_turing import N_TOTALS, Discounts, count_totals
from tickerloom.llm.words import (
    hash_columns,
    hash_strings,
    segment_ids,
    concat_ranges,
    segment_sums,
    split_words,
    segment_offsets,
)
from tickerloom.workspace import new_scratch_path

ORDER = 3

_END = ""
_MAX_WAVES = 5
_MIN_SHARDS_PER_WAVE = 4
# A history is salted across one more shard for every (tokens per shard / _SLICES_PER_SHARD) occurrences.
_SLICES_PER_SHARD = 16
_REPLY_OR_SHARD_SCHEMA = f"{MESSAGE_SCHEMA}, totals array<bigint>, shard binary"
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A stored model: one table per n-gram order, starting with unigrams, and the unigram table's shard count."""

    tables: tuple[DataFrame, ...]
    n_shards: int

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load the model that a completed `train` run wrote to `model_dir`."""
        settings = spark.read.parquet(f"{model_dir}/settings").first()
        if "by_history" not in settings:
            raise ValueError(
                f"The model in {model_dir} is not sharded by history; train it again."
            )
        tables = tuple(
            _read_table(spark, f"{model_dir}/{n}-grams")
            for n in range(1, settings.n + 1)
        )
        return KatzModel(tables, settings.n_shards)


def train(
    docs: DataFrame, model_dir: str, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Train on all rows and save the model to a new `model_dir`. Null texts count as empty; duplicates are kept."""
    with _Corpus() as corpus:
        return _train(corpus, docs, F.lit(False), model_dir, order, block_bytes)


def score(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `score` is the text's log10 probability. All out-of-vocabulary words map to one token, which gets the
    probability mass discounted from the known words. `base_score` is a baseline from an add-one unigram
    model. A null or empty text is just the end token, and a model trained on no data scores every
    text 0. Rows are never joined by id, so ids may be null or duplicated.
    """
    spark = docs.sparkSession
    discounts = [_fit_discounts(table) for table in model.tables]
    layout = _ShardLayout(model.n_shards, discounts[0].n_tokens)
    with _Corpus() as corpus:
        corpus.replace(_tokenise_docs(docs, F.lit(True), block_bytes))
        corpus.replace(_with_word_ids(corpus.blocks, model.tables[0], layout.n_shards))
        for n, table in enumerate(model.tables[1:], 2):
            with scratch_tables(spark) as scratch:
                wave_responses = [
                    _look_up_ngrams(corpus.blocks, n, table, layout, wave)
                    for wave in layout.waves
                ]
                responses = scratch.stored_in_turn(wave_responses)
                corpus.replace(
                    *_with_counts(
                        corpus.blocks, responses, layout, discounts[:n], len(discounts)
                    )
                )
        return _apply_backoff_weights(corpus.blocks, model).drop("held_out")


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    model_dir: str | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on rows where `held_out` is not true, then `score` all rows, tokenising once. Adds a `held_out` column."""
    with _Corpus() as corpus:
        model = _train(
            corpus,
            docs,
            held_out,
            model_dir or new_scratch_path(docs.sparkSession),
            order,
            block_bytes,
        )
        return _apply_backoff_weights(corpus.blocks, model)


class _Corpus(ExitStack):
    """Holds the materialised document `blocks`. Each step replaces them, and only the latest are kept."""

    def replace(self, *dfs: DataFrame) -> None:
        with self.pop_all():
            scratch = self.enter_context(scratch_tables(dfs[0].sparkSession))
            self.blocks = scratch.stored_in_turn(dfs)


class _ShardLayout(NamedTuple):
    """Assigns n-grams to shards and waves for a model trained on `n_tokens` tokens.

    A history's last word determines its wave, so a block can select a wave's n-grams without hashing the others.
    """

    n_shards: int
    n_tokens: int

    @property
    def waves(self) -> range:
        return range(min(max(self.n_shards // _MIN_SHARDS_PER_WAVE, 1), _MAX_WAVES))

    @property
    def per_wave(self) -> int:
        return math.ceil(self.n_shards / len(self.waves))

    def in_wave(self, wave: int) -> Column:
        return F.col("block").between(
            wave * self.per_wave, (wave + 1) * self.per_wave - 1
        )

    def of_histories(
        self, histories: Sequence[np.ndarray], salts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each history's primary shard id, offset by `salts` within the same wave."""
        wave_offsets = ((hash_columns(*histories) >> 1) + salts) % self.per_wave
        return histories[-1].astype(np.int64) % len(
            self.waves
        ) * self.per_wave + wave_offsets.view(np.int64)

    def of_grams(
        self, words: Sequence[np.ndarray], history_counts: np.ndarray
    ) -> np.ndarray:
        tokens_per_salt = self.n_tokens // (self.n_shards * _SLICES_PER_SHARD) + 1
        n_salts = history_counts.astype(np.uint64) // tokens_per_salt + 1
        return self.of_histories(words[:-1], hash_columns(words[-1]) % n_salts)


class _Grams(NamedTuple):
    """A block's distinct candidate n-grams for one wave: those whose (n-1)-gram prefix and suffix were both seen.

    They are sorted by `shards`. `firsts` holds the end position of each one's first occurrence, and
    `codes` holds the index of the n-gram ending at each token position in `ends`.
    """

    words: list[np.ndarray]
    shards: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray

    @staticmethod
    def of(block: Arrays, n: int, layout: _ShardLayout, wave: int) -> "_Grams":
        word_ids, codes = block["word_id"], block["codes"]
        ends = np.flatnonzero(
            _has_marked_history(block, n, (word_ids % len(layout.waves) == wave)[codes])
        )
        history_counts = _get_ngram_counts(block, n - 1, ends - 1)
        is_candidate = (history_counts > 0) & (
            _get_ngram_counts(block, n - 1, ends) > 0
        )
        ends = ends[is_candidate]
        keys = ShardedKeys([word_ids[codes[ends - lag]] for lag in reversed(range(n))])
        keys = _reshard_keys(
            keys,
            layout.of_grams(keys.columns, history_counts[is_candidate][keys.firsts]),
        )
        return _Grams(keys.columns, keys.shards, ends[keys.firsts], ends, keys.codes)


def _reshard_keys(keys: ShardedKeys, shard_ids: np.ndarray) -> ShardedKeys:
    """Replace the keys' hash-based shards with `shard_ids` and re-sort the keys by shard, in place."""
    sort_indices = np.argsort(_downcast(shard_ids), kind="stable")
    keys.codes, keys.firsts, keys.shards = (
        _invert_permutation(sort_indices)[keys.codes],
        keys.firsts[sort_indices],
        shard_ids[sort_indices],
    )
    keys.columns = [column[sort_indices] for column in keys.columns]
    return keys


def _get_ngram_counts(
    block: Arrays, n: int, ends: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return the model's counts for the block's n-grams ending at the token positions `ends`."""
    return (
        block["word_count"][block["codes"][ends]]
        if n == 1
        else block[f"count_{n}"][ends]
    )


def _has_marked_history(block: Arrays, n: int, mask: np.ndarray) -> np.ndarray:
    """Return, for each token, whether an n-gram ends there and `mask` is true at the last token of its history.

    The history of a token's n-gram is the (n-1)-gram ending at the previous token. A block's last token is an
    end token, so rolling it to the front gives the first document its start token.
    """
    mask = np.roll(mask, 1)
    mask[
        concat_ranges(
            segment_offsets(block["n_tokens"]), np.minimum(block["n_tokens"], n - 2)
        )
    ] = False
    return mask


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    max_value = values.max(initial=0)
    return (
        values.astype(np.min_scalar_type(max_value)) if max_value < 1 << 32 else values
    )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _places(
    lookup_keys: Sequence[np.ndarray], table_keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index in `table_keys` of each row of `lookup_keys`, or -1 if it is missing."""
    return (
        pc.index_in(row_hashes(lookup_keys), pa.array(row_hashes(table_keys)))
        .fill_null(-1)
        .to_numpy()
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.union(b), dfs)


def _read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        spark.read.schema(BLOCK_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(table_dir)
    )


def _tokenise_docs(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    def build_block(batch: pa.RecordBatch) -> Arrays:
        words = split_words(pc.ascii_lower(batch["text"]))
        return {
            "codes": np.insert(words.codes + 1, np.cumsum(words.per_text), 0),
            "word_hash": np.append(
                hash_strings(pa.array([_END])), hash_strings(words.vocabulary)
            ),
            "n_tokens": words.per_text + 1,
            "held_out": batch["held_out"].to_numpy(zero_copy_only=False),
        }

    return build_text_blocks(
        select_id_and_text(docs, held_out.eqNullSafe(True).alias("held_out")),
        build_block,
        block_bytes,
    )


def _train(
    corpus: _Corpus,
    docs: DataFrame,
    held_out: Column,
    model_dir: str,
    order: int,
    block_bytes: int,
) -> KatzModel:
    """Train and return the model, leaving all documents in `corpus`, ready for `_apply_backoff_weights`."""
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more.")
    spark = docs.sparkSession
    corpus.replace(_tokenise_docs(docs, held_out, block_bytes))
    n_shards = count_shards(corpus.blocks, block_bytes)
    unigrams = stored(_count_words(corpus.blocks, n_shards), f"{model_dir}/1-grams")
    corpus.replace(_with_word_ids(corpus.blocks, unigrams, n_shards))
    discounts = [_fit_discounts(unigrams)]
    layout = _ShardLayout(n_shards, discounts[0].n_tokens)
    for n in range(2, order + 1):
        with ExitStack() as stack:
            scratch_by_wave = [
                stack.enter_context(scratch_tables(spark)) for _ in layout.waves
            ]
            wave_results = [
                scratch_by_wave[wave].stored(
                    _count_ngrams(corpus.blocks, n, layout, wave)
                )
                for wave in layout.waves
            ]
            responses = (
                _union(wave_results)
                .filter("sender IS NOT NULL")
                .drop("totals", "shard")
            )
            ngrams_by_wave = [
                df.filter("sender IS NULL").selectExpr(
                    "block", "totals", "shard AS payload"
                )
                for df in wave_results
            ]
            discounts = [*discounts, _fit_discounts(_union(ngrams_by_wave))]
            corpus.replace(
                *_with_counts(corpus.blocks, responses, layout, discounts, order)
            )
            _store_with_backoff(
                ngrams_by_wave,
                scratch_by_wave,
                layout,
                discounts,
                f"{model_dir}/{n}-grams",
            )
    spark.sql(
        "SELECT ? AS n, ? AS n_shards, true AS by_history", [order, n_shards]
    ).write.parquet(f"{model_dir}/settings")
    return KatzModel.load(spark, model_dir)


def _fit_discounts(table: DataFrame) -> Discounts:
    return Discounts(totals(table, N_TOTALS))


def _is_training(block: Arrays) -> np.ndarray:
    return np.repeat(~block["held_out"], block["n_tokens"])


def _count_words(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Build the unigram table. A word's id and hash map to the same shard modulo `n_shards`; id 0 means unknown."""

    def emit_counts(block_id: int, block: Arrays) -> pa.Table:
        counts = np.bincount(
            block["codes"][_is_training(block)], minlength=len(block["word_hash"])
        )
        keys = ShardedKeys([block["word_hash"][counts > 0]], n_shards)
        return serialize_messages(
            block_id, keys.shards, [*keys.columns, keys.counts(counts[counts > 0])]
        )

    def aggregate_counts(shard_id: int, _: Arrays, received: ReceivedRows) -> pa.Table:
        keys = ShardedKeys(received.columns[:1])
        counts = keys.counts(received.columns[1])
        sort_indices = np.argsort(-counts, kind="stable")
        word_ids = shard_id + n_shards * np.arange(1, len(sort_indices) + 1)
        table = {
            "word_hash": keys.columns[0][None, sort_indices],
            "words": word_ids[None],
            "count": counts[sort_indices],
        }
        return serialize_block(shard_id, table | {"totals": count_totals(counts)})

    return cogroup_blocks(
        [Messages(map_blocks(blocks, emit_counts, MESSAGE_SCHEMA), 2)],
        None,
        aggregate_counts,
        BLOCK_SCHEMA,
    )


def _count_ngrams(
    blocks: DataFrame, n: int, layout: _ShardLayout, wave: int
) -> DataFrame:
    """Count a wave's n-grams. Return its shards, and responses with the count of each block's n-grams, held out or not.

    Messages include what the backoff weight needs: the counts of the n-gram and its history, each minus its first word.
    """

    def emit_counts(block_id: int, block: Arrays) -> pa.Table:
        ngrams = _Grams.of(block, n, layout, wave)
        counts = np.bincount(
            ngrams.codes[_is_training(block)[ngrams.ends]], minlength=len(ngrams.firsts)
        )
        lower_order_counts = [
            _get_ngram_counts(block, n - offset, ngrams.firsts - offset + 1)
            for offset in (1, 2)
            if offset < n
        ]
        return serialize_messages(
            block_id, ngrams.shards, [*ngrams.words, counts, *lower_order_counts]
        )

    def aggregate_counts(shard_id: int, _: Arrays, received: ReceivedRows) -> pa.Table:
        keys = ShardedKeys(received.columns[:n])
        counts = keys.counts(received.columns[n])
        table = _build_ngram_shard(
            received.columns, n, keys.firsts[counts > 0], counts[counts > 0]
        )
        serialized_shard = serialize_block(shard_id, table).rename_columns(
            ["block", "totals", "shard"]
        )
        responses = serialize_messages(shard_id, received.senders, [counts[keys.codes]])
        return pa.concat_tables(
            [responses, serialized_shard], promote_options="default"
        )

    return cogroup_blocks(
        [Messages(map_blocks(blocks, emit_counts, MESSAGE_SCHEMA), n + min(n, 3))],
        None,
        aggregate_counts,
        _REPLY_OR_SHARD_SCHEMA,
    )


def _build_ngram_shard(
    columns: np.ndarray, n: int, row_indices: np.ndarray, counts: np.ndarray
) -> Arrays:
    """Build a shard from the `_count_ngrams` messages at `row_indices`. Words are sorted only to improve compression."""
    keys = ShardedKeys([column[row_indices] for column in columns[: n - 1]])
    history_sort_indices = np.argsort((keys.columns[-1] << 32) + keys.columns[0])
    sort_indices = np.argsort(
        (_invert_permutation(history_sort_indices)[keys.codes] << 32)
        + columns[n - 1][row_indices].astype(np.uint32)
    )
    history_rows = row_indices[keys.firsts[history_sort_indices]]
    ngram_rows = row_indices[sort_indices]
    table = {
        "histories": columns[: n - 1].take(history_rows, axis=1),
        "shorter_history_count": columns[n + 2 :].take(history_rows, axis=1),
        "n_next": keys.counts()[history_sort_indices],
        "next": columns[n - 1][ngram_rows],
        "count": counts[sort_indices],
        "suffix_count": columns[n + 1][ngram_rows],
    }
    return {name: _downcast(values) for name, values in table.items()} | {
        "totals": count_totals(counts)
    }


def _look_up_ngrams(
    blocks: DataFrame, n: int, table: DataFrame, layout: _ShardLayout, wave: int
) -> DataFrame:
    """Look up a wave's n-gram counts in a stored table, returning the same responses as `_count_ngrams`."""

    def emit_requests(block_id: int, block: Arrays) -> pa.Table:
        ngrams = _Grams.of(block, n, layout, wave)
        return serialize_messages(block_id, ngrams.shards, ngrams.words)

    def get_key_columns(shard: Arrays) -> list[np.ndarray]:
        return [*np.repeat(shard["histories"], shard["n_next"], axis=1), shard["next"]]

    requests = Messages(map_blocks(blocks, emit_requests, MESSAGE_SCHEMA), n)
    return _look_up(
        requests, table.filter(layout.in_wave(wave)), get_key_columns, ["count"]
    )


def _build_requests(
    blocks: DataFrame, get_keys: Callable[[Arrays], ShardedKeys]
) -> DataFrame:
    def emit_requests(block_id: int, block: Arrays) -> pa.Table:
        keys = get_keys(block)
        return serialize_messages(block_id, keys.shards, keys.columns)

    return map_blocks(blocks, emit_requests, MESSAGE_SCHEMA)


def _look_up(
    requests: Messages,
    table: DataFrame,
    get_key_columns: Callable[[Arrays], Sequence[np.ndarray]],
    values: Sequence[str],
) -> DataFrame:
    """Return messages with the table's `values` columns for each requested key, or zeros if the key is missing."""

    def look_up_in_shard(
        shard_id: int, shard: Arrays, received: ReceivedRows
    ) -> pa.Table:
        row_indices = (
            _places(received.columns, get_key_columns(shard))
            if shard
            else np.full(len(received.senders), -1)
        )
        return serialize_messages(
            shard_id,
            received.senders,
            [np.append(shard.get(name, []), 0)[row_indices] for name in values],
        )

    return cogroup_blocks([requests], table, look_up_in_shard, MESSAGE_SCHEMA)


def _with_word_ids(blocks: DataFrame, unigrams: DataFrame, n_shards: int) -> DataFrame:
    def get_word_keys(block: Arrays) -> ShardedKeys:
        return ShardedKeys([block["word_hash"]], n_shards)

    def add_word_ids(block_id: int, block: Arrays, received: ReceivedRows) -> pa.Table:
        block["word_id"], block["word_count"] = map(
            _downcast, received.columns[:, get_word_keys(block).codes]
        )
        del block["word_hash"]
        return serialize_block(block_id, block)

    responses = _look_up(
        Messages(_build_requests(blocks, get_word_keys), 1),
        unigrams,
        itemgetter("word_hash"),
        ["words", "count"],
    )
    return cogroup_blocks([Messages(responses, 2)], blocks, add_word_ids, BLOCK_SCHEMA)


def _with_counts(
    blocks: DataFrame,
    responses: DataFrame,
    layout: _ShardLayout,
    discounts: Sequence[Discounts],
    order: int,
) -> list[DataFrame]:
    """Add the counts for order `len(discounts)` to the blocks, in waves. At the highest order, apply `_score_block`."""
    n = len(discounts)

    def add_counts(block_id: int, block: Arrays, received: ReceivedRows) -> pa.Table:
        counts = _downcast(received.columns[0])
        block[f"count_{n}"] = np.zeros(len(block["codes"]), counts.dtype)
        for wave in layout.waves:
            ngrams = _Grams.of(block, n, layout, wave)
            block[f"count_{n}"][ngrams.ends] = counts[ngrams.codes]
            counts = counts[len(ngrams.firsts) :]
        return serialize_block(
            block_id, _score_block(block, discounts) if n == order else block
        )

    # Blocks are less than half the size of their n-grams, so half as many waves are enough.
    n_waves = math.ceil(len(layout.waves) / 2)
    wave_filters = (
        F.pmod(F.xxhash64("block"), n_waves) == wave for wave in range(n_waves)
    )
    return [
        cogroup_blocks(
            [Messages(responses.filter(in_wave), 1)],
            blocks.filter(in_wave),
            add_counts,
            BLOCK_SCHEMA,
        )
        for in_wave in wave_filters
    ]


def _store_with_backoff(
    ngrams_by_wave: Sequence[DataFrame],
    scratch_by_wave: Sequence[ScratchTables],
    layout: _ShardLayout,
    discounts: Sequence[Discounts],
    table_dir: str,
) -> None:
    """Move each wave of n-grams to `table_dir`, adding each history's log10 backoff weight as the bits of a double.

    The weight is the probability mass freed by discounting after the history, divided by the mass that the
    lower-order history gives to words never seen after this one. This makes the probabilities sum to exactly 1.
    """
    n = len(discounts)

    def sum_by_history(shard: Arrays) -> np.ndarray:
        count_columns = (
            shard["count"],
            discounts[-1](shard["count"]),
            discounts[-2](shard["suffix_count"]),
        )
        history_indices = segment_ids(shard["n_next"])
        sums = np.array(
            [np.bincount(history_indices, column) for column in count_columns],
            np.float64,
        )
        sums[2] /= shard["shorter_history_count"][0] if n > 2 else layout.n_tokens
        return sums

    def emit_salted_sums(shard_id: int, shard: Arrays) -> pa.Table:
        primary_shards = layout.of_histories(shard["histories"])
        salted_indices = np.flatnonzero(primary_shards != shard_id)
        salted_indices = salted_indices[np.argsort(primary_shards[salted_indices])]
        return serialize_messages(
            shard_id,
            primary_shards[salted_indices],
            [
                *shard["histories"][:, salted_indices],
                *sum_by_history(shard).view(np.int64)[:, salted_indices],
            ],
        )

    def compute_weights(
        shard_id: int, shard: Arrays, salted_sums: ReceivedRows
    ) -> pa.Table:
        # Salting may leave a history with no words in its primary shard, or a shard with no n-grams at all.
        empty = np.empty(0, np.int64)
        shard = shard or _build_ngram_shard(
            np.empty((n + 3, 0), np.int64), n, empty, empty
        )
        keys = ShardedKeys(
            np.hstack([shard["histories"], salted_sums.columns[: n - 1]])
        )
        sums = np.hstack(
            [sum_by_history(shard), salted_sums.columns[n - 1 :].view(np.float64)]
        )
        count, discounted_count, lower_order_mass = (
            np.bincount(keys.codes, column) for column in sums
        )
        is_primary = layout.of_histories(keys.columns) == shard_id
        weight = np.where(
            is_primary, (1 - discounted_count / count) / (1 - lower_order_mass), 1
        )
        histories = {
            "histories": _downcast(np.array(keys.columns)),
            "n_next": np.pad(shard["n_next"], (0, len(weight) - len(shard["n_next"]))),
            "backoff": np.log10(weight).view(np.int64),
        }
        return serialize_block(
            shard_id,
            histories | {name: shard[name] for name in ("next", "count", "totals")},
        )

    salted_sums = scratch_by_wave[-1].stored(
        map_blocks(_union(ngrams_by_wave), emit_salted_sums, MESSAGE_SCHEMA)
    )
    for wave, scratch in enumerate(scratch_by_wave):
        weighted = cogroup_blocks(
            [Messages(salted_sums.filter(layout.in_wave(wave)), n + 2)],
            ngrams_by_wave[wave],
            compute_weights,
            BLOCK_SCHEMA,
        )
        stored(weighted, f"{table_dir}/wave-{wave}")
        scratch.discard()


def _score_block(block: Arrays, discounts: Sequence[Discounts]) -> Arrays:
    """Score a block by Katz's recursion without backoff weights, and record the histories whose weights are needed."""
    unigram_discounts = discounts[0]
    starts = segment_offsets(block["n_tokens"])
    doc_indices = segment_ids(block["n_tokens"])
    word_ids = block["word_id"][block["codes"]]
    counts = _get_ngram_counts(block, 1).astype(np.int64)
    results = {
        name: block[name] for name in ("doc_id", "has_no_id", "held_out", "n_tokens")
    }
    results["n_known"] = segment_sums(counts > 0, block["n_tokens"])
    results["base_score"] = np.add.reduceat(
        np.log10(
            (counts + 1) / (unigram_discounts.n_tokens + unigram_discounts.n_types + 1)
        ),
        starts,
    )
    probabilities = np.where(
        counts > 0,
        unigram_discounts(counts) / max(unigram_discounts.n_tokens, 1),
        unigram_discounts.freed_share(),
    )
    for n, discount in enumerate(discounts[1:], 2):
        lower_order_counts = counts
        counts = _get_ngram_counts(block, n)
        seen, unseen = np.flatnonzero(counts), np.flatnonzero(
            (counts == 0) & _has_marked_history(block, n, lower_order_counts > 0)
        )
        probabilities[seen] = discount(counts[seen]) / lower_order_counts[seen - 1]
        results[f"histories_{n}"] = np.array(
            [word_ids[unseen - lag] for lag in range(n - 1, 0, -1)]
        )
        results[f"owners_{n}"] = _downcast(doc_indices[unseen])
    return results | {"score": np.add.reduceat(np.log10(probabilities), starts)}


def _apply_backoff_weights(scored_blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Add the backoff weights to the partial scores from `_score_block`, returning one row per document."""
    layout = _ShardLayout(model.n_shards, _fit_discounts(model.tables[0]).n_tokens)
    orders = range(2, len(model.tables) + 1)

    def get_history_keys(n: int, block: Arrays) -> ShardedKeys:
        keys = ShardedKeys(block[f"histories_{n}"])
        return _reshard_keys(keys, layout.of_histories(keys.columns))

    def look_up_weights(n: int, scratch: ScratchTables) -> Messages:
        requests = scratch.stored(
            _build_requests(scored_blocks, partial(get_history_keys, n))
        )
        table = model.tables[n - 1]
        responses = [
            _look_up(
                Messages(requests.filter(in_wave), n - 1),
                table.filter(in_wave),
                itemgetter("histories"),
                ["backoff"],
            )
            for in_wave in map(layout.in_wave, layout.waves)
        ]
        return Messages(scratch.stored_in_turn(responses), 1)

    def compute_final_scores(
        _: int, block: Arrays, *responses: ReceivedRows
    ) -> pa.Table:
        for n, response in zip(orders, responses):
            backoff_weights = response.columns[0].view(np.float64)[
                get_history_keys(n, block).codes
            ]
            block["score"] += np.bincount(
                block[f"owners_{n}"], backoff_weights, len(block["score"])
            )
        block["train_tokens"] = np.full(len(block["score"]), layout.n_tokens)
        output_columns = (
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
        return pa.table(
            {"doc_id": doc_ids(block)} | {name: block[name] for name in output_columns}
        )

    with scratch_tables(scored_blocks.sparkSession) as scratch:
        return stored(
            cogroup_blocks(
                [look_up_weights(n, scratch) for n in orders],
                scored_blocks,
                compute_final_scores,
                _SCORES_SCHEMA,
            )
        )
