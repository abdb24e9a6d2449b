"""Substring deduplication: remove every passage of a minimum length that occurs more than once in a corpus.

Recompression gives each window of words an anchor, which about eight neighbouring windows share.
The first shuffle counts the anchors and the spans of text around them: a window whose anchor
occurs once is unique, and a span that occurs twice is duplicated in full. A second shuffle counts
individual windows only where an anchor is shared but its spans differ, which happens at the edges
of duplicates. Spans and windows are keyed by their anchor's hash and their own 64-bit hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Arrays,
    ShardedKeys,
    Messages,
    ReceivedRows,
    count_shards,
    cogroup_blocks,
    doc_ids,
    map_blocks,
    serialize_messages,
    build_text_blocks,
)
from tickerloom.llm.frames import select_id_and_text, stored
from tickerloom.llm.recompression import AnchorSpans, find_anchor_spans
from tickerloom.llm.words import (
    SpanHashes,
    TokenizedTexts,
    to_list_array,
    window_coverage_mask,
    concat_bytes,
    segment_ids,
    concat_ranges,
    slice_by_size,
    segment_sums,
    split_words,
    segment_offsets,
    strings_from_bytes,
)

WINDOW = 35

_WORDS_PER_BATCH = 1 << 15
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs elsewhere in the corpus.

    Returns, per row, `doc_id`, `n_words`, `n_removed`, the `removed` spans of word positions, and `text`,
    the remaining words joined by spaces. All occurrences are removed, including the first, and duplicates
    are detected on the original input. Nothing is removed from null, empty or short texts. Ids are never
    used as join keys, so they may be null or duplicated; a duplicate row duplicates all of its windows.
    """
    blocks = stored(
        build_text_blocks(
            select_id_and_text(docs),
            lambda batch: _recompress_texts(batch["text"], window),
            block_bytes,
        )
    )
    n_shards = count_shards(blocks, block_bytes)

    def request_span_counts(block_id: int, block: Arrays) -> pa.Table:
        return _build_count_requests(
            block_id, _BlockKeys(block, window, n_shards).stretch_keys
        )

    def request_window_counts(
        block_id: int, block: Arrays, span_counts: ReceivedRows
    ) -> pa.Table:
        block_keys = _BlockKeys(block, window, n_shards)
        return _build_count_requests(
            block_id, block_keys.window_keys(block_keys.judge_stretches(span_counts)[1])
        )

    def deduplicate_block(
        _: int, block: Arrays, span_counts: ReceivedRows, window_counts: ReceivedRows
    ) -> pa.Table:
        block_keys = _BlockKeys(block, window, n_shards)
        is_duplicate_span, needs_window_check = block_keys.judge_stretches(span_counts)
        is_duplicate_window = (
            window_counts.columns[0][block_keys.window_keys(needs_window_check).codes]
            > 1
        )
        starts = np.append(
            block_keys.windows(is_duplicate_span),
            block_keys.windows(needs_window_check)[is_duplicate_window],
        )
        return _remove_words(
            doc_ids(block),
            block_keys.words,
            window_coverage_mask(len(block_keys.words.codes), starts, window),
        )

    span_counts = _aggregate_counts(
        map_blocks(blocks, request_span_counts, MESSAGE_SCHEMA)
    )
    window_counts = _aggregate_counts(
        cogroup_blocks([span_counts], blocks, request_window_counts, MESSAGE_SCHEMA)
    )
    return cogroup_blocks(
        [span_counts, window_counts], blocks, deduplicate_block, _RESULT_SCHEMA
    )


class _BlockKeys:
    """The keys for which a block requests counts. Recomputing them in each stage is cheaper than storing them."""

    def __init__(self, block: Arrays, window: int, n_shards: int):
        self.words = TokenizedTexts(
            block["codes"],
            strings_from_bytes(block["vocabulary"], block["word_bytes"]),
            block["per_text"],
        )
        self._window, self._n_shards = window, n_shards
        self._hashes = SpanHashes(self.words.hashes())
        self._start = np.cumsum(block["step"])
        self._n_windows = block["n_windows"]
        self._anchor = block["anchor"]
        self._is_first = block["is_first"]
        span_hashes = self._hashes(
            self._start, self._start + self._n_windows + window - 1
        )
        anchors = self._anchor[self._is_first]
        self.stretch_keys = ShardedKeys(
            [
                np.append(self._anchor, anchors),
                np.append(span_hashes, np.zeros_like(anchors)),
            ],
            n_shards,
        )

    def judge_stretches(self, counts: ReceivedRows) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: spans duplicated in full, and spans whose anchor also occurs with different surrounding text."""
        span_counts, occurrence_counts = np.split(
            counts.columns[0][self.stretch_keys.codes], [len(self._start)]
        )
        anchors = ShardedKeys([self._anchor])
        anchor_counts = np.empty(len(anchors.firsts), np.int64)
        anchor_counts[anchors.codes[self._is_first]] = occurrence_counts
        return span_counts > 1, anchor_counts[anchors.codes] > span_counts

    def windows(self, span_mask: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows in the selected spans."""
        return concat_ranges(self._start[span_mask], self._n_windows[span_mask])

    def window_keys(self, span_mask: np.ndarray) -> ShardedKeys:
        """Return the keys of the windows in the selected spans."""
        starts = self.windows(span_mask)
        anchors = np.repeat(self._anchor[span_mask], self._n_windows[span_mask])
        return ShardedKeys(
            [anchors, self._hashes(starts, starts + self._window)], self._n_shards
        )


def _recompress_texts(texts: pa.Array, window: int) -> Arrays:
    words = split_words(texts)
    hashes = words.hashes()
    offsets = np.append(0, np.cumsum(words.per_text))
    parts = []
    for chunk in slice_by_size(words.per_text, _WORDS_PER_BATCH):
        part = find_anchor_spans(
            hashes[offsets[chunk.start] : offsets[chunk.stop]],
            words.per_text[chunk],
            window,
        )
        parts.append(part._replace(start=part.start + offsets[chunk.start]))
    spans = AnchorSpans(*map(np.concatenate, zip(*parts)))
    return {
        "codes": words.codes,
        "per_text": words.per_text,
        "vocabulary": concat_bytes(words.vocabulary),
        "word_bytes": pc.binary_length(words.vocabulary).to_numpy(),
        "step": np.diff(spans.start, prepend=0).astype(np.int32),
        "n_windows": spans.n_windows.astype(np.int32),
        "anchor": spans.anchor,
        "is_first": spans.is_first,
    }


def _build_count_requests(block: int, keys: ShardedKeys) -> pa.Table:
    return serialize_messages(block, keys.shards, [*keys.columns, keys.counts()])


def _aggregate_counts(requests: DataFrame) -> Messages:
    """Return the total count of each requested key across all blocks."""

    def sum_counts(shard_id: int, _: Arrays, received: ReceivedRows) -> pa.Table:
        keys = ShardedKeys(received.columns[:2])
        return serialize_messages(
            shard_id, received.senders, [keys.counts(received.columns[2])[keys.codes]]
        )

    return Messages(
        stored(
            cogroup_blocks([Messages(requests, 3)], None, sum_counts, MESSAGE_SCHEMA)
        ),
        1,
    )


def _remove_words(
    ids: pa.Array, words: TokenizedTexts, is_removed: np.ndarray
) -> pa.Table:
    n_removed = segment_sums(is_removed, words.per_text)
    remaining_words = to_list_array(
        words.vocabulary.take(words.codes[~is_removed]), words.per_text - n_removed
    )
    # Add the text index to each position so that adjacent spans are not merged across text boundaries.
    positions = np.flatnonzero(is_removed)
    text_indices = segment_ids(n_removed)
    boundaries = np.flatnonzero(np.diff(positions + text_indices, prepend=-2) > 1)
    starts = (
        positions[boundaries]
        - segment_offsets(words.per_text)[text_indices[boundaries]]
    )
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(boundaries, append=len(positions))], ["start", "end"]
    )
    removed_spans = to_list_array(
        spans, np.bincount(text_indices[boundaries], minlength=len(ids))
    )
    columns = [
        ids,
        words.per_text,
        n_removed,
        removed_spans,
        pc.binary_join(remaining_words, " "),
    ]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "removed", "text"])
