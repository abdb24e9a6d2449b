"""Corpus-wide counts and lookups of word-level keys, without creating a Spark row per word.

A *block* is a Parquet row that holds the NumPy arrays for a few megabytes of documents, or for one
hash shard of a table. Blocks exchange *messages*: binary values that pack all the integer rows
sent from one block to another. Spark groups the messages by recipient. Keys are deduplicated
within a block before the shuffle, so even the hottest key reaches its shard only once per block.
Responses are returned in request order, so they do not need to include keys.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.words import (
    hash_columns,
    concat_bytes,
    concat_ranges,
    segment_offsets,
    iter_text_batches,
)

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "block bigint, totals array<bigint>, payload binary"
MESSAGE_SCHEMA = "block bigint, sender bigint, widths binary, payload binary"

Arrays = dict[str, np.ndarray]


class Messages(NamedTuple):
    """`MESSAGE_SCHEMA` rows whose payloads have `n_columns` integer columns."""

    rows: DataFrame
    n_columns: int


class ReceivedRows(NamedTuple):
    """The rows received by a block, sorted by sender."""

    senders: np.ndarray
    columns: np.ndarray


class ShardedKeys:
    """Distinct keys of one or more integer columns, sorted by shard.

    `codes` maps each input row to its key index, and `firsts` holds each key's first input row index.
    """

    def __init__(self, columns: Sequence[np.ndarray], n_shards: int = 1):
        codes, hashes = pd.factorize(row_hashes(columns))
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes), prepend=-1)
        )
        shards = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
        if n_shards > 1:
            order = np.argsort(shards, kind="stable")
            inverse_order = np.empty_like(order)
            inverse_order[order] = np.arange(len(order))
            codes, first_indices, shards = (
                inverse_order[codes],
                first_indices[order],
                shards[order],
            )
        self.codes = codes
        self.firsts = first_indices
        self.shards = shards
        self.columns = [column[first_indices] for column in columns]

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the rows for each key, or sum their integer `weights` if given."""
        return np.bincount(self.codes, weights, len(self.firsts)).astype(
            np.int64, copy=False
        )


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's key within a block: the value of a single column, or a 64-bit hash of multiple columns."""
    return (
        hash_columns(*columns)
        if len(columns) > 1
        else columns[0].astype(np.uint64, copy=False)
    )


def build_text_blocks(
    docs: DataFrame, build_arrays: Callable[[pa.RecordBatch], Arrays], block_bytes: int
) -> DataFrame:
    """Build a `BLOCK_SCHEMA` row from each batch of `doc_id` and `text` rows using `build_arrays`.

    By default, `totals` holds the text size in bytes, plus one per document. The block id plus a row's
    index in the block gives a row id. Ids depend on the input partitioning, so materialise the blocks
    before using them.
    """

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, block_bytes):
            ids = batch["doc_id"]
            arrays = {
                "doc_id": ids.fill_null(0).to_numpy(),
                "has_no_id": ids.is_null().to_numpy(zero_copy_only=False),
                "totals": np.array(
                    [pc.sum(pc.binary_length(batch["text"])).as_py() + len(ids)]
                ),
            }
            yield from serialize_block(
                batch["row_number"][0].as_py(), arrays | build_arrays(batch)
            ).to_batches()

    return docs.withColumn("row_number", F.monotonically_increasing_id()).mapInArrow(
        build_partition, BLOCK_SCHEMA
    )


def doc_ids(block: Arrays) -> pa.Array:
    """Return the document ids of a block created by `build_text_blocks`."""
    return pa.array(block["doc_id"], mask=block["has_no_id"])


def totals(blocks: DataFrame, n: int) -> list[int]:
    """Sum each of the first `n` elements of the `totals` array across all blocks."""
    return [
        total or 0
        for total in blocks.selectExpr(*(f"sum(totals[{i}])" for i in range(n))).first()
    ]


def count_shards(blocks: DataFrame, block_bytes: int) -> int:
    """Return the shard count: one per `block_bytes` of text, so a shard receives about as much as a block sends."""
    return totals(blocks, 1)[0] // block_bytes + 1


def map_blocks(
    blocks: DataFrame, func: Callable[[int, Arrays], pa.Table], schema: str
) -> DataFrame:
    """Call `func(block_id, arrays)` for each block."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                yield from func(
                    block_id, _deserialize_block(payload.as_py())
                ).to_batches()

    return blocks.select("block", "payload").mapInArrow(map_partition, schema)


def cogroup_blocks(
    messages: Sequence[Messages],
    blocks: DataFrame | None,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup blocks and messages by block id and call `func(block_id, arrays, *received)` for each group.

    `received` has one `ReceivedRows` per element of `messages`. `arrays` is empty for a recipient not in `blocks`.
    """
    column_counts = [source.n_columns for source in messages]

    def process_group(group: pa.Table) -> pa.Table:
        payloads = group.filter(pc.equal(group["kind"], -1))["payload"]
        received = (
            _deserialize_messages(group.filter(pc.equal(group["kind"], i)), n)
            for i, n in enumerate(column_counts)
        )
        return func(
            group["block"][0].as_py(),
            _deserialize_block(payloads[0].as_py()) if len(payloads) else {},
            *received,
        )

    inputs = [
        source.rows.withColumn("kind", F.lit(i)) for i, source in enumerate(messages)
    ]
    if blocks is not None:
        inputs.append(
            blocks.selectExpr(
                "block", "block AS sender", "X'' AS widths", "payload", "-1 AS kind"
            )
        )
    return (
        reduce(lambda a, b: a.unionByName(b), inputs)
        .groupBy("block")
        .applyInArrow(process_group, schema)
    )


def serialize_block(block_id: int, arrays: Arrays) -> pa.Table:
    """Encode arrays as a `BLOCK_SCHEMA` row, grouping bytes by significance (byte shuffle) before compression."""
    header = json.dumps(
        [(name, values.dtype.str, values.shape) for name, values in arrays.items()]
    ).encode()
    byte_planes = (
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
        for values in arrays.values()
    )
    payload = zstandard.compress(b"".join([header, b"\n", *byte_planes]), 1)
    block_totals = pa.array([arrays.get("totals")], pa.list_(pa.int64()))
    return pa.table({"block": [block_id], "totals": block_totals, "payload": [payload]})


def serialize_messages(
    sender: int, recipients: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Pack integer rows, already sorted by recipient, into one `MESSAGE_SCHEMA` row per recipient.

    Each column uses the smallest byte width that fits its maximum value.
    """
    columns = [column.astype("<u8") for column in columns]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    packed = np.hstack(
        [
            column.view(np.uint8).reshape(-1, 8)[:, :width]
            for column, width in zip(columns, widths)
        ]
    )
    recipients = recipients.astype(np.int64)
    group_starts = np.flatnonzero(np.diff(recipients, prepend=-1))
    offsets = (np.append(group_starts, len(recipients)) * sum(widths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.ravel())]
    return pa.table(
        {
            "block": recipients[group_starts],
            "sender": np.full(len(group_starts), sender, np.int64),
            "widths": pa.repeat(bytes(widths), len(group_starts)),
            "payload": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def _deserialize_block(payload: bytes) -> Arrays:
    data = zstandard.decompress(payload)
    offset = data.index(b"\n") + 1
    arrays = {}
    for name, dtype, shape in json.loads(data[:offset]):
        values = arrays[name] = np.empty(shape, dtype)
        for byte_plane in (
            values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
        ):
            byte_plane[:] = np.frombuffer(data, np.uint8, values.size, offset)
            offset += values.size
    return arrays


def _deserialize_messages(messages: pa.Table, n_columns: int) -> ReceivedRows:
    messages = messages.sort_by("sender")
    payloads = messages["payload"].combine_chunks()
    layouts = messages["widths"].combine_chunks().dictionary_encode()
    layout_ids = layouts.indices.to_numpy()
    layout_widths = layouts.dictionary.to_pylist()
    row_counts = (
        pc.binary_length(payloads).to_numpy()
        // np.array([*map(sum, layout_widths)], np.int64)[layout_ids]
    )
    columns = np.empty((n_columns, row_counts.sum()), np.int64)
    for layout_id, widths in enumerate(layout_widths):
        mask = layout_ids == layout_id
        packed = concat_bytes(payloads.filter(pa.array(mask))).reshape(-1, sum(widths))
        row_indices = concat_ranges(segment_offsets(row_counts)[mask], row_counts[mask])
        for column, column_bytes in zip(
            columns, np.split(packed, np.cumsum([*widths])[:-1], axis=1)
        ):
            padded = np.zeros((len(packed), 8), np.uint8)
            padded[:, : column_bytes.shape[1]] = column_bytes
            column[row_indices] = padded.view("<i8").ravel()
    return ReceivedRows(np.repeat(messages["sender"].to_numpy(), row_counts), columns)
