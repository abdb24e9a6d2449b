"""Read and write a corpus as one stream of token ids in `doc_id` order, stored in Simple-8b encoded shard files.

A shard is a sequence of little-endian 64-bit words:

    encoded words | word offset of each block, then the total word count | doc ids | null flag per doc id |
    token count per document | counts of encoded words, blocks and documents | magic

Token `i` of a shard is in block `i // BLOCK_VALUES`, so any span can be read and decoded independently.
The Parquet table `manifest` next to the shards lists each shard and its offset in the stream.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.files import create, unique_path, open_file
from tickerloom.llm.frames import select_id_and_text, stored
from tickerloom.llm.simple8b import BLOCK_VALUES, pack, unpack
from tickerloom.llm.token_ids import TokenEncoder
from tickerloom.llm.words import slice_by_size, segment_offsets, iter_text_batches

IDS_PER_SHARD = 1 << 28

_MAGIC = b"S8BIDS01"
_WORD_BYTES = 8
_FOOTER_BYTES = 4 * _WORD_BYTES
_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 18


class _Documents(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class Shard:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("The file is not a complete token shard.")
        n_words, n_blocks, n_docs = np.frombuffer(footer, "<i8", 3).tolist()
        index = self._words(n_words, n_words + n_blocks + 1 + 3 * n_docs).view("<i8")
        self._block_offsets = index[: n_blocks + 1]
        doc_ids, is_null, self.lengths = index[n_blocks + 1 :].reshape(3, n_docs)
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in `[start, end)`, reading only the blocks that contain them."""
        first_block, offset = divmod(start, BLOCK_VALUES)
        words = self._words(
            *self._block_offsets[[first_block, -(-end // BLOCK_VALUES)]].tolist()
        )
        return unpack(words)[offset : offset + end - start].astype("<u4")

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((end - start) * _WORD_BYTES, start * _WORD_BYTES), "<u8"
        )


def write_shards(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int,
    ids_per_shard: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and write them to a new `output_dir` sorted by `doc_id`.

    Returns the manifest: `file`, `n_docs`, `n_tokens` and `start`, the number of tokens in earlier shards.
    A null or empty text produces only `end_id`. Null doc ids sort first. Rows with the same `doc_id` are
    all written, ordered by text hash. A shard is closed once it reaches `ids_per_shard` tokens,
    but a document is never split across shards.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # A Python worker reuses its copy of a broadcast variable across tasks, so it populates the word cache only once.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Documents]:
        encoder = TokenEncoder(tokenizer_json, word_cache.value)
        for batch in iter_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids, lengths = encoder(batch["text"])
            yield _Documents(
                batch["doc_id"], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for shard_idx, first_batch in enumerate(encoded_batches):
            path = unique_path(f"{output_dir}/shards", ".s8b")
            lengths = _write_shard(
                path, chain([first_batch], encoded_batches), ids_per_shard
            )
            shard_info = {
                "task": TaskContext.get().partitionId(),
                "number": shard_idx,
                "file": path.rpartition("/")[2],
            }
            yield pa.RecordBatch.from_pylist(
                [shard_info | {"n_docs": len(lengths), "n_tokens": int(lengths.sum())}]
            )

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(
        write_partition,
        "task bigint, number bigint, file string, n_docs bigint, n_tokens bigint",
    )
    start_expr = "sum(n_tokens) OVER (ORDER BY task, number) - n_tokens AS start"
    return stored(
        shards.selectExpr("file", "n_docs", "n_tokens", start_expr),
        f"{output_dir}/manifest",
    )


def read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""

    def read_documents(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
        starts = segment_offsets(shard.lengths)
        for chunk in slice_by_size(shard.lengths, _IDS_PER_BATCH):
            bounds = np.append(0, np.cumsum(shard.lengths[chunk]))
            ids = shard.ids(
                int(starts[chunk.start]), int(starts[chunk.start] + bounds[-1])
            )
            buffers = [
                None,
                pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            binary_ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
            columns = [
                shard.doc_ids[chunk],
                shard_start + starts[chunk],
                shard.lengths[chunk],
                binary_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/shards/{entry['file']}") as file:
                yield from read_documents(Shard(file), entry["start"])

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    path: str, batches: Iterable[_Documents], ids_per_shard: int
) -> np.ndarray:
    """Write batches until the shard is full or the input is exhausted, and return each written document's token count."""
    buffered_ids, n_ids = np.empty(0, np.uint32), 0
    block_sizes, index_entries = [], []
    with create(path) as file:

        def write_blocks(ids: np.ndarray) -> None:
            words, sizes = pack(ids)
            file.write(words.astype("<u8").tobytes())
            block_sizes.append(sizes)

        for batch in batches:
            buffered_ids = np.append(buffered_ids, batch.ids)
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) - len(buffered_ids) % BLOCK_VALUES]
            )
            write_blocks(full_blocks)
            is_null = batch.doc_ids.is_null().to_numpy(zero_copy_only=False)
            index_entries.append(
                np.stack(
                    [batch.doc_ids.fill_null(0).to_numpy(), is_null, batch.lengths]
                )
            )
            n_ids += len(batch.ids)
            if n_ids >= ids_per_shard:
                break
        write_blocks(buffered_ids)
        offsets = np.append(0, np.cumsum(np.concatenate(block_sizes)))
        doc_index = np.hstack(index_entries)
        counts = [offsets[-1], len(offsets) - 1, doc_index.shape[1]]
        file.write(
            np.concatenate([offsets, doc_index.ravel(), counts]).astype("<i8").tobytes()
            + _MAGIC
        )
    return doc_index[2]
