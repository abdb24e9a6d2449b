"""SentencePiece encoding with byte offsets into the original text, and decoding.

The text is normalised here to track its alignment to the source. The sentencepiece library only segments
the normalised text into pieces, whose boundaries are then mapped back through that alignment.
Encoding and decoding each take a single pass over the rows with no shuffle.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickerloom.llm.frames import select_id_and_text
from tickerloom.llm.piece_normalizer import Normalizer, without_normalisation
from tickerloom.llm.words import to_list_array, iter_text_batches

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


class PieceCodec:
    """Encodes and decodes single texts with a serialised model."""

    def __init__(self, model: bytes):
        self._normalize = Normalizer(model)
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._cutter = sentencepiece.SentencePieceProcessor(
            model_proto=without_normalisation(model)
        )
        pieces = self._cutter.id_to_piece(list(range(self._cutter.get_piece_size())))
        self._widths = np.array(
            [
                1 if self._cutter.is_byte(i) else len(p.encode())
                for i, p in enumerate(pieces)
            ]
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Return a matrix with one column per piece, including EOS, and rows for id, start byte and exclusive end byte."""
        normalised, source_offsets = self._normalize(text)
        ids = np.array(self._cutter.encode(normalised), np.int32)
        widths = self._widths[ids]
        if (ids == self._cutter.unk_id()).any():
            widths = [
                len(piece.encode())
                for piece in self._cutter.encode(normalised.decode(), out_type=str)
            ]
        bounds = source_offsets[np.append(0, np.cumsum(widths))]
        pieces = np.empty((3, len(ids) + 1), np.int32)
        pieces[:, :-1] = ids, bounds[:-1], bounds[1:]
        pieces[:, -1] = self._cutter.eos_id(), len(text), len(text)
        return pieces

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Control ids, such as EOS, produce no output."""
        return self._decoder.decode(ids.tolist())


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Encode each document as `doc_id`, `ids` ending in EOS, and each token's byte span in `starts` and `ends`.

    Spans index the UTF-8 bytes of the original text. Where one character becomes several pieces, as
    with byte fallback, the last piece has the character's span and the others have empty ones. A null
    or empty text produces only the EOS id. `with_decoded` adds `decoded`, the text that the ids decode to.
    Rows with a null or duplicate `doc_id` are encoded normally, and texts are never truncated.
    """
    model = Path(model_path).read_bytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in iter_text_batches(batches):
            encoded = [
                codec.encode(text)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            lengths = np.array([pieces.shape[1] for pieces in encoded])
            ids, starts, ends = (
                to_list_array(row, lengths) for row in np.hstack(encoded)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "starts": starts,
                "ends": ends,
            }
            if with_decoded:
                columns["decoded"] = pa.array(
                    [codec.decode(pieces[0]) for pieces in encoded], pa.string()
                )
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        encode_partition, _ENCODED_SCHEMA + ", decoded string" * with_decoded
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`. Null arrays are treated as empty; null ids are skipped."""
    model = Path(model_path).read_bytes()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy()) for ids in batch["ids"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    non_null_ids_expr = (
        "cast(coalesce(array_compact(ids), array()) AS array<int>) AS ids"
    )
    return encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", non_null_ids_expr
    ).mapInArrow(decode_partition, "doc_id bigint, text string")
