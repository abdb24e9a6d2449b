"""Batch tokenisation with a `tokenizers` model, cached so that each distinct word is tokenised only once."""

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tickerloom.llm.words import (
    hash_strings,
    concat_bytes,
    concat_ranges,
    segment_sums,
    split_words,
    segment_offsets,
    strings_from_bytes,
)

MAX_CACHED_WORDS = 1_500_000

_TEXTS_PER_CALL = 500
# If this text and its parts encode to the same ids, the tokenizer drops whitespace and splits "." and "," from letters.
_PROBE = " One,  two.\n\tthree four.net "
_PROBE_PARTS = ["One", ",", "two", ".", "three", "four", ".", "net"]


class TokenEncoder:
    """Produces the same token ids as the `tokenizers` library with `add_special_tokens=False`.

    If the tokenizer always splits on whitespace and between a letter and a following full stop or comma,
    ids are cached per word in `cache`, which is several times faster. Otherwise whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str, cache: dict[str, np.ndarray]):
        # Spark allocates one core per task, so the library's own threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._works_by_word = np.array_equal(
            self._encode([_PROBE])[0], self._encode(_PROBE_PARTS)[0]
        )
        self._cache = cache

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._works_by_word:
            return self._encode(texts.to_pylist())
        words = split_words(_separate_punctuation(texts))
        cache_idx = self._cached(words.vocabulary)
        starts, lengths = (
            self._cache[name][cache_idx][words.codes] for name in ("start", "length")
        )
        return self._cache["ids"][concat_ranges(starts, lengths)], segment_sums(
            lengths, words.per_text
        )

    def _cached(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, inserting any misses. The cache is sorted by word hash."""
        cache = self._cache
        if not cache or len(cache["hash"]) > MAX_CACHED_WORDS:
            dtypes = {
                "hash": np.uint64,
                "start": np.int64,
                "length": np.int32,
                "ids": np.uint32,
            }
            cache.update({name: np.empty(0, dtype) for name, dtype in dtypes.items()})
        hashes, first_idx, codes = np.unique(
            hash_strings(words), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(cache["hash"], hashes)
        is_miss = positions == np.searchsorted(cache["hash"], hashes, side="right")
        ids, lengths = self._encode(
            words.take(first_idx[is_miss]).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = {
            "hash": hashes[is_miss],
            "start": len(cache["ids"]) + segment_offsets(lengths),
            "length": lengths,
        }
        merged_entries = {
            name: np.insert(cache[name], positions[is_miss], values)
            for name, values in new_entries.items()
        }
        cache.update(merged_entries, ids=np.append(cache["ids"], ids))
        return (positions + segment_offsets(is_miss))[codes]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = batched(texts, _TEXTS_PER_CALL)
        encoded = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encoded)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following full stop or comma to reduce the distinct word count."""
    data = concat_bytes(texts)
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punct_idx - 1] | 0x20
    punct_idx = punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    return strings_from_bytes(
        np.insert(data, punct_idx, ord(" ")),
        np.diff(ends + np.searchsorted(punct_idx, ends), prepend=0),
    )
