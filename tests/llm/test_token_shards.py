"""Tests for the Simple-8b codec and token shards, using the tokenizers library as the reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_docs_df, edge_case_docs, sample_docs
from tests.support import assert_same_rows
from tickerloom.llm import simple8b, token_ids, token_shards
from tickerloom.llm.files import open_file
from tickerloom.llm.queries import WORD_TOKENIZER, tokenizer_path

VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(VALUES, st.sampled_from([1, 2, 3, 7, 61, 250, 1030])), max_size=12
    )
)
def test_blocks_decode_independently(runs):
    values = np.array(
        [value for value, repeats in runs for _ in range(repeats)], np.uint64
    )
    words, words_per_block = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(words), values)
    for i, block in enumerate(np.split(words, np.cumsum(words_per_block))[:-1]):
        assert np.array_equal(
            simple8b.unpack(block),
            values[i * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES],
        )


@pytest.mark.parametrize(
    ("values", "words"),
    [
        ([0] * 240, [0]),
        ([1] * 60, [0x2FFFFFFFFFFFFFFF]),
        ([1, 2, 40_000, 5], [13 << 60 | 40_000 << 40 | 2 << 20 | 1, 15 << 60 | 5]),
        ([2**63 + 7], [2**64 - 1, 15 << 60 | 7, 15 << 60 | 2**31]),
    ],
)
def test_pack_matches_known_encodings(values, words):
    assert simple8b.pack(np.array(values, np.uint64))[0].tolist() == words


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return token_ids.TokenEncoder(Path(path).read_text(), {}), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(
            st.sampled_from("asT1.,' \n\u0301\u00a0Σ") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, lengths = encoder(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(lengths))[:-1]
    ] == expected


def test_encoding_is_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_CACHED_WORDS", 1)
    encoder, reference = encoders
    for text in ("one two three", "three four one"):
        assert (
            encoder(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_shards_contain_all_documents_in_order(spark, unmerged, tmp_path):
    path = tokenizer_path(WORD_TOKENIZER)
    output_dir = str(tmp_path / "token ids")
    docs = edge_case_docs() + sample_docs(60)
    manifest = (
        token_shards.write_shards(
            create_docs_df(spark, docs), path, output_dir, end_id=1
        )
        .orderBy("start")
        .collect()
    )
    rows = (
        token_shards.read_shards(spark, output_dir)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    )
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
    reference = Tokenizer.from_file(path)
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in docs
    ]
    assert_same_rows(
        [(row["doc_id"], tokens) for row, tokens in zip(rows, ids)], expected
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in docs if i is not None),
    ]
    assert [row["start"] + row["n_tokens"] for row in rows] == np.cumsum(
        [*map(len, ids)]
    ).tolist()
    assert len(manifest) > 1
    with open_file(f"{output_dir}/shards/{manifest[0].file}") as file:
        assert (
            token_shards.Shard(file).ids(1_000, 3_000).tolist()
            == np.concatenate(ids)[1_000:3_000].tolist()
        )


def test_empty_input_produces_no_shards(spark, tmp_path):
    token_shards.write_shards(
        create_docs_df(spark, []),
        tokenizer_path(WORD_TOKENIZER),
        str(tmp_path),
        end_id=1,
    )
    assert token_shards.read_shards(spark, str(tmp_path)).count() == 0


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="not a complete"):
        token_shards.Shard(pa.BufferReader(bytes(100)))
