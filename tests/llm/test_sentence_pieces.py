"""Test SentencePiece token IDs, byte spans and decoded text against the sentencepiece library."""

from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_docs_df, edge_case_docs, sample_docs
from tests.support import assert_same_rows, get_query_plan
from tickerloom.llm import sentence_pieces
from tickerloom.llm.queries import PIECE_MODEL, tokenizer_path

EDGE_CASE_CHARACTERS = st.sampled_from(
    "ab \t\n▁é😀ﬁ①㍿ｶﾞ\u3000\u0301\u200b\x01¨e"
) | st.characters(codec="utf-8")


def with_character_map(model: bytes) -> bytes:
    """Return the model with the library's built-in NFKC normalization and whitespace collapsing enabled."""
    options = dict.fromkeys(
        ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"], True
    )
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_normalizer_spec()
    size = len(spec)
    return (
        model
        + bytes([0x1A, size & 0x7F | 0x80, size >> 7 & 0x7F | 0x80, size >> 14])
        + spec
    )


@pytest.fixture(scope="module", params=[bytes, with_character_map])
def codecs(request):
    model = request.param(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    return sentence_pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(
        model_proto=model
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(text=st.text(EDGE_CASE_CHARACTERS, max_size=30))
def test_ids_and_spans_match_reference(codecs, text):
    codec, reference = codecs
    ids, starts, ends = codec.encode(text.encode()).tolist()
    assert ids == reference.encode(text, add_eos=True)
    expected_spans = reference.encode_as_offset_mapping(text.encode())["offsets"]
    assert list(zip(starts, ends))[:-1] == list(map(tuple, expected_spans))


def test_spans_index_into_unnormalized_text():
    codec = sentence_pieces.PieceCodec(
        with_character_map(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    )
    text = "  the   ﬁrst ".encode()
    ids, starts, ends = codec.encode(text)
    assert codec.decode(ids) == "the first"
    assert [text[start:end].decode() for start, end in zip(starts, ends)] == [
        "the",
        "   ﬁrst",
        "",
    ]


def test_encodes_and_decodes_corpus_without_shuffle(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    docs = edge_case_docs() + sample_docs(40)
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected_ids = [reference.encode(text or "", add_eos=True) for _, text in docs]
    expected = [
        (doc_id, token_ids, reference.decode(token_ids))
        for (doc_id, _), token_ids in zip(docs, expected_ids)
    ]
    encoded_df = sentence_pieces.encode(
        create_docs_df(spark, docs), model_path, with_decoded=True
    )
    assert_same_rows(encoded_df.select("doc_id", "ids", "decoded"), expected)
    assert_same_rows(
        sentence_pieces.decode(encoded_df, model_path),
        [(doc_id, text) for doc_id, _, text in expected],
    )
    assert "hashpartitioning" not in get_query_plan(encoded_df)


def test_handles_empty_input_and_null_token_ids(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    assert sentence_pieces.encode(create_docs_df(spark, []), model_path).count() == 0
    null_ids_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(int(NULL))) AS encoded(doc_id, ids)"
    )
    assert_same_rows(
        sentence_pieces.decode(null_ids_df, model_path), [(1, ""), (2, "")]
    )
