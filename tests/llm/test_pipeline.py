"""Test the corpus pipeline on a synthetic corpus with a case targeting each stage."""

import pytest

import corpus_pipeline
from tests.llm.corpora import edge_case_docs, random_text, table
from tests.support import assert_same_rows
from tickerloom.llm import frames

SHARED_LINE = random_text("shared", 12)
ITEM = random_text("item", 30)
FIXTURE_DOCS = [
    (1, f"{random_text(1, 60)}\n{SHARED_LINE}"),
    (2, f"{SHARED_LINE}!\n{random_text(2, 60)}"),
    (3, "too short"),
    (4, "buy now " * 40),
    (5, f"{random_text(1, 60)}\n{SHARED_LINE}"),
    # Same words with different line breaks, so only the document-level Jaccard join detects the duplicate.
    (6, random_text(6, 90)),
    (
        7,
        random_text(6, 90).replace(f"{random_text(6, 45)} ", f"{random_text(6, 45)}\n"),
    ),
    (8, f"{random_text(8, 60)} {ITEM}"),
]


def write_corpus(spark, output_dir, docs) -> str:
    docs_df = table(spark, [(*doc, None) for doc in docs], "doc_id", "text", "source")
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, [(1, ITEM)], "item_id", "text").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [-1, frames.MAX_BROADCAST_BYTES],
    ids=["shuffled", "broadcast"],
)
def test_each_stage_drops_expected_documents(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    corpus_dir = write_corpus(spark, tmp_path, edge_case_docs() + FIXTURE_DOCS)
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    final_ids = [None, -7, -6, -6, -5, 1, 2, 6]
    for (_, stage), ids_dropped_later in zip(
        corpus_pipeline.STAGES, [[-5, 5, 7, 8], [-5, 7, 8], [8], []]
    ):
        docs_df = frames.stored(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id"),
            [(doc_id,) for doc_id in final_ids + ids_dropped_later],
        )
    assert_same_rows(
        docs_df.filter("doc_id = 2").select("text", "n_chars"),
        [(random_text(2, 60), len(random_text(2, 60)))],
    )
    encoded_row = (
        corpus_pipeline.encode_pieces(spark, docs_df, corpus_dir)
        .filter("doc_id = 2")
        .first()
    )
    assert encoded_row.ids[-1] == 2
    assert sum(encoded_row.piece_bytes) == len(random_text(2, 60).encode())


def test_intermediate_stages_preserve_null_and_blank_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, None), (1, None), (None, ""), (2, " \n")]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert_same_rows(stage(spark, docs_df, corpus_dir), docs_df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
