"""Queries that run each operator with its production settings on the tables in a source directory.

Long outputs, such as ids and texts, are reported as digests, so that two runs can be compared row by row.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    decontamination,
    jaccard_join,
    katz,
    line_dedup,
    quality,
    sentence_pieces,
    substring_dedup,
    token_shards,
)
from tickerloom.sources.inputs import get_source_path
from tickerloom.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(get_source_path(source, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and the number of source bytes spanned."""
    docs = read_table(spark, source, "documents")
    encoded_df = sentence_pieces.encode(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -2) - starts[0], 0)) AS bytes_spanned",
    )


def token_shard_checksums(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, read them back, and return each document's offset, length and CRC-32."""
    target = target or new_scratch_path(spark)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_shards.write_shards(
        read_table(spark, source, "documents"), tokenizer_file, target, END_OF_DOCUMENT
    )
    return token_shards.read_shards(spark, target).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the rules."""
    return quality.evaluate_documents(read_table(spark, source, "documents"))


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and a digest of the remaining text."""
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, source, "documents")
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def language_model_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a Katz model on 6/7 of the documents (split by id checksum), save it to `target` and score all documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz.train_and_score(
        read_table(spark, source, "documents"), is_held_out, target
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the minimum id in its connected component, at a shingle Jaccard threshold of 75%."""
    components = jaccard_join.near_duplicate_classes(
        read_table(spark, source, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document overlaps with the `benchmark` table, and which items it matches."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def repeated_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, source, "documents"))
