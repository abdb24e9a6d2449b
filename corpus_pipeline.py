"""Corpus pipeline: quality filtering, line dedup, near-duplicate removal, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Its result is materialized as Parquet in shared storage and read back, so losing an executor
recomputes at most one stage. All stages except the last preserve every input column regardless
of its name, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    quality,
    sentence_pieces,
)
from tickerloom.llm.frames import stored
from tickerloom.llm.queries import PIECE_MODEL, read_table, tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from sources that mostly fail the rules."""
    return quality.filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop emptied documents. Duplicate rows get the same result."""
    return line_dedup.deduplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per cluster of exact or near duplicates. Documents with no words are always kept."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, byte spans and SHA-256 of the decoded text. Null text encodes to EOS only.

    Spans are contiguous, so they are stored as the first offset plus per-token lengths, which compresses much better.
    """
    encoded_df = sentence_pieces.encode(
        docs, tokenizer_path(PIECE_MODEL), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.col("starts")[0].alias("first_byte"),
        F.zip_with("starts", "ends", lambda start, end: end - start).alias(
            "piece_bytes"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
