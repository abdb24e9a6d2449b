"""Benchmark decontamination: detect and remove documents with exact or fuzzy matches to benchmark items.

The benchmark is indexed in shards of bounded size. Each index is broadcast and matched against the
full text of every document in one pass, so the search never shuffles the corpus.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.llm.frames import (
    doc_key,
    with_doc_key,
    stored,
    to_valid_text,
    join_doc_results,
)
from tickerloom.llm.qgram_filter import PassageSearch
from tickerloom.llm.words import iter_text_batches

CHARS_PER_INDEX = 250_000

_TEXT_BYTES_PER_BATCH = 1 << 19
_LEAKS_SCHEMA = "doc struct<doc_id:bigint,text_hash:bigint>, item_id bigint, item_start bigint, edits bigint, doc_end bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: PassageSearch = PassageSearch(),
    chars_per_index: int = CHARS_PER_INDEX,
) -> DataFrame:
    """Return the best match for each document and benchmark item (`item_id`, `text`) that share a passage.

    The output columns are the `doc` key, `item_id`, the passage's start offset in the item (`item_start`),
    its edit distance (`edits`) and its end offset in the document (`doc_end`). Case and whitespace are
    normalised before matching, and offsets count characters in the normalised text. Null or empty
    documents and items never match. Ids may be null or duplicated. An index uses up to 175 bytes per
    item character.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), to_valid_text().alias("text")
    ).distinct()
    items = stored(items.filter(F.length("text") > 0))
    n_shards = (
        items.selectExpr("sum(length(text))").first()[0] or 0
    ) // chars_per_index + 1
    texts = docs.select(doc_key().alias("doc"), to_valid_text().alias("text"))
    shards = (
        items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {shard_id}")
        for shard_id in range(n_shards)
    )
    return reduce(
        lambda a, b: a.union(b),
        (_find_item_leaks(texts, shard.toArrow(), search) for shard in shards),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Report benchmark contamination for each input row.

    The output columns are `doc_id`, the `contaminated` flag, the count and ids of matched items
    (`n_items`, `item_ids`) and the minimum edit distance (`fewest_edits`).
    """
    aggregates = named_columns(
        item_ids="sort_array(collect_set(item_id))", fewest_edits="min(edits)"
    )
    leaks = stored(find_leaks(docs, benchmark, search).groupBy("doc").agg(*aggregates))
    return join_doc_results(with_doc_key(docs), leaks).selectExpr(
        "doc.doc_id",
        "fewest_edits IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(item_ids), 0)) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
        "fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all input columns."""
    leaks = stored(
        find_leaks(docs, benchmark, search)
        .groupBy("doc")
        .agg(*named_columns(edits="min(edits)"))
    )
    return (
        join_doc_results(with_doc_key(docs), leaks)
        .filter("edits IS NULL")
        .select("row.*")
    )


def _find_item_leaks(
    texts: DataFrame, items: pa.Table, search: PassageSearch
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        search.index(items["text"].to_pylist())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _TEXT_BYTES_PER_BATCH):
            doc_idx, item_idx, *match_columns = search.matches(
                broadcast_index.value, batch["text"].to_pylist()
            ).T.copy()
            if len(doc_idx):
                columns = [
                    batch["doc"].take(doc_idx),
                    item_ids.take(item_idx),
                    *match_columns,
                ]
                yield pa.record_batch(
                    columns, ["doc", "item_id", "item_start", "edits", "doc_end"]
                )

    leaks = stored(texts.mapInArrow(search_partition, _LEAKS_SCHEMA))
    broadcast_index.destroy()
    return leaks
