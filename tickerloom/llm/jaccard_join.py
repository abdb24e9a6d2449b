"""Exact similarity join and connected components of documents, by Jaccard similarity of their word shingles.

1. Split each document into shingles and compute its parity sketches. A shuffle counts the sketch chunks.
2. Prefix filter: a document that may differ from a match by `d` shingles keeps its `d + 1` rarest chunks.
   Similar documents share one of those, so the many whose rarest chunks are all unique are pruned here.
3. Bucket the remaining documents by each kept chunk's `hub`, the first document containing the chunk.
   Near duplicates share many chunks but few buckets, so each shingle set is shuffled only a few times.
4. Deduplicate identical sets, then compare sketches and verify candidate pairs in each bucket. A large
   bucket is split into tiles; members left outside its largest component are then compared with all
   other members, so no edge is lost. Only this remainder takes quadratic work.

`similar_pairs` differs only in the last step: it builds a tile for every pair of bucket partitions and emits all edges.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Arrays,
    ShardedKeys,
    Messages,
    ReceivedRows,
    count_shards,
    cogroup_blocks,
    doc_ids,
    map_blocks,
    serialize_messages,
    build_text_blocks,
)
from tickerloom.llm.frames import (
    ScratchTables,
    doc_key,
    select_id_and_text,
    with_doc_key,
    join_lookup,
    scratch_tables,
    stored,
    join_doc_results,
)
from tickerloom.llm.parity_sketch import ParityJoin, Sets, Signatures, shingle_sets
from tickerloom.llm.union_find import find_roots
from tickerloom.llm.words import (
    hash_strings,
    segment_sums,
    split_words,
    segment_offsets,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TILE_SHINGLES = 400_000

# Fixed per-set overhead, in shingles, used when sizing tiles. Limits how many tiny sets share a tile.
_SET_WEIGHT = 100
_ROW_SCHEMA = (
    "node bigint, doc_id bigint, text_hash bigint, n_shingles bigint, "
    "hubs array<bigint>, digest binary, shingles binary"
)
_FIRST_ROW = "min(struct(doc_id IS NULL, doc_id, text_hash, node))"


class SimilarPairs(NamedTuple):
    """Result of a similarity join, where rows with identical shingle sets are represented by their smallest id.

    `pairs` has the representatives `doc_a` and `doc_b` of two distinct, similar sets, smaller id first,
    with their intersection and union sizes, `n_common` and `n_union`. `members` has one row per input row:
    `doc_id`, `n_shingles`, `representative_id`, and `n_links`, the number of other similar or identical rows.
    """

    pairs: DataFrame
    members: DataFrame


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Label each row with its connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size`, `is_first` and `text_hash`.

    Only ASCII letters are lower-cased. `component_id` is the smallest id in the component, and
    `is_first` flags one row with that id in each component. Null texts and texts without words match
    nothing. Rows are identified by position, so repeated rows count as exact duplicates. A null id is
    only chosen if its component has no other id. Shingles are compared by 64-bit hash.
    """
    parity_join = ParityJoin(min_percent)
    with scratch_tables(docs.sparkSession) as scratch:
        with scratch_tables(docs.sparkSession) as bucketing_scratch:
            rows = scratch.stored(
                _with_buckets(
                    docs, parity_join, shingle_words, block_bytes, bucketing_scratch
                )
            )
        roots = _find_component_roots(
            rows.filter("digest IS NOT NULL"), parity_join, tile_shingles, scratch
        )
        with_roots = join_lookup(
            rows.select("node", "doc_id", "text_hash", "n_shingles"),
            roots,
            ["node"],
            "left",
        )
        with_roots = scratch.stored(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        first_node_expr = f"{_FIRST_ROW}.node"
        components = with_roots.groupBy("root").agg(
            *named_columns(
                least_id="min(doc_id)", n_rows="count(*)", first_node=first_node_expr
            )
        )
        labelled = join_lookup(
            with_roots,
            scratch.stored(components.filter("n_rows > 1")),
            ["root"],
            "left",
        )
        component_cols = named_columns(
            component_id="coalesce(least_id, doc_id)",
            component_size="coalesce(n_rows, 1)",
            is_first="node = coalesce(first_node, node)",
        )
        return stored(
            labelled.select("doc_id", "n_shingles", *component_cols, "text_hash")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep one row with the smallest id per component of `near_duplicate_classes`, preserving all columns.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    components = near_duplicate_classes(docs, shingle_words, min_percent)
    by_key = components.groupBy(F.struct("doc_id", "text_hash").alias("doc"))
    keep_flags = by_key.agg(
        *named_columns(one_stays="any(is_first)", all_stay="every(is_first)")
    )
    keep_flags = stored(keep_flags.filter("NOT all_stay").select("doc", "one_stays"))
    flagged = join_doc_results(with_doc_key(docs), keep_flags)
    deduplicated = flagged.filter("one_stays IS NULL").select("row")
    if not keep_flags.filter("one_stays").isEmpty():
        first_per_key = (
            flagged.filter("one_stays")
            .groupBy("doc")
            .agg(*named_columns(row="min_by(row, to_json(row))"))
        )
        deduplicated = deduplicated.union(first_per_key.select("row"))
    return deduplicated.select("row.*")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return each similar pair underlying `near_duplicate_classes` once, and each row's number of matches.

    Texts and ids are handled as in that function. A text without words is its own representative and has no
    matches, null ids sort last, and an id shared by different texts can represent each of them. Exact
    duplicates add no pairs, but a cluster of `n` distinct near duplicates has up to `n * (n - 1) / 2`.
    """
    parity_join = ParityJoin(min_percent)
    with scratch_tables(docs.sparkSession) as scratch:
        rows = scratch.stored(
            _with_buckets(docs, parity_join, shingle_words, block_bytes, scratch)
        )
        candidates = rows.filter("digest IS NOT NULL")
        aggregations = named_columns(
            node=f"{_FIRST_ROW}.node",
            representative_id="min(doc_id)",
            n_rows="count(*)",
        )
        distinct_sets = scratch.stored(
            candidates.groupBy("digest", "hubs", "n_shingles").agg(*aggregations)
        )
        edges = _find_all_edges(
            distinct_sets,
            candidates.select("node", "hubs", "shingles"),
            parity_join,
            tile_shingles,
            scratch,
        )
        for side in "ab":
            side_cols = named_columns(
                **{
                    side: "node",
                    f"doc_{side}": "representative_id",
                    f"rows_{side}": "n_rows",
                }
            )
            edges = join_lookup(
                scratch.stored(edges), distinct_sets.select(*side_cols), [side]
            )
        ordered_id_cols = named_columns(
            doc_a="least(doc_a, doc_b)",
            doc_b="if(doc_a <=> least(doc_a, doc_b), doc_b, doc_a)",
        )
        pairs = stored(edges.select(*ordered_id_cols, "n_common", "n_union"))

        endpoints = edges.selectExpr("stack(2, a, rows_b, b, rows_a) AS (node, n_rows)")
        match_counts = distinct_sets.join(
            endpoints.groupBy("node").agg(*named_columns(n_similar="sum(n_rows)")),
            "node",
            "left",
        )
        match_counts = match_counts.selectExpr(
            "digest",
            "representative_id",
            "n_rows - 1 + coalesce(n_similar, 0) AS n_links",
        )
        with_match_counts = join_lookup(
            candidates.drop("text_hash", "hubs", "shingles"),
            scratch.stored(match_counts),
            ["digest"],
        )
        singletons = rows.filter("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        return SimilarPairs(
            pairs, stored(with_match_counts.drop("digest", "node").union(singletons))
        )


def _with_buckets(
    docs: DataFrame,
    parity_join: ParityJoin,
    shingle_words: int,
    block_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return one `_ROW_SCHEMA` row per document. Only match candidates have buckets, a digest and shingles."""

    def build_block(batch: pa.RecordBatch) -> Arrays:
        words = split_words(pc.ascii_lower(batch["text"]))
        word_hashes = hash_strings(words.vocabulary)
        text_hash = batch["text_hash"].to_numpy()
        return {
            "codes": words.codes,
            "word_hash": word_hashes,
            "per_text": words.per_text,
            "text_hash": text_hash,
        }

    texts = select_id_and_text(docs, doc_key()["text_hash"].alias("text_hash"))
    blocks = scratch.stored(build_text_blocks(texts, build_block, block_bytes))
    n_shards = count_shards(blocks, block_bytes)

    def sketch_block(block: Arrays) -> tuple[Sets, Signatures, ShardedKeys]:
        sets = shingle_sets(
            block["word_hash"][block["codes"]], block["per_text"], shingle_words
        )
        signatures = parity_join.signatures(sets)
        return sets, signatures, ShardedKeys([signatures.hashes], n_shards)

    def emit_chunk_counts(block_id: int, block: Arrays) -> pa.Table:
        # 32 bits of the hash are enough within a shard: collisions only add candidates.
        _, signatures, keys = sketch_block(block)
        first_doc_indices = np.repeat(signatures.owner, signatures.per_sketch)[
            keys.firsts
        ]
        return serialize_messages(
            block_id,
            keys.shards,
            [keys.columns[0] >> 32, np.minimum(keys.counts(), 255), first_doc_indices],
        )

    def aggregate_chunk_counts(
        shard_id: int, _: Arrays, received: ReceivedRows
    ) -> pa.Table:
        keys = ShardedKeys(received.columns[:1])
        n_others = keys.counts(received.columns[1]) - 1
        bucket_ids = np.where(
            n_others > 0, (received.senders + received.columns[2])[keys.firsts], 0
        )
        return serialize_messages(
            shard_id, received.senders, [n_others[keys.codes], bucket_ids[keys.codes]]
        )

    def assign_buckets(
        block_id: int, block: Arrays, responses: ReceivedRows
    ) -> pa.Table:
        sets, signatures, keys = sketch_block(block)
        buckets = _prefix_filter_buckets(
            signatures,
            parity_join.max_difference(sets.sizes) + 1,
            *responses.columns[:, keys.codes],
        )
        shingles = [
            shingle_set.tobytes() if set_buckets else None
            for shingle_set, set_buckets in zip(sets.each(), buckets)
        ]
        return pa.table(
            {
                "node": block_id + np.arange(len(buckets)),
                "doc_id": doc_ids(block),
                "text_hash": block["text_hash"],
                "n_shingles": sets.sizes,
                "hubs": pa.array(map(sorted, buckets), pa.list_(pa.int64())),
                "digest": pa.array(
                    [
                        payload and xxhash.xxh3_128_digest(payload)
                        for payload in shingles
                    ],
                    pa.binary(),
                ),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    responses = scratch.stored(
        cogroup_blocks(
            [Messages(map_blocks(blocks, emit_chunk_counts, MESSAGE_SCHEMA), 3)],
            None,
            aggregate_chunk_counts,
            MESSAGE_SCHEMA,
        )
    )
    return cogroup_blocks([Messages(responses, 2)], blocks, assign_buckets, _ROW_SCHEMA)


def _prefix_filter_buckets(
    signatures: Signatures,
    prefix_lengths: np.ndarray,
    n_others: np.ndarray,
    bucket_ids: np.ndarray,
) -> list[set]:
    """Return each set's buckets: those of the shared chunks among the `prefix_lengths` rarest in each of its sketches.

    Empty chunks rank last. The few sets whose prefix includes them share one negative bucket id per band.
    """
    buckets = [set() for _ in prefix_lengths]
    sketch_prefix_lengths = prefix_lengths[signatures.owner]
    starts = segment_offsets(signatures.per_sketch)
    for sketch in np.flatnonzero(
        segment_sums(n_others == 0, signatures.per_sketch) < sketch_prefix_lengths
    ):
        chunks = slice(starts[sketch], starts[sketch] + signatures.per_sketch[sketch])
        rarest = (
            chunks.start
            + np.lexsort((signatures.hashes[chunks], n_others[chunks]))[
                : sketch_prefix_lengths[sketch]
            ]
        )
        set_buckets = buckets[signatures.owner[sketch]]
        set_buckets.update(bucket_ids[rarest[n_others[rarest] > 0]].tolist())
        if len(rarest) < sketch_prefix_lengths[sketch]:
            set_buckets.add(-1 - int(signatures.band[sketch]))
    return buckets


def _num_parts_expr(tile_shingles: int) -> str:
    return f"int(ceil(sum(n_shingles + {_SET_WEIGHT}) / {tile_shingles}))"


def _group_by_bucket(
    distinct_sets: DataFrame, tile_shingles: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets shared by multiple sets (with `n_parts` and `leader`) and their members (with `part`)."""
    entries = distinct_sets.selectExpr("explode(hubs) AS hub", "node", "n_shingles")
    aggregations = named_columns(
        n_sets="count(*)", n_parts=_num_parts_expr(tile_shingles), leader="min(node)"
    )
    buckets = scratch.stored(
        entries.groupBy("hub").agg(*aggregations).filter("n_sets > 1").drop("n_sets")
    )
    return buckets, join_lookup(entries, buckets, ["hub"]).selectExpr(
        "*", "int(pmod(xxhash64(node), n_parts)) AS part"
    )


def _find_component_roots(
    candidates: DataFrame,
    parity_join: ParityJoin,
    tile_shingles: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Find the connected component roots of the candidates' similarity graph, using `find_roots`."""
    distinct_sets = candidates.groupBy("digest", "hubs", "n_shingles").agg(
        *named_columns(node="min(node)", n_rows="count(*)")
    )
    distinct_sets = scratch.stored(distinct_sets)
    representatives = distinct_sets.filter("n_rows > 1").selectExpr(
        "digest", "node AS original"
    )
    duplicate_edges = join_lookup(
        candidates.select("digest", "node"), representatives, ["digest"]
    ).select("node", "original")
    buckets, members = _group_by_bucket(distinct_sets, tile_shingles, scratch)
    sets = candidates.select("node", "shingles")

    # Replicate the leader to every tile of its bucket, so a cluster of near duplicates stays connected across tiles.
    tile_expr = (
        "explode(if(node = leader, sequence(0, n_parts - 1), array(part))) AS tile"
    )
    assignments = members.selectExpr(
        "hub", tile_expr, "node", "node AS class", "true AS is_new"
    )
    roots = find_roots(
        _tile_spanning_edges(assignments, sets, parity_join).union(duplicate_edges),
        scratch,
    )
    if not buckets.filter("n_parts > 1").count():
        return roots

    split_members = join_lookup(members.filter("n_parts > 1"), roots, ["node"], "left")
    split_members = scratch.stored(
        split_members.withColumn("class", F.coalesce("root", "node"))
    )
    component_sizes = split_members.groupBy("hub", "class").count()
    largest_components = scratch.stored(
        component_sizes.groupBy("hub").agg(
            *named_columns(main_class="max(struct(count, class)).class")
        )
    )
    split_members = join_lookup(split_members, largest_components, ["hub"])
    remainder = split_members.filter("class <> main_class")
    remainder_parts = scratch.stored(
        remainder.groupBy("hub").agg(
            *named_columns(n_rest_parts=_num_parts_expr(tile_shingles))
        )
    )
    if not remainder_parts.count():
        return roots
    unresolved = join_lookup(split_members, remainder_parts, ["hub"])
    member_tiles = unresolved.withColumn(
        "rest_part", F.expr("explode(sequence(0, n_rest_parts - 1))")
    )
    remainder_tiles = unresolved.filter("class <> main_class").withColumn(
        "rest_part", F.expr("pmod(xxhash64(node), n_rest_parts)")
    )
    remainder_tiles = remainder_tiles.withColumn(
        "part", F.expr("explode(sequence(0, n_parts - 1))")
    )
    assignment_exprs = (
        "hub",
        "bigint(rest_part) * n_parts + part AS tile",
        "node",
        "class",
    )
    assignments = member_tiles.selectExpr(*assignment_exprs, "false AS is_new").union(
        remainder_tiles.selectExpr(*assignment_exprs, "true")
    )
    return find_roots(
        _tile_spanning_edges(assignments, sets, parity_join).union(roots), scratch
    )


def _tile_spanning_edges(
    assignments: DataFrame, sets: DataFrame, parity_join: ParityJoin
) -> DataFrame:
    """Return the spanning edges within each tile of each bucket."""

    def find_edges(tile_rows: list[dict], tile_sets: Sets) -> Iterator[dict]:
        components, is_new = (
            np.array([row[name] for row in tile_rows]) for name in ("class", "is_new")
        )
        return (
            {"a": tile_rows[a]["node"], "b": tile_rows[b]["node"]}
            for a, b in parity_join.spanning_links(tile_sets, components, is_new)
        )

    return _map_tiles(assignments, sets, find_edges, "a bigint, b bigint")


def _find_all_edges(
    distinct_sets: DataFrame,
    sets: DataFrame,
    parity_join: ParityJoin,
    tile_shingles: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the nodes `a` and `b` of all similar sets. Each pair is verified only in its lowest shared bucket id."""

    def find_edges(tile_rows: list[dict], tile_sets: Sets) -> Iterator[dict]:
        part, paired_part = (
            np.array([row[name] for row in tile_rows]) for name in ("part", "facing")
        )
        shingles = tile_sets.each()
        lower_buckets = [
            {bucket for bucket in row["hubs"] if bucket < row["hub"]}
            for row in tile_rows
        ]
        for a, b in parity_join.close_pairs(
            tile_sets,
            lambda index, other_indices: part[other_indices] == paired_part[index],
        ):
            if lower_buckets[a].isdisjoint(lower_buckets[b]) and (
                n_common := parity_join.overlap(shingles[a], shingles[b])
            ):
                n_union = len(shingles[a]) + len(shingles[b]) - n_common
                yield {
                    "a": tile_rows[a]["node"],
                    "b": tile_rows[b]["node"],
                    "n_common": n_common,
                    "n_union": n_union,
                }

    _, members = _group_by_bucket(distinct_sets, tile_shingles, scratch)
    tile_expr = "bigint(least(part, facing)) * n_parts + greatest(part, facing) AS tile"
    assignments = members.withColumn(
        "facing", F.expr("explode(sequence(0, n_parts - 1))")
    )
    assignments = assignments.selectExpr("hub", tile_expr, "node", "part", "facing")
    return _map_tiles(
        assignments,
        sets,
        find_edges,
        "a bigint, b bigint, n_common bigint, n_union bigint",
    )


def _map_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    find_edges: Callable[[list[dict], Sets], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `find_edges` to each tile's rows and sets, largest set first. Most tiles are tiny, so many share a batch."""

    def process_tile(tile: Iterator[dict]) -> Iterator[dict]:
        tile_rows = sorted(tile, key=lambda row: -len(row["shingles"]))
        shingles = [np.frombuffer(row["shingles"], np.uint64) for row in tile_rows]
        return find_edges(
            tile_rows, Sets(np.concatenate(shingles), np.array([*map(len, shingles)]))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch.slice(start, 500)
            for batch in batches
            for start in range(0, batch.num_rows, 500)
        )
        rows = (row for batch_slice in batch_slices for row in batch_slice.to_pylist())
        edges = (
            edge
            for _, tile in groupby(rows, itemgetter("hub", "tile"))
            for edge in process_tile(tile)
        )
        return map(pa.RecordBatch.from_pylist, batched(edges, 10_000))

    tiles = (
        assignments.join(sets, "node")
        .repartition("hub", "tile")
        .sortWithinPartitions("hub", "tile", "node")
    )
    return tiles.mapInArrow(process_partition, schema)
