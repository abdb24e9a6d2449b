"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Distinct lines are bucketed by MinHash LSH band, and candidates that share a bucket are verified with
exact Jaccard similarity. Buckets with more than two lines are not expanded into all pairs: each member
is compared with a representative line, which resolves a group of near-duplicates in linear time.
Buckets with the same representative form a cluster (the `crowd` column). Members left outside the
representative's connected component are then compared with the whole cluster using lossless filters,
so the resulting components are the same as if every pair in every bucket had been verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.llm.frames import (
    ScratchTables,
    doc_key,
    with_doc_key,
    join_lookup,
    scratch_tables,
    stored,
    to_valid_text,
    join_doc_results,
)
from tickerloom.llm.line_minhash import LineSimilarity
from tickerloom.llm.union_find import find_roots

SMALL_CLUSTER_SIZE = 512

_WHITESPACE = " \t\v\f\r"
_DIGEST_COLUMNS = ("digest_a", "digest_b")


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    small_crowd: int = SMALL_CLUSTER_SIZE,
) -> DataFrame:
    """Remove duplicate lines and return `doc_id`, `n_lines` (non-blank), `n_removed` and the cleaned `text` per row.

    Each connected component of similar lines keeps its first occurrence in the document with the lowest
    id, with null ids sorted last. Lines are trimmed before comparison. Blank lines and null texts are
    preserved. Rows with the same id and text are treated as one document and get the same result.
    `small_crowd` is the largest cluster size that uses the bitmap filter instead of the prefix filter;
    it does not affect the result.
    """
    deduped = _apply_line_dedup(docs.select("doc_id", "text"), similarity, small_crowd)
    return deduped.select("doc.doc_id", "n_lines", "n_removed", "text")


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines like `remove_repeated_lines`, but keep all columns and drop rows with every line removed.

    If an `n_chars` column is present, it is recomputed for rows whose text changed.
    """
    deduped = _apply_line_dedup(docs, similarity, SMALL_CLUSTER_SIZE).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, n_chars).otherwise(F.col("row.n_chars")),
        )
    return deduped.select(row.alias("row")).select("row.*")


def _apply_line_dedup(
    docs: DataFrame, similarity: LineSimilarity, small_crowd: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as scratch:
        removals = stored(_find_lines_to_remove(docs, similarity, small_crowd, scratch))
    joined = join_doc_results(with_doc_key(docs), removals).withColumn(
        "lines", F.split(to_valid_text("row.text"), "\n")
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    result_columns = named_columns(
        n_lines=f"bigint(size(filter(lines, line -> {_trim_line('line')} <> '')))",
        n_removed="bigint(coalesce(array_size(removed), 0))",
        text=f"if(removed IS NULL, string(row.text), array_join({retained_lines_expr}, '\n'))",
    )
    return joined.select("doc", "row", *result_columns)


def _trim_line(line: str) -> str:
    """Build a SQL expression that trims whitespace from `line`.

    Spark scans the whole line to right-trim it, so only lines that end in whitespace are right-trimmed.
    """
    is_padded = " OR ".join(f"endswith({line}, '{space}')" for space in _WHITESPACE)
    return f"trim(LEADING '{_WHITESPACE}' FROM if({is_padded}, trim(TRAILING '{_WHITESPACE}' FROM {line}), {line}))"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document key, line number and 128-bit digest."""
    texts = docs.select(doc_key().alias("doc"), to_valid_text().alias("text"))
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    lines = lines.withColumn("line", F.expr(_trim_line("line"))).filter("line <> ''")
    return lines.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _DIGEST_COLUMNS}
    )


def _find_lines_to_remove(
    docs: DataFrame,
    similarity: LineSimilarity,
    small_crowd: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the line numbers to remove from each affected document."""
    signatures = similarity.signatures(_explode_lines(docs), *_DIGEST_COLUMNS)
    distinct_lines = scratch.stored(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )
    pairs, clusters = _find_candidates(similarity.buckets(distinct_lines), scratch)
    paired_nodes = pairs.selectExpr(
        "explode(array(a, b)) AS node", "true AS is_paired"
    ).distinct()
    candidates = join_lookup(
        distinct_lines.drop("signature"), scratch.stored(paired_nodes), ["node"], "left"
    )
    candidates = scratch.stored(
        candidates.filter("is_paired OR n_copies > 1").drop("n_copies")
    )
    occurrences = join_lookup(_explode_lines(docs), candidates, _DIGEST_COLUMNS)
    occurrences = scratch.stored(
        occurrences.selectExpr(
            "doc", "line_number", "node", "if(is_paired, line, NULL) AS line"
        )
    )
    texts = scratch.stored(occurrences.select("node", "line").dropna().distinct())
    roots = find_roots(similarity.verified(pairs, texts), scratch)
    roots = _merge_within_clusters(
        roots, clusters, pairs, texts, similarity, small_crowd, scratch
    )

    with_roots = join_lookup(occurrences.drop("line"), roots, ["node"], "left")
    first_expr = "min(struct(doc.doc_id IS NULL, doc, line_number))"
    first_occurrences = with_roots.groupBy(F.coalesce("root", "node")).agg(
        *named_columns(first=first_expr)
    )
    flagged = occurrences.selectExpr("doc", "line_number", "false AS stays")
    flagged = flagged.union(
        first_occurrences.selectExpr("first.doc", "first.line_number", "true")
    )
    removed_expr = "array_except(collect_set(line_number), collect_set(line_number) FILTER (WHERE stays))"
    return (
        flagged.groupBy("doc")
        .agg(*named_columns(removed=removed_expr))
        .filter("size(removed) > 0")
    )


def _find_candidates(
    entries: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the initial candidate pairs and the cluster memberships, keyed by representative line.

    A bucket's representative is the line with the most LSH collisions across its buckets.
    """
    buckets = entries.groupBy("bucket").agg(
        *named_columns(n_lines="count(*)", a="min(node)", b="max(node)")
    )
    collisions = scratch.stored(buckets.filter("n_lines > 1"))
    members = scratch.stored(
        join_lookup(
            entries,
            collisions.filter("n_lines > 2").select("bucket", "n_lines"),
            ["bucket"],
        )
    )
    weighted = members.withColumn(
        "company", F.expr("sum(n_lines) OVER (PARTITION BY node)")
    )
    representatives = scratch.stored(
        weighted.groupBy("bucket").agg(
            *named_columns(crowd="max(struct(company, node)).node")
        )
    )
    clusters = scratch.stored(
        join_lookup(members, representatives, ["bucket"])
        .select("crowd", "node")
        .distinct()
    )
    star_edges = clusters.filter("node <> crowd").selectExpr(
        "least(node, crowd)", "greatest(node, crowd)"
    )
    return (
        scratch.stored(
            collisions.filter("n_lines = 2")
            .select("a", "b")
            .union(star_edges)
            .distinct()
        ),
        clusters,
    )


def _merge_within_clusters(
    roots: DataFrame,
    clusters: DataFrame,
    checked_pairs: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    small_cluster_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Update `roots` with edges between similar cluster members not already connected through the representative.

    `checked_pairs` have already been verified and are skipped.
    """
    members = join_lookup(clusters, roots, ["node"], "left")
    members = join_lookup(members, roots.toDF("crowd", "main"), ["crowd"], "left")
    is_outside_expr = "coalesce(root, node) <> coalesce(main, crowd) AS is_outside"
    members = members.selectExpr(
        "crowd", "node", "coalesce(root, node) AS class", is_outside_expr
    )
    stats = members.groupBy("crowd").agg(
        *named_columns(
            is_open="any(is_outside)", is_small=f"count(*) <= {small_cluster_size}"
        )
    )
    stats = scratch.stored(stats.filter("is_open").drop("is_open"))
    n_unresolved, n_large = stats.selectExpr(
        "count(*)", "count_if(NOT is_small)"
    ).first()
    if not n_unresolved:
        return roots
    members = scratch.stored(join_lookup(members, stats, ["crowd"]).join(texts, "node"))
    pairs = similarity.close_by_bitmap(
        scratch.stored(similarity.bitmaps(members.filter("is_small")))
    )
    if n_large:
        prefixes = scratch.stored(
            similarity.rare_prefixes(members.filter("NOT is_small"))
        )
        pairs = pairs.union(similarity.close_by_prefix(prefixes))
    return find_roots(
        similarity.verified(pairs.subtract(checked_pairs), texts).union(roots), scratch
    )
