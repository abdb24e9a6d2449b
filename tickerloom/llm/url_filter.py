"""Allow or block pages by URL, applying a few path rules first and then a block list of any size.

Everything runs in DataFrame functions. Block list lookups use a Bloom filter cascade built over all
keys of the input pages, so results are exact for those pages and the pages need no join.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.bloom_cascade import BloomCascade
from tickerloom.llm.frames import scratch_tables, stored, to_valid_text

KEYS_PER_CASCADE = 4_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_PORT_OR_TRAILING_DOT_PATTERN = r"^.*@|\.?(:\d*)?\z"
_MAX_DNS_LABELS = 127
# Slightly above the false positive rate of a cascade's first level.
_FALSE_POSITIVE_RATE = 0.01


class UrlRule(NamedTuple):
    """An allow or block `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict` and the first
    `listed_key` for each input row. IDs may be null and rows may be duplicated.

    The host extends from the first `://` to the next `/`, `?` or `#` and is lowercased (ASCII only);
    the path continues up to `?` or `#`. A null URL, or one without `://`, has neither and is allowed.
    Among rules of equal length, the first takes precedence. If no rule matches, a page is blocked when
    the single column of `block_list` contains its host, a parent domain, or its host plus path. This
    lookup ignores the URL's userinfo, port and trailing dot. Null and empty entries are ignored.

    Each cascade holds up to roughly `keys_per_cascade` keys, at ten bits per key. Larger key sets are
    hash-partitioned across several cascades, each applied in a separate pass.
    """
    host, path = (
        F.regexp_extract(to_valid_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn(
        "name", F.regexp_replace("host", _USERINFO_PORT_OR_TRAILING_DOT_PATTERN, "")
    )
    urls = urls.withColumns(
        {
            "keys": _build_lookup_keys("name", "path"),
            "listed": F.array().cast("array<string>"),
        }
    )
    lookup_keys = urls.select(F.explode("keys").alias("key"))
    with scratch_tables(pages.sparkSession) as scratch:
        blocked_keys = scratch.stored(_normalize_block_list(block_list))
        n_partitions = (
            int(blocked_keys.count() + _FALSE_POSITIVE_RATE * lookup_keys.count())
            // keys_per_cascade
            + 1
        )
        for partition in range(n_partitions):
            keys = (
                df.filter(_is_in_partition(F.col("key"), partition, n_partitions))
                for df in (blocked_keys, lookup_keys)
            )
            urls = _with_block_list_matches(
                stored(urls) if partition else urls,
                BloomCascade.build(*keys, scratch),
                partition,
                n_partitions,
            )
    with_rule = urls.withColumn("fitting", _match_longest_rule(rules))
    return with_rule.selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        "coalesce(fitting.verdict, if(size(listed) > 0, 'block', 'allow')) AS verdict",
        "array_min(listed) AS listed_key",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_keys(host_col: str, path_col: str) -> Column:
    """Build a page's block list lookup keys: each domain suffix from the TLD down, then the host plus path."""
    n_labels = f"least(size(split({host_col}, '[.]')), {_MAX_DNS_LABELS})"
    domains = (
        f"transform(sequence(1, {n_labels}), n -> substring_index({host_col}, '.', -n))"
    )
    return F.expr(f"array_append({domains}, {host_col} || {path_col})")


def _normalize_block_list(block_list: DataFrame) -> DataFrame:
    entry = F.trim("entry")
    host = F.substring_index(entry, "/", 1)
    key = F.concat(_ascii_lower(host), F.substr(entry, F.length(host) + 1))
    return (
        block_list.toDF("entry").select(key.alias("key")).filter("key <> ''").distinct()
    )


def _is_in_partition(key: Column, partition: int, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)) == partition


def _with_block_list_matches(
    urls: DataFrame, cascade: BloomCascade, partition: int, n_partitions: int
) -> DataFrame:
    matched_keys = F.filter(
        "keys",
        lambda key: _is_in_partition(key, partition, n_partitions) & cascade.holds(key),
    )
    return urls.withColumn("listed", F.concat("listed", matched_keys))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, outcome).otherwise(best_match)
    return best_match
