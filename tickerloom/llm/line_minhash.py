"""Character shingling, MinHash LSH banding and exact Jaccard similarity bounds for lines, in Spark SQL."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import named_columns

# Fixed-width UTF-32 allows random access. With a string, Spark would rescan the line for every shingle.
_CHARS = "encode({}, 'UTF-32')"
_CHAR_BYTES = 4
# The generated code that hashes a row must stay under the JVM's 8,000-byte method limit for JIT compilation.
_SHINGLES_PER_ROW = 40
_ANSI_CONF_KEY = "spark.sql.ansi.enabled"
_MEMBER_COLUMNS = ("crowd", "node", "class", "is_outside")
_WORDS = [f"word_{i}" for i in range(32)]


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingles of `shingle_chars` characters have a Jaccard similarity of at least `min_percent`%.

    A shorter line is a single shingle, and shingles are compared by 64-bit hash. With the default bands,
    the probability of sharing a band is 99.5% at 80% similarity and 99.998% at 90% similarity.
    """

    shingle_chars: int = 8
    min_percent: int = 80
    n_bands: int = 10
    band_rows: int = 4

    def signatures(self, lines: DataFrame, *key: str) -> DataFrame:
        """Compute `n_copies` and the MinHash `signature` per `key`. Equal `line` values must have equal keys.

        Each row of each band is the minimum over all shingles under an independent permutation, so the
        collision probability depends only on similarity, not on line length. The signature holds one hash
        per band. Exact duplicates are collapsed first, so each distinct line is shingled only once.
        """
        distinct_lines = lines.groupBy(*key).agg(
            *named_columns(n_copies="count(*)", line="any_value(line)")
        )
        encoded = distinct_lines.selectExpr(
            *key, "n_copies", f"coalesce({_CHARS.format('line')}, X'') AS chars"
        )
        encoded = encoded.select(
            "*",
            *named_columns(
                last=self._last_place, last_hash=self._hash_at(self._last_place)
            ),
        )
        # Updating the minima costs more than hashing, so batch shingles per row. The last shingle pads its batch.
        batches = encoded.selectExpr(
            "*", f"explode({self._places(_SHINGLES_PER_ROW)}) AS at"
        )
        positions = [f"at + {i * _CHAR_BYTES}" for i in range(_SHINGLES_PER_ROW)]
        shingles = [
            f"if({pos} < last, {self._hash_at(pos)}, last_hash)" for pos in positions
        ]
        # Offset unsigned 32-bit hashes by -2^31 so they sort as signed ints. An odd multiplier preserves the offset.
        hashes = {
            f"hash_{i}": f"int(({shingle} >>> 32) - {2**31}L)"
            for i, shingle in enumerate(shingles)
        }
        minhashes = [
            f"min(least({', '.join(f'{name} * {multiplier}' for name in hashes)})) + {2**31}L"
            for multiplier in map(
                _hash_multiplier, range(self.n_bands * self.band_rows)
            )
        ]
        bands = ", ".join(
            f"xxhash64({i}, {', '.join(minhashes[i :: self.n_bands])})"
            for i in range(self.n_bands)
        )
        # Products intentionally wrap modulo 2^32. Overflow-checked bigint multiplication takes twice as long.
        with _wrapping_arithmetic(lines.sparkSession):
            hashed = batches.select(*key, "n_copies", *named_columns(**hashes))
            return hashed.groupBy(*key).agg(
                *named_columns(n_copies="max(n_copies)", signature=f"array({bands})")
            )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode each signature into one (`node`, `bucket`) row per band."""
        return signatures.selectExpr("node", "explode(signature) AS bucket")

    def verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold.

        `texts` maps each `node` to its `line`.
        """
        sides = [
            texts.selectExpr(f"node AS {side}", f"line AS line_{side}") for side in "ab"
        ]
        joined = pairs.toDF("a", "b").join(sides[0], "a").join(sides[1], "b")
        sets = joined.selectExpr(
            "a",
            "b",
            *(f"{self._hashes(f'line_{side}')} AS set_{side}" for side in "ab"),
        )
        sets = sets.selectExpr("*", "size(array_union(set_a, set_b)) AS either")
        # Counting duplicate shingles gives an upper bound, which lets most dissimilar pairs skip the intersection.
        max_overlap = "bigint(size(set_a)) + size(set_b) - either"
        overlap = "size(array_intersect(set_a, set_b))"
        is_similar = " AND ".join(
            f"100L * ({size}) >= {self.min_percent}L * either"
            for size in (max_overlap, overlap)
        )
        # A filter would be pushed down below the projection, causing each line to be shingled twice.
        return sets.selectExpr(f"inline(if({is_similar}, array(struct(a, b)), NULL))")

    def bitmaps(self, members: DataFrame) -> DataFrame:
        """Build a parity bitmap for each cluster member, in which each distinct shingle flips one bit.

        `members` must have the columns `crowd`, `node`, `class`, `is_outside` and `line`.
        """
        bit_expr = "shiftleft(1L, int(shiftrightunsigned(hash, 58))) AS bit"
        bits = self._distinct_shingles(members).selectExpr(
            "*", f"pmod(hash, {len(_WORDS)}) AS word", bit_expr
        )
        words = {
            name: f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0)"
            for i, name in enumerate(_WORDS)
        }
        return bits.groupBy(*_MEMBER_COLUMNS, "n").agg(*named_columns(**words))

    def close_by_bitmap(self, bitmaps: DataFrame) -> DataFrame:
        """Return candidate pairs from different components that pass the size and bitmap filters.

        The Hamming distance between two bitmaps is a lower bound on the number of unshared shingles.
        """
        distance = " + ".join(f"bit_count(x.{word} ^ y.{word})" for word in _WORDS)
        is_close = f"({distance}) * {100 + self.min_percent} <= (x.n + y.n) * {100 - self.min_percent}"
        return _candidate_pairs(
            bitmaps,
            f"100 * least(x.n, y.n) >= {self.min_percent} * greatest(x.n, y.n) AND {is_close}",
        )

    def rare_prefixes(self, members: DataFrame) -> DataFrame:
        """Return each member's rarest shingles within its cluster, just enough that a similar line must share one."""
        shingles = self._distinct_shingles(members)
        # Grouping by an aliased key forces a separate shuffle for the join, so skewed partitions can be split.
        counts = (
            shingles.groupBy(F.struct("crowd", "hash").alias("key"))
            .count()
            .select("key.*", "count")
        )
        rank_expr = "row_number() OVER (PARTITION BY crowd, node ORDER BY count, hash) - 1 AS n_before"
        ranked = shingles.join(counts, ["crowd", "hash"]).selectExpr("*", rank_expr)
        return ranked.filter(
            f"count > 1 AND 100 * n_before <= {100 - self.min_percent} * n"
        )

    def close_by_prefix(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs from different components by prefix filtering on `rare_prefixes` (Xiao et al., 2008).

        The positional filter bounds the overlap by the shingles remaining in either line at their first shared one.
        """
        max_overlap = "least(x.n - x.n_before, y.n - y.n_before)"
        positional_filter = f"{max_overlap} * {100 + self.min_percent} >= (x.n + y.n) * {self.min_percent}"
        return _candidate_pairs(prefixes, f"x.hash = y.hash AND {positional_filter}")

    def _distinct_shingles(self, members: DataFrame) -> DataFrame:
        sets = members.selectExpr(
            *_MEMBER_COLUMNS,
            f"explode(array(array_distinct({self._hashes('line')}))) AS hashes",
        )
        with_sizes = sets.withColumn("n", F.size("hashes").cast("bigint"))
        return with_sizes.withColumn("hash", F.explode("hashes")).drop("hashes")

    def _hashes(self, line: str) -> str:
        # Bind the characters to a lambda variable; a column would be copied out of the row for every shingle.
        hashes = f"transform({self._places(1)}, at -> {self._hash_at('at')})"
        return f"transform(array({_CHARS.format(line)}), chars -> {hashes})[0]"

    def _places(self, stride: int) -> str:
        return f"sequence(1, {self._last_place}, {stride * _CHAR_BYTES})"

    @property
    def _last_place(self) -> str:
        return f"greatest(length(chars) - {self.shingle_chars * _CHAR_BYTES - 1}, 1)"

    def _hash_at(self, pos: str) -> str:
        return f"xxhash64(substring(chars, {pos}, {self.shingle_chars * _CHAR_BYTES}))"


@contextmanager
def _wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode. Expressions built in this block wrap on overflow, even if executed later."""
    previous_value = spark.conf.get(_ANSI_CONF_KEY)
    spark.conf.set(_ANSI_CONF_KEY, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_CONF_KEY, previous_value)


def _hash_multiplier(number: int) -> int:
    """Derive a pseudorandom multiplier that fits in an int. It is odd, so it permutes the 32-bit integers."""
    return int.from_bytes(sha256(str(number).encode()).digest()[:4]) >> 1 | 1


def _candidate_pairs(members: DataFrame, condition: str) -> DataFrame:
    """Self-join cluster members to find pairs from different components that satisfy `condition`.

    At least one member of each pair is outside the representative's component (`is_outside`).
    """
    can_merge = "x.crowd = y.crowd AND x.class <> y.class AND (NOT y.is_outside OR x.node < y.node)"
    joined = (
        members.filter("is_outside")
        .alias("x")
        .join(members.alias("y"), F.expr(f"{can_merge} AND {condition}"))
    )
    return joined.selectExpr(
        "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    )
