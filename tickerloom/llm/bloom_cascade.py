"""A Bloom filter cascade (Larisch et al., "CRLite", 2017) for exact membership tests over a known key universe.

The first level contains the member keys. The second contains the first level's false positives from
the universe, the third the members that are false positives of the second, and so on until a level
has no false positives. The first level that rejects a key determines its membership. Levels are built
by aggregation and probed with a column expression, so lookups need neither a join nor a Python UDF.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import ScratchTables

BITS_PER_KEY = 10
N_HASHES = 7


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter with hashes seeded by its depth. `words` is the bit array as comma-separated 64-bit words."""

    depth: int
    n_words: int
    words: str

    @staticmethod
    def of(keys: DataFrame, n_keys: int, depth: int) -> "BloomLevel":
        """Build a filter from the `key` column. Only the bit array is collected to the driver."""
        n_words = n_keys * BITS_PER_KEY // 64 + 1
        bit_indices = F.transform(
            _hash_numbers(), lambda i: _bit_index(F.col("key"), depth, i, n_words)
        )
        bits_by_word = keys.select(F.explode(bit_indices).alias("bit")).groupBy(
            F.expr("bit div 64")
        )
        nonzero_words = dict(
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect()
        )
        return BloomLevel(
            depth,
            n_words,
            ",".join(str(nonzero_words.get(i, 0)) for i in range(n_words)),
        )

    def may_hold(self, key: Column) -> Column:
        """Check whether the filter might contain `key`, with no false negatives and about 1% false positives."""
        # Spark constant-folds this into one array; a separate literal per word would overload the analyser.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_bit_set(i: Column) -> Column:
            bit = _bit_index(key, self.depth, i, self.n_words)
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(_hash_numbers(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters with member keys at even depths and non-member keys at odd depths."""

    levels: tuple[BloomLevel, ...]

    @staticmethod
    def build(
        members: DataFrame, universe: DataFrame, scratch: ScratchTables
    ) -> "BloomCascade":
        """Build a cascade from the distinct, non-null keys in `members` that is exact for keys in `universe`.

        Both inputs have a single column, `key`. The universe is scanned once, and only keys that pass
        the first level are shuffled.
        """
        levels = []
        included, excluded = members, None
        while n_keys := included.count():
            levels.append(BloomLevel.of(included, n_keys, len(levels)))
            positives = (universe if excluded is None else excluded).filter(
                levels[-1].may_hold(F.col("key"))
            )
            if excluded is None:
                positives = positives.distinct().join(members, "key", "left_anti")
            included, excluded = scratch.stored(positives), included
        return BloomCascade(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Check whether `key` is a member. Keys outside the universe may yield false positives."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = F.when(level.may_hold(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def _hash_numbers() -> Column:
    return F.sequence(F.lit(1), F.lit(N_HASHES))


def _bit_index(key: Column, depth: int, hash_number: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), hash_number, key), F.lit(64 * n_words))
