"""Pre-filter rows against a set of keys with a Bloom filter, so that only possible matches are shuffled."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.lineage import materialize
from tradelake.operators.naming import unique_column_name

HASHES_PER_WORD = 4
BITS_PER_HASH = 3
# Caps the broadcast at 32 MB (two numbers per word).
MOST_WORDS = 2**21


def find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the distinct rows that occur more than once."""
    return (
        hashes.groupBy(*hashes.columns).count().filter(F.col("count") > 1).drop("count")
    )


def _word(key_hash: Column, word_count: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * BITS_PER_HASH) % word_count


def _bloom_bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_HASH)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, broadcast as a table of words.

    It has no false negatives and a false positive rate of about 1%, so an exact check must follow.
    Beyond eight million hashes the filter stops growing and the false positive rate gradually rises.
    """

    hashes: DataFrame
    word_count: int

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build a filter from a DataFrame with a single ``xxhash64`` column. The input is materialized once."""
        hashes = materialize(hashes.toDF("hash"))
        return cls(hashes, min(hashes.count() // HASHES_PER_WORD + 1, MOST_WORDS))

    def mark(self, rows: DataFrame, key_hash: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``key_hash`` may be in the filter."""
        hash_col, word_col, bits_col = (
            unique_column_name(column, rows) for column in ("hash", "word", "bits")
        )
        words = self.hashes.groupBy(
            _word(F.col("hash"), self.word_count).alias(word_col)
        )
        words = F.broadcast(
            words.agg(F.bit_or(_bloom_bit_mask(F.col("hash"))).alias(bits_col))
        )
        joined = rows.withColumn(hash_col, key_hash).join(
            words, _word(F.col(hash_col), self.word_count) == F.col(word_col), "left"
        )
        missing_bits = _bloom_bit_mask(F.col(hash_col)).bitwiseAND(
            F.bitwise_not(bits_col)
        )
        return joined.withColumn(name, missing_bits.eqNullSafe(0)).drop(
            hash_col, word_col, bits_col
        )

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by ``key_hash`` into possible matches and definite non-matches."""
        flagged = self.mark(
            rows, key_hash, flag_col := unique_column_name("is_caught", rows)
        )
        return flagged.filter(F.col(flag_col)).drop(flag_col), flagged.filter(
            ~F.col(flag_col)
        ).drop(flag_col)

    def caught(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` may be in the filter."""
        return self.split(rows, key_hash)[0]
