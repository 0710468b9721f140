"""A bounded-size Bloom filter for dropping non-matching rows before a join's shuffle.

The filter has no false negatives, so the downstream exact join returns the same rows with or
without it. Exceeding its capacity only increases the false positive rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import SettingsError

# 8 MB. The false positive rate is about 1% for up to five million keys.
MAX_WORDS = 1 << 20
# Each key sets four bits in one 64-bit word. The low bits of its hash select the word, and the
# six bits at each of these offsets select a bit within it.
_HASH_BIT_OFFSETS = (58, 52, 46, 40)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over well-distributed 64-bit hashes, such as those from `xxhash64`."""

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, num_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of `num_words` words from `hash_col`, OR-ing the bit masks per word."""
        if not 0 < num_words <= MAX_WORDS or num_words & (num_words - 1):
            raise SettingsError(
                f"the size of a filter is a power of two up to {MAX_WORDS}"
            )
        grouped = df.groupBy(hash_col.bitwiseAND(num_words - 1).alias("place"))
        word_table = grouped.agg(F.bit_or(_bit_mask(hash_col)).alias("bits")).toArrow()
        words = np.zeros(num_words, np.int64)
        words[word_table["place"].to_numpy()] = word_table["bits"].to_numpy()
        return cls(words)

    def passes(self, spark: SparkSession, *hash_cols: Column) -> Column:
        """Return true where all hashes may be in the filter. Runs in Spark's generated code."""
        word_array = pa.ListArray.from_arrays([0, len(self.words)], self.words)
        # A scalar subquery sends the words to each executor once and omits them from the plan text.
        words = spark.createDataFrame(pa.table({"words": word_array})).scalar()

        def might_contain(hash_col: Column) -> Column:
            word = F.get(words, hash_col.bitwiseAND(len(self.words) - 1).cast("int"))
            return _bit_mask(hash_col).bitwiseAND(F.bitwise_not(word)) == 0

        return reduce(Column.__and__, map(might_contain, hash_cols))

    def passes_array(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit `hashes` that may be in the filter."""
        word = self.words[hashes & (len(self.words) - 1)]
        bits = (word >> ((hashes >> offset) & 63) for offset in _HASH_BIT_OFFSETS)
        return (reduce(np.bitwise_and, bits) & 1).astype(bool)


def _bit_mask(hash_col: Column) -> Column:
    def single_bit_mask(offset: int) -> Column:
        bit_index = F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    return reduce(Column.bitwiseOR, map(single_bit_mask, _HASH_BIT_OFFSETS))
