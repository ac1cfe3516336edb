"""A bounded-size Bloom filter for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_WORDS = 1 << 22

# A hash's low bits select a 64-bit word, and its high bits select three bits in that word.
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter with no false negatives. False positives increase past ``MAX_WORDS`` entries."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a single column of uniformly distributed bigint hashes."""
        hashes = hashes.toDF("hash")
        words = np.zeros(min(2 << hashes.count().bit_length(), MAX_WORDS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(hash >>> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        word_index = col("hash").bitwiseAND(len(words) - 1)
        indices, masks = (
            hashes.groupBy(word_index).agg(bit_or(expr(mask_sql))).toArrow()
        )
        words[indices.to_numpy()] = masks.to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64)))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.value
        selected_words = words[hashes & np.uint64(len(words) - 1)]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= selected_words >> (
                hashes >> np.uint64(shift) & np.uint64(63)
            )
        return all_bits_set.astype(bool)
