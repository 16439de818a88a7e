"""Bloom filter that drops non-matching rows before they are shuffled for a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

_WORD_BITS = 20
_BITS_PER_KEY = 4


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], word_bits: int = _WORD_BITS
) -> DataFrame:
    """Keep all rows whose ``keys`` occur in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The Bloom filter has at most 2**``word_bits`` words, which bounds the broadcast size for any number of keys.
    At the default of 20, the false positive rate is about 1 in 10,000 for a million keys and 1 in 20 for ten million.
    Reducing ``word_bits`` by one halves both the filter size and these key counts.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"shiftrightunsigned({key_hash}, {64 - word_bits})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        mask.bitwiseAND(bitwise_not("sieve_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
