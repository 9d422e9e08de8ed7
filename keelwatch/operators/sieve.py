"""Bloom filtering to separate out most non-matching rows before a large join, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.session import get_broadcast_limit

# Broadcast size of one 64-bit word and its index.
_WORD_BYTES = 64


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidates that still need the join.

    Each key sets two bits in a table that fits the broadcast limit regardless of the key count.
    More keys only increase the false positive rate.
    """
    n_words = max(1, get_broadcast_limit(df.sparkSession) // _WORD_BYTES)
    word_index = F.pmod(F.xxhash64(*keys.columns), F.lit(n_words)).alias("sieve_word")
    keys_sql = ", ".join(f"`{name}`" for name in keys.columns)
    mask = F.expr(
        f"shiftleft(1L, hash({keys_sql}) & 63) | shiftleft(1L, hash({keys_sql}, 1) & 63)"
    )
    # Equal values have the same hash only if they have the same type.
    typed_keys = keys.select(
        *(F.col(name).try_cast(dict(df.dtypes)[name]) for name in keys.columns)
    )
    bloom_filter = typed_keys.groupBy(word_index).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    probed = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "sieve_word", "left"
    )
    may_match = F.zeroifnull("sieve_bits").bitwiseAND(mask) == mask
    unmatched = probed.filter(~may_match)
    candidates = probed.filter(may_match)
    return unmatched.drop(*bloom_filter.columns), candidates.drop(*bloom_filter.columns)
