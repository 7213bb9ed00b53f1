"""Look up a batch's keys in a large history table without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. With 20 million keys
# the false positive rate is about 1%.
FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def bloom_filter_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys`` on its columns, possibly with a few false positives."""
    return split_by_bloom_filter(rows, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on the columns of ``keys``.

    Builds a Bloom filter from the keys and broadcasts it as a table of its non-zero words.
    """
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    word_index = f"shiftrightunsigned(_hash, 32) % {FILTER_WORDS}"
    bit_positions = (
        f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    # Equal values only produce the same hash if they have the same data type.
    typed_keys = keys.select(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    filter_words = typed_keys.select(key_hash).groupBy(
        F.expr(word_index).alias("_word")
    )
    filter_words = filter_words.agg(F.expr(f"bit_or({bitmask})").alias("_bits"))
    might_contain = F.expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0")
    return tuple(
        rows.select("*", key_hash)
        .join(F.broadcast(filter_words), might_contain, how)
        .drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match ``keys`` on its columns. ``keys`` is read twice."""
    matched_df = bloom_filter_rows(rows, keys).join(
        keys.distinct(), keys.columns, "left_semi"
    )
    return matched_df.select(*rows.columns)
