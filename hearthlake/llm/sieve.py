"""Flag rows by approximate set membership without shuffling them.

The key set is hashed into a bounded-size bitmap and broadcast. There are no false negatives, but bit collisions
cause false positives, which become likely above 100 million keys. Use the flag only as a prefilter for a more
expensive exact check, never as the final result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

# Maximum number of 64-bit words to broadcast, across all bitmaps.
SIEVE_WORDS = 1 << 21


def bitmap_word_index(key: Column) -> Column:
    """Return the index of the 64-bit word that holds an integer key's bit. Null keys are treated as zero."""
    return shiftright(_key_or_zero(key), 6)


def bitmap_bit_mask(key: Column) -> Column:
    """Return a 64-bit mask with only the key's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _key_or_zero(key).bitwiseAND(63).cast("int")
    )


def with_bitmap_flags(rows: DataFrame, key: Column, bitmaps: DataFrame) -> DataFrame:
    """Add a boolean flag column per bitmap. `bitmaps` has a `word` index and a bitmask column named after each flag."""
    flag_columns = [name for name in bitmaps.columns if name != "word"]
    num_words = lit(max(1, SIEVE_WORDS // len(flag_columns)))
    bucketed = bitmaps.groupBy(pmod("word", num_words).alias("word")).agg(
        *(bit_or(name).alias(name) for name in flag_columns)
    )
    joined = rows.withColumn("word", pmod(bitmap_word_index(key), num_words)).join(
        broadcast(bucketed), "word", "left"
    )
    flags = [
        (coalesce(name, lit(0)).bitwiseAND(bitmap_bit_mask(key)) != 0).alias(name)
        for name in flag_columns
    ]
    return joined.select(*rows.columns, *flags)


def with_membership_flag(
    rows: DataFrame, members: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true if the row's `key` is in `members`. False positives are possible."""
    bitmap = members.select(
        bitmap_word_index(col(key)).alias("word"),
        bitmap_bit_mask(col(key)).alias(flag_column),
    )
    return with_bitmap_flags(rows, col(key), bitmap)


def _key_or_zero(key: Column) -> Column:
    return coalesce(key.cast("long"), lit(0))
