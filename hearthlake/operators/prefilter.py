"""Bloom-style bitmap filter that drops non-matching rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    lit,
    shiftright,
    substr,
    xxhash64,
)

# The bitmap takes at most 16 MB. Beyond a few tens of millions of keys, false positives become increasingly common.
BITMAP_BITS = 1 << 27


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose keys appear in `lookup`, using null-safe matching.

    The result can include false positives, so an exact join or filter must follow.
    """
    bit = xxhash64(*keys).bitwiseAND(BITMAP_BITS - 1) + 1
    bucket = bitmap_bucket_number(bit)
    position = bitmap_bit_position(bit)
    # Repartition by bucket before aggregating, or every task would shuffle its own full bitmap.
    positions = lookup.select(
        bucket.alias("_block"), position.alias("_position")
    ).repartition("_block")
    bitmap = positions.groupBy("_block").agg(
        bitmap_construct_agg("_position").alias("_bits")
    )
    byte = substr("_bits", shiftright(position, 3).cast("int") + 1, lit(1))
    is_set = (
        bit_get(
            conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
        )
        == 1
    )
    return rows.join(broadcast(bitmap), (bucket == col("_block")) & is_set, "left_semi")
