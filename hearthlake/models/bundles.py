"""Frequent itemset mining for amenities that are commonly offered together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, sort_array, try_divide

from hearthlake.functions.arrays import text_set
from hearthlake.storage.scratch import materialize_to_parquet


def frequent_bundles(listings: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Return all sets of two or more amenities that meet `min_support` among listings with amenities.

    Parallel FP-growth gives exact counts for itemsets of any size, and merges identical baskets before the shuffle.
    """
    baskets = listings.select(text_set("amenities").alias("items")).filter(
        size("items") > 0
    )
    baskets = materialize_to_parquet(baskets, "amenity_baskets")
    num_partitions = listings.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("bundle"),
        size("items").alias("bundle_size"),
        col("freq").alias("listing_count"),
        try_divide("freq", lit(baskets.count())).alias("support"),
    )
