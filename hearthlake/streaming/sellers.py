"""Detect sellers that dominate the search results (heavy hitters) using bounded memory."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from hearthlake.storage.batches import BatchFolder
from hearthlake.streaming.flows import for_each_batch


def track_heavy_sellers(
    sightings: DataFrame, folder: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Track all sellers with at least `share` of the sightings, excluding any with less than `share - error`.

    The only streaming state is a frequent-items sketch whose size depends only on `error`. With
    m counters, the count error is less than 3.5 / m of the total. This bound is kept below half of `error`,
    so a threshold midway between the two shares separates them.
    """
    if not 0 < error < share:
        raise ValueError("The error must lie between 0 and the share.")
    top_k = math.ceil(1 / (share - error))
    num_counters = math.ceil(7 / error)
    summary_df = sightings.filter("owner_id IS NOT NULL").agg(
        expr(f"approx_top_k(owner_id, {top_k}, {max(num_counters, top_k)})").alias(
            "top"
        ),
        count("*").alias("total_sightings"),
    )
    counts_df = summary_df.selectExpr(
        "inline(top) AS (owner_id, approx_sightings)", "total_sightings"
    )
    heavy_hitters_df = counts_df.filter(
        col("approx_sightings") >= col("total_sightings") * (share - error / 2)
    )

    sink = BatchFolder(sightings.sparkSession, f"{folder}/heavy_sellers")
    for_each_batch(
        heavy_hitters_df,
        f"{folder}/checkpoint",
        folder,
        partial(sink.consume, replace=True),
        output_mode="complete",
    )
    return sink.read(heavy_hitters_df.schema)
