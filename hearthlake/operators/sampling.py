"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import top_per_key


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows from each stratum, uniformly and without replacement.

    Adds `sample_no` (starting at 1), `stratum_rows` and `weight`. The sample depends on the seed and row
    values, not on row order or partitioning, so a retried task selects the same rows.

    Each row gets a pseudo-random exponential sort key, and the smallest keys are selected. Duplicate rows are
    sampled individually but stored as a count. Their keys are generated as order statistics: each is the previous
    key plus an exponential draw divided by the number of remaining copies, so only the first `sample_size` are needed.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), to_json(struct(*columns)), "_copy"), 12
    )
    increment = -log((hash_bits + 0.5) / 2**52) / expr("_copies - _copy + 1")
    candidates = row_counts.withColumn(
        "_copy", explode(expr(f"sequence(1L, least(_copies, {sample_size}))"))
    ).withColumn(
        "_wait", F.sum(increment).over(Window.partitionBy(*columns).orderBy("_copy"))
    )
    sampled = top_per_key(
        candidates, strata, ["_wait", *columns], sample_size, "sample_no"
    )
    stratum_sizes = row_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    return join_on_keys(sampled, stratum_sizes, strata).select(
        *columns,
        "sample_no",
        "stratum_rows",
        expr(f"stratum_rows / least(stratum_rows, {sample_size})").alias("weight"),
    )
