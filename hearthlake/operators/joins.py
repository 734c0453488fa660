"""Null-safe joins for attaching per-group aggregates to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching `groupBy` semantics. The columns of `left` come first.

    Use this instead of a window over the group, which would send a hot key to a single task. Spark
    broadcasts `right` if its runtime size allows. Otherwise the null-safe keys force a new shuffle on each
    side, even one just grouped by the same keys, which is the plan shape Spark needs to split skewed partitions.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
