"""Exact deduplication by progressive refinement: length, then a prefix hash, then SHA-256.

A document in a single-row group after any step is unique, so the more expensive steps skip its text. Keys that
still have duplicates are applied to the scan as a membership filter, so refinement shuffles only keys and counts.

Texts are duplicates when they are identical after lower-casing A-Z; null is treated as empty. Each group keeps
the row with the largest `doc_id`, with null ids ranked lowest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from hearthlake.llm.expressions import first_row_per_key, pack_rows
from hearthlake.llm.sieve import with_membership_flag
from hearthlake.operators.joins import join_on_keys
from hearthlake.storage.scratch import materialize_to_parquet

PREFIX_CHARS = 64


def normalize_text(text: Column) -> Column:
    """Normalise text for comparison. `lower` is much faster than `translate`, but equivalent only for ASCII text."""
    text = coalesce(text, lit(""))
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(F.length(text) == octet_length(text), lower(text)).otherwise(translated)


def exact_groups(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS, **carried: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the named `carried` expressions for each input row.

    `kept` is true when `doc_id` equals `keep_id`, so duplicates that share an id get the same value.
    """
    df = documents.select(
        "doc_id", "text", *(value.alias(name) for name, value in carried.items())
    )
    digests_df = materialize_to_parquet(
        _with_digests(df, prefix_chars).drop("text"), "digests"
    )
    unique_df = digests_df.filter("digest IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates_df = digests_df.filter("digest IS NOT NULL")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    assignments_df = join_on_keys(candidates_df, groups_df, ["digest"]).unionByName(
        unique_df
    )
    return assignments_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id").alias("kept"),
        *carried
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per normalised text, even when entire rows are identical. Unique texts are not shuffled."""
    df = _with_digests(pack_rows(documents, "doc_id", "text"), prefix_chars)
    deduplicated_df = first_row_per_key(
        df.filter("suspect").drop("text"), ["digest"], desc("doc_id")
    )
    return (
        df.filter("NOT suspect")
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def _with_digests(df: DataFrame, prefix_chars: int) -> DataFrame:
    """Flag duplicate candidates (same length and prefix as another row) in `suspect` and compute their `digest`."""
    text = coalesce(col("text").cast("string"), lit(""))
    length = octet_length(text)
    df = df.withColumn("suspect", lit(True))
    for key in (
        length,
        xxhash64(length, normalize_text(substring(text, 1, prefix_chars))),
    ):
        keyed_df = df.withColumn("key", when(col("suspect"), key))
        key_counts_df = keyed_df.filter("suspect").groupBy("key").count()
        flagged_df = with_membership_flag(
            keyed_df,
            materialize_to_parquet(key_counts_df.filter("count > 1"), "shared_keys"),
            "key",
            "shared",
        )
        df = flagged_df.withColumn("suspect", expr("suspect AND shared")).drop(
            "key", "shared"
        )
    return df.withColumn(
        "digest", when(col("suspect"), unhex(sha2(normalize_text(text), 256)))
    )
