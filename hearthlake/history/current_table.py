"""The current listings table, maintained by merging incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when
from pyspark.sql.types import StructType

from hearthlake.functions.dates import utc_month
from hearthlake.operators.rules import Rule
from hearthlake.plans.current import RECENCY_COLUMNS, current_listings, recency
from hearthlake.plans.quality import (
    LISTING_RULES,
    evaluate_rules,
    quarantined_rows,
    validated_rows,
)
from hearthlake.session import WIDE_SCHEMA_SETTINGS, session_settings
from hearthlake.storage import files, scratch
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.keyed import KeyedTable

# Bucket count for tables that cover every listing. A table's bucket count is fixed at creation.
LISTING_BUCKETS = 16


class CurrentTable(KeyedTable):
    """A table holding the latest observation of each listing.

    In addition to the observation's columns, each row has the `inserted_in` and last `merged_in` batch
    labels, an `update_count`, and a `previous` struct. The struct holds the replaced row's `recency` and
    the columns listed in `remember`, so that downstream consumers can retract that row's contribution.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        observation_schema: StructType,
        remember: Sequence[str] = ("price",),
        buckets: int = LISTING_BUCKETS,
    ):
        self._remember = list(remember)
        previous = StructType().add(
            "recency",
            StructType([observation_schema[name] for name in RECENCY_COLUMNS]),
        )
        for name in remember:
            previous.add(observation_schema[name])
        schema = (
            StructType(list(observation_schema))
            .add("inserted_in", "string")
            .add("merged_in", "string")
        )
        schema.add("update_count", "long").add("previous", previous)
        super().__init__(spark, path, schema, ["listing_id"], buckets=buckets)

    def merge(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Upsert observations that are new or more recent than the stored ones, and return the written rows.

        Reads only the columns needed for the comparison, and only from buckets containing the batch's listings.
        """
        if not self.has(label):
            existing = self._as_previous(self.read(only=batch_df.select("listing_id")))
            # A batch may contain partial files, so equally recent rows can differ. Break ties by highest price.
            candidates = current_listings(batch_df, tie_breaks=["price"])
            joined = candidates.join(existing, "listing_id", "left")
            changes = joined.filter(
                isnull("previous") | (recency() > col("previous.recency"))
            ).withColumns(
                {
                    "inserted_in": coalesce("inserted_in", lit(label)),
                    "merged_in": lit(label),
                    "update_count": expr("coalesce(update_count + 1, 0)"),
                }
            )
            with session_settings(batch_df.sparkSession, WIDE_SCHEMA_SETTINGS):
                self.upsert(changes, label)
        return self.written_by(label)

    def roll_back(self, is_retracted: Column, remaining: DataFrame) -> None:
        """Revert each retracted row to its listing's latest `remaining` observation, or delete it if none exists."""
        candidate_ids = scratch.materialize_to_parquet(
            self.versions().filter(is_retracted).select("listing_id"), "suspects"
        )
        stale = scratch.materialize_to_parquet(
            self._as_previous(self.read(only=candidate_ids).filter(is_retracted)),
            "stale_listings",
        )
        if stale.isEmpty():
            return
        # This label sorts after the last batch's label and before that of any later batch.
        label = f"{self.last_label()}.b"
        replacements = current_listings(
            remaining.join(stale, "listing_id", "left_semi"), tie_breaks=["price"]
        )
        changes = stale.join(
            replacements.withColumn("remains", lit(True)), "listing_id", "left"
        )
        changes = changes.withColumns(
            {"merged_in": lit(label), "update_count": expr("update_count + 1")}
        )
        with session_settings(remaining.sparkSession, WIDE_SCHEMA_SETTINGS):
            self.upsert(changes, label, delete_where="remains IS NULL")

    def _as_previous(self, df: DataFrame) -> DataFrame:
        previous = struct(recency().alias("recency"), *self._remember)
        return df.select(
            "listing_id", "inserted_in", "update_count", previous.alias("previous")
        )


def split_by_ingestion_month(observations: DataFrame) -> dict[str, DataFrame]:
    """Partition by UTC ingestion month in one pass, returning DataFrames keyed and ordered by month start date."""
    spark = observations.sparkSession
    scratch_dir = scratch.generate_scratch_path(spark, "months")
    observations.withColumn("_month", utc_month("ingestion_time")).write.partitionBy(
        "_month"
    ).parquet(scratch_dir)
    partition_paths = sorted(files.glob(spark, scratch_dir, "_month=*"))
    return {
        path.rsplit("=", 1)[1]: spark.read.schema(observations.schema).parquet(path)
        for path in partition_paths
    }


def merge_by_month(table: CurrentTable, observations: DataFrame) -> None:
    """Merge one batch per ingestion month in chronological order, skipping months that are already committed."""
    for month, batch_df in split_by_ingestion_month(observations).items():
        table.merge(batch_df, month)


def merge_batch(
    table: CurrentTable,
    quarantine: BatchFolder,
    batch_df: DataFrame,
    label: str,
    run_time: datetime,
    rules: Sequence[Rule] = LISTING_RULES,
) -> DataFrame:
    """Quarantine a cleaned batch's invalid rows, merge the rest, and return the merge action for each listing."""
    evaluated_df = evaluate_rules(batch_df, rules)
    valid_df = validated_rows(evaluated_df, run_time)
    with session_settings(batch_df.sparkSession, WIDE_SCHEMA_SETTINGS):
        quarantine.write(quarantined_rows(evaluated_df, run_time), label)
    table.merge(valid_df, label)

    incoming_ids = valid_df.select("listing_id", lit(True).alias("offered")).distinct()
    is_changed = col("merged_in") == label
    action = (
        when(col("inserted_in") == label, "inserted")
        .when(is_changed, "updated")
        .when(col("offered"), "ignored")
        .otherwise("untouched")
    )
    return (
        table.read()
        .join(incoming_ids, "listing_id", "left")
        .select(
            "listing_id",
            action.alias("action"),
            "source_file_path",
            "modified_ts",
            "price",
            when(is_changed, col("previous.price"))
            .otherwise(col("price"))
            .alias("previous_price"),
        )
    )
