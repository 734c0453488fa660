"""A locality mart with incremental refresh: only localities affected by a batch are recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, when
from pyspark.sql.types import StructType

from hearthlake.history.current_table import CurrentTable
from hearthlake.operators.joins import join_on_keys
from hearthlake.plans.current import LOCALITY_KEYS
from hearthlake.plans.derive import place_names
from hearthlake.storage.keyed import KeyedTable
from hearthlake.storage.scratch import materialize_to_parquet

_MART_COLUMNS = (
    "city_name string, locality_name string, listing_count bigint, "
    "avg_price double, min_price bigint, max_price bigint, refreshed_in string"
)


class LocalityMart:
    """Listing counts and price aggregates per locality, stored alongside the underlying current listings."""

    def __init__(
        self, spark: SparkSession, base_dir: str, observation_schema: StructType
    ):
        self.listings = CurrentTable(
            spark,
            f"{base_dir}/current_listings",
            observation_schema,
            remember=LOCALITY_KEYS,
        )
        self.totals = KeyedTable(
            spark, f"{base_dir}/locality_totals", _MART_COLUMNS, LOCALITY_KEYS
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch, recompute the old and new localities of changed listings, and delete any left empty."""
        changes = self.listings.merge(batch_df, label)
        previous = changes.filter("previous IS NOT NULL").select("previous.*")
        localities = (
            changes.select(*LOCALITY_KEYS)
            .union(previous.select(*LOCALITY_KEYS))
            .withColumns(place_names())
        )
        affected = materialize_to_parquet(localities.distinct(), "affected_localities")
        # Add a placeholder row per affected locality so that those with no listings aggregate to a count of 0.
        with_placeholders = self.listings_in(affected).unionByName(
            affected, allowMissingColumns=True
        )
        totals = with_placeholders.groupBy(*LOCALITY_KEYS).agg(
            count("listing_id").alias("listing_count"),
            avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            lit(label).alias("refreshed_in"),
        )
        self.totals.upsert(totals, label, delete_where="listing_count = 0")

    def listings_in(self, localities: DataFrame) -> DataFrame:
        """Return the locality, ID and price of the current listings in the given localities.

        A three-column scan first finds listings with any version in those localities. Only their versions are compared.
        """

        def filter_to_localities(df: DataFrame) -> DataFrame:
            return join_on_keys(
                df.withColumns(place_names()), localities, LOCALITY_KEYS, "left_semi"
            )

        candidate_ids = materialize_to_parquet(
            filter_to_localities(self.listings.versions()).select("listing_id"),
            "candidates",
        )
        return filter_to_localities(self.listings.read(only=candidate_ids)).select(
            *LOCALITY_KEYS, "listing_id", "price"
        )

    def report(self, label: str) -> DataFrame:
        """Return every locality present before or after the latest batch, with the `action` applied to it."""
        previous_keys = self.totals.read(before=label).select(
            *LOCALITY_KEYS, lit(True).alias("existed")
        )
        action = (
            when(isnull("existed"), "added")
            .when(isnull("refreshed_in"), "removed")
            .when(col("refreshed_in") == label, "recomputed")
            .otherwise("kept")
        )
        return previous_keys.join(
            self.totals.read(), list(LOCALITY_KEYS), "full"
        ).select(
            *LOCALITY_KEYS,
            action.alias("action"),
            coalesce("listing_count", lit(0)).alias("listing_count"),
            "avg_price",
            "min_price",
            "max_price",
        )
