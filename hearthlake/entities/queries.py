"""Named entity resolution queries over the listing history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.entities import duplicates, names
from hearthlake.plans.current import current_listings, market_listings
from hearthlake.sources.tables import read_table


def _read_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_listings(read_table(spark, data_dir, "listing_history"))


def locality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the name variants that split a locality in the marts to its most common spelling."""
    return names.locality_spellings(
        current_listings(read_table(spark, data_dir, "listing_history"))
    )


def resolve_project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's project and developer to entity keys and canonical names."""
    return names.resolve_projects(_read_market_listings(spark, data_dir))


def resolved_project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply and prices per project, merging project and developer name variants."""
    return names.project_totals(_read_market_listings(spark, data_dir))


def duplicate_property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same property, linked transitively by shared photos."""
    return duplicates.property_clusters(_read_market_listings(spark, data_dir))


def unique_supply_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's distinct property count and the median price gap between duplicate listings."""
    return duplicates.unique_supply(_read_market_listings(spark, data_dir))
