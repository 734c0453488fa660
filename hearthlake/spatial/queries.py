"""Spatial report queries over the listing history table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.plans.current import current_listings, market_listings
from hearthlake.sources.tables import read_table
from hearthlake.spatial import grid, nearby


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply and prices on a map grid at three zoom levels."""
    return grid.build_heatmap(
        market_listings(read_table(spark, data_dir, "listing_history"))
    )


def geo_micro_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high listing density."""
    return grid.find_micro_markets(
        current_listings(read_table(spark, data_dir, "listing_history"))
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest comparable homes within two kilometres."""
    return nearby.find_comparable_homes(
        current_listings(read_table(spark, data_dir, "listing_history"))
    )


def fill_unknown_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest locality within five kilometres for each listing with a missing locality."""
    return nearby.find_nearest_localities(
        current_listings(read_table(spark, data_dir, "listing_history"))
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's position, correcting swapped, misplaced and missing coordinates."""
    return nearby.repair_positions(
        current_listings(read_table(spark, data_dir, "listing_history"))
    )
