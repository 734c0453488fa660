"""Entry points that run the models on the listing history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models import bundles, segments, smoothing, valuation
from hearthlake.plans.current import market_listings
from hearthlake.sources.tables import read_table


def _read_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_listings(read_table(spark, data_dir, "listing_history"))


def smoothed_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's observed rate and the rate fitted from locality and home-type effects."""
    return smoothing.smoothed_rates(_read_market_listings(spark, data_dir))


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amenity sets with at least 20% support among listings with amenities."""
    return bundles.frequent_bundles(_read_market_listings(spark, data_dir))


def price_model_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's asking price beside the fair price that a model learned from other columns."""
    return valuation.value_listings(_read_market_listings(spark, data_dir)).predictions


def impute_covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's covered area so that listings missing one can be included in rate benchmarks."""
    return valuation.estimate_areas(_read_market_listings(spark, data_dir)).predictions


def locality_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group localities into five market segments, ordered from least to most expensive."""
    return segments.market_segments(
        segments.locality_profiles(_read_market_listings(spark, data_dir))
    )
