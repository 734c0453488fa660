"""Market report queries that run on the listing history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.periods import SNAPSHOT_DATE
from hearthlake.plans.current import market_listings
from hearthlake.reports import pricing, sketches, supply
from hearthlake.reports.explorer import BuyerFilter, best_value_homes
from hearthlake.sources.tables import read_table
from hearthlake.storage.scratch import materialize_to_parquet

FAMILY_BUYER = BuyerFilter(
    bedrooms=(2, 3),
    max_price=20_000_000,
    ready_to_move=True,
    amenities=("Lift", "Security"),
)


def _read_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_listings(read_table(spark, data_dir, "listing_history"))


def explorer_listing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 best-value family homes per city: ready to move in, with lift and security, up to two crore."""
    return best_value_homes(_read_market_listings(spark, data_dir), FAMILY_BUYER)


def executive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market totals overall, by city, by property type and by both."""
    return supply.market_totals(_read_market_listings(spark, data_dir))


def inventory_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per city and bedroom bucket, pivoted by price bucket."""
    return supply.price_matrix(_read_market_listings(spark, data_dir))


def developer_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's developers by listing count, with their project count and market share."""
    return supply.developer_ranking(_read_market_listings(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller concentration metrics for each locality."""
    return supply.seller_concentration(_read_market_listings(spark, data_dir))


def possession_supply_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that become available per city and month, starting from the snapshot date."""
    return supply.supply_calendar(_read_market_listings(spark, data_dir), SNAPSHOT_DATE)


def permit_expiry_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's under-construction listings whose permit is missing, expired or expires before handover."""
    return supply.permit_risks(_read_market_listings(spark, data_dir), SNAPSHOT_DATE)


def rank_localities_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's localities by median price per square foot."""
    return pricing.locality_ranking(_read_market_listings(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose price per square foot is at least 20% below their segment median."""
    return pricing.find_underpriced_listings(_read_market_listings(spark, data_dir))


def price_and_area_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings more than 4x above or below their benchmark rate, with the suspect column and its likely value."""
    return pricing.find_likely_typos(_read_market_listings(spark, data_dir))


def carpet_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carpet-to-covered area ratio and the price per usable square foot for each locality."""
    return pricing.carpet_rates(_read_market_listings(spark, data_dir))


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price per square foot with and without each amenity, per city."""
    return pricing.amenity_premiums(_read_market_listings(spark, data_dir))


def exact_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price-per-square-foot percentiles for each city."""
    return pricing.city_percentiles(_read_market_listings(spark, data_dir))


def trimmed_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute locality benchmarks after iteratively removing rates beyond three deviations until no outliers remain."""
    return pricing.trimmed_benchmarks(_read_market_listings(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize HLL sketches of listings and sellers per city and month, then roll them up."""
    monthly_sketches_df = sketches.reach_sketches(
        read_table(spark, data_dir, "listing_history")
    )
    return sketches.roll_up_reach(
        materialize_to_parquet(monthly_sketches_df, "reach_sketches")
    )


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize KLL sketches of rates per locality, then roll them up into approximate percentiles."""
    return sketches.roll_up_rates(
        materialize_to_parquet(
            sketches.rate_sketches(_read_market_listings(spark, data_dir)),
            "rate_sketches",
        )
    )
